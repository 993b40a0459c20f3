"""Small raw tables for tests, written as a source folder of Parquet files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from strata.schemas import RAW_TABLES

D = dt.date
TS = dt.datetime


def write_source(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


# A consistent little warehouse: every check that looks for violations finds none.
# Names and numbers are made up for the tests.
CLEAN = {
    "crm_cust_info": [
        (11000, "CU0000011000", "Ann", "Lee", "S", "F", D(2024, 1, 1)),
        (11001, "CU0000011001", "Bo", "Ng", "M", "M", D(2024, 2, 1)),
    ],
    "crm_prd_info": [
        (1, "CY-RD-RF4810K52", "Road Frame", 100, "R", TS(2020, 1, 1), None),
        (2, "AP-CP-CA1234A11", "Cap", 5, "S", TS(2021, 1, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "RF4810K52", 11000, 20240105, 20240110, 20240115, 300, 3, 100),
        ("SO2", "CA1234A11", 11001, 20240205, 20240210, 20240215, 10, 2, 5),
    ],
    "erp_cust_az12": [("NASCU0000011000", D(1980, 5, 1), "Female"), ("CU0000011001", D(1990, 1, 1), "M")],
    "erp_loc_a101": [("CU-0000011000", "DE"), ("CU-0000011001", "Australia")],
    "erp_px_cat_g1v2": [("CY_RD", "Cycles", "Road", "Yes"), ("AP_CP", "Apparel", "Caps", "No")],
}

# The same warehouse with one fault of each kind the checks look for.
DIRTY = {
    "crm_cust_info": CLEAN["crm_cust_info"] + [
        (11002, " CU0000011002", "Cy", "Oz", "S", "F", D(2024, 3, 1)),
    ],
    "crm_prd_info": CLEAN["crm_prd_info"] + [
        (2, "AP-CP-CA1234A11", "Cap", 5, "S", TS(2021, 1, 1), None),
        (3, "AP-SO-SO1111B22", " Sock", -10, "M", TS(2022, 1, 1), None),
        (4, "AP-SO-SO1111B22", "Sock", 3, "M", TS(2022, 1, 1), None),
    ],
    "crm_sales_details": CLEAN["crm_sales_details"] + [
        ("SO3", "RF4810K52", 11000, 20240120, 20240110, 0, 100, 2, 0),
        ("SO4", "RF4810K52", 99999, 20240105, 20240110, 20240115, 100, 1, 100),
    ],
    "erp_cust_az12": CLEAN["erp_cust_az12"],
    "erp_loc_a101": CLEAN["erp_loc_a101"],
    "erp_px_cat_g1v2": CLEAN["erp_px_cat_g1v2"] + [("AP_SO", "Apparel ", "Socks", "No")],
}
