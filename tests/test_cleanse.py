"""Silver cleansing on small hand-built rows, including the odd cases of the raw extracts."""

from __future__ import annotations

import datetime as dt
from strata.plans.silver import (
    cleanse_customers,
    cleanse_demographics,
    cleanse_locations,
    cleanse_products,
    cleanse_sales,
)
from strata.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12, ERP_LOC_A101

D = dt.date
TS = dt.datetime


def _sales(spark, triples):
    rows = [(f"SO{i}", "P1", 11000, 20240101, 20240105, 20240110, s, q, p) for i, (s, q, p) in enumerate(triples)]
    return spark.createDataFrame(rows, CRM_SALES_DETAILS)


def test_amount_and_price_repairs_read_raw_values(spark):
    cases = [
        # (sales, quantity, price) -> (sales out, price out)
        ((100, 2, 50), (100, 50)),
        ((None, 2, 50), (100, 50)),
        ((-100, 2, 50), (100, 50)),
        ((90, 2, 50), (100, 50)),
        ((101, 2, None), (101, 50)),
        ((100, 2, -50), (100, 50)),
        ((None, 2, -50), (100, None)),
        ((-7, 2, None), (None, -3)),
        ((100, 2, 0), (0, 50)),
        ((100, 0, None), (100, None)),
    ]
    out = cleanse_sales(_sales(spark, [c for c, _ in cases])).orderBy("sls_ord_num").collect()
    by_id = {r.sls_ord_num: (r.sls_sales, r.sls_price) for r in out}
    assert [by_id[f"SO{i}"] for i in range(len(cases))] == [e for _, e in cases]


def test_sales_keep_every_row_and_parse_dates(spark):
    rows = [("SO1", "P1", 1, 20230228, 0, 32154, 10, 1, 10), ("SO1", "P1", 1, 20230228, 0, 32154, 10, 1, 10),
            ("SO2", "P2", None, None, 20230230, 99991231, None, None, None)]
    out = cleanse_sales(spark.createDataFrame(rows, CRM_SALES_DETAILS)).orderBy("sls_ord_num").collect()
    assert len(out) == 3
    assert (out[0].sls_order_dt, out[0].sls_ship_dt, out[0].sls_due_dt) == (D(2023, 2, 28), None, None)
    assert (out[2].sls_order_dt, out[2].sls_ship_dt, out[2].sls_due_dt) == (None, None, D(9999, 12, 31))
    assert out[0].dwh_create_date == TS(2026, 1, 1)


def test_customers_keep_latest_record_per_id(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee ", " s ", "f ", D(2025, 1, 1)),
        (1, "CU1", "ANN", "Lee", "M", "M", D(2025, 2, 1)),
        (1, "CU1", "Old", "Lee", "M", "M", None),
        (None, "CU9", "No", "Id", "S", "F", D(2025, 3, 1)),
        (2, "CU2", "\tTab", "X", "Single", "Female", None),
    ]
    out = {r.cst_id: r for r in cleanse_customers(spark.createDataFrame(rows, CRM_CUST_INFO)).collect()}
    assert set(out) == {1, 2}
    assert (out[1].cst_firstname, out[1].cst_create_date, out[1].cst_marital_status) == ("ANN", D(2025, 2, 1), "Married")
    # Only spaces are trimmed; full words are not codes.
    assert (out[2].cst_firstname, out[2].cst_marital_status, out[2].cst_gndr) == ("\tTab", "n/a", "n/a")


def test_products_split_key_and_close_validity(spark):
    rows = [
        (1, "AB-CD-XY-1", "Bike", None, " r ", TS(2019, 7, 1), TS(2010, 1, 1)),
        (2, "AB-CD-XY-1", "Bike", -10, "x", TS(2020, 3, 1), None),
        (3, "EF-GH-Z1", "Tie A", 5, None, TS(2020, 1, 1), None),
        (4, "EF-GH-Z1", "Tie B", 5, "T", TS(2020, 1, 1), None),
    ]
    out = {r.prd_id: r for r in cleanse_products(spark.createDataFrame(rows, CRM_PRD_INFO)).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("AB_CD", "XY_1", 0, "Road")
    assert (out[1].prd_end_dt, out[2].prd_end_dt, out[2].prd_cost) == (D(2020, 2, 29), None, -10)
    # Versions sharing a start date: the first (by id) ends the day before, the other stays open.
    assert (out[3].prd_end_dt, out[4].prd_end_dt) == (D(2019, 12, 31), None)


def test_erp_cleansing(spark):
    demo = spark.createDataFrame(
        [("NASAW1", D(1924, 12, 31), "female"), ("AW1", D(1925, 1, 1), " M"), ("nasAWNAS1", D(2026, 1, 1), ""),
         ("AWNAS1", D(2026, 1, 2), None)], ERP_CUST_AZ12)
    got = [(r.cid, r.bdate, r.gen) for r in cleanse_demographics(demo).collect()]
    assert got == [("AW1", None, "Female"), ("AW1", D(1925, 1, 1), "Male"), ("AWNAS1", D(2026, 1, 1), "n/a"),
                   ("AWNAS1", None, "n/a")]
    loc = spark.createDataFrame([("AW-1", " DE"), ("AW-2", "usa"), ("A-W-3", "  "), ("AW4", None),
                                 ("AW5", " France ")], ERP_LOC_A101)
    got = [(r.cid, r.cntry) for r in cleanse_locations(loc).collect()]
    assert got == [("AW1", "Germany"), ("AW2", "United States"), ("AW3", "n/a"), ("AW4", "n/a"), ("AW5", "France")]
