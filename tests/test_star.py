"""The star schema of a few raw rows, worked out by hand. Names and numbers are made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.rawdata import write_source

from strata.plans import analytics, exploration, insights, quality, reports
from strata.schemas import RAW_TABLES

D, TS = dt.date, dt.datetime

RAW = {
    "crm_cust_info": [
        (11001, "CU2", "Bo", "Ng", "M", None, D(2024, 2, 1)),
        (11000, "CU1", "Ann", "Lee", "S", "F", D(2024, 1, 1)),
        (11002, "CU3", "Cy", "Oz", None, None, None),
    ],
    "crm_prd_info": [
        (1, "CY-RD-A1", "Frame", 90, "R", TS(2020, 1, 1), None),
        (2, "CY-RD-A1", "Frame", 100, "R", TS(2021, 1, 1), None),
        (3, "XX-YY-B2", "Cap", None, "S", TS(2019, 1, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "A1", 11000, 20240105, 20240110, 20240115, 10_000_000, 1, 10_000_000),
        ("SO1", "B2", 11000, 20240105, 20240110, 20240115, 10, 2, 5),
        ("SO2", "B2", 99999, 0, 20240110, 20240115, 5, 1, 5),
        ("SO3", "GONE", None, 20250105, 20250110, 20250115, 7, 1, 7),
    ],
    "erp_cust_az12": [("NASCU1", D(1980, 5, 1), "M"), ("CU2", D(1990, 1, 1), "Male")],
    "erp_loc_a101": [("CU-1", "DE"), ("CU-2", "")],
    "erp_px_cat_g1v2": [("CY_RD", "Cycles", "Road", "Yes")],
}


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_questions_by_hand(spark, tmp_path):
    source = write_source(spark, str(tmp_path / "raw"), RAW)
    ask = lambda query: _rows(query(spark, source))
    assert ask(exploration.total_sales) == [(10_000_022,)]
    assert ask(exploration.order_count) == [(3,)]
    assert ask(exploration.order_line_count) == [(4,)]
    assert ask(exploration.ordering_customer_count) == [(1,)]
    assert ask(exploration.order_date_range)[0][:2] == (D(2024, 1, 5), D(2025, 1, 5))
    assert ask(exploration.products_by_category) == [("Cycles", 1), (None, 1)]
    assert ask(exploration.customers_by_gender) == [("Female", 1), ("Male", 1), ("n/a", 1)]
    assert ask(analytics.monthly_trend) == [
        (2024, D(2024, 1, 1), 10_000_010, 1, 3), (2025, D(2025, 1, 1), 7, 0, 1)]
    prices = dict(_rows(reports.report_products(spark, source), "product_name", "avg_selling_price"))
    assert float(prices["Frame"]) == 10_000_000 and float(prices["Cap"]) == 5


def test_only_what_a_query_reads_is_built_and_changes_are_noticed(spark, tmp_path):
    source = write_source(spark, str(tmp_path / "raw"), RAW)
    quality.dq_category_spaces(spark, source).collect()
    assert "crm_sales_details" not in quality.silver_snapshot(spark, source).__dict__
    assert exploration.total_quantity(spark, source).first()[0] == 5
    write_source(spark, source, RAW | {"crm_sales_details": RAW["crm_sales_details"] * 2})
    assert exploration.total_quantity(spark, source).first()[0] == 10


def test_deliveries_by_hand(spark, tmp_path):
    source = write_source(spark, str(tmp_path / "raw"), RAW)
    early, later = TS(2024, 1, 8), TS(2025, 1, 8)
    first, second, third = RAW["crm_sales_details"][0], RAW["crm_sales_details"][1], RAW["crm_sales_details"][3]
    sent = [("f1", early, 2, *first), ("f2", later, 2, *third), ("f2", later, 3, *second), ("f2", later, 4, None, *second[1:])]
    schema = "file_name string, delivered_at timestamp_ntz, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RAW_TABLES["crm_sales_details"].fields)
    spark.createDataFrame(sent, schema).write.parquet(f"{source}/crm_sales_deliveries.parquet")
    assert _rows(insights.delivery_reconciliation(spark, source)) == [
        ("f1", early, 1, 0, 1, 0, 0, 0, 0, 10_000_000, 10_000_010), ("f2", later, 3, 0, 1, 0, 0, 1, 1, 17, 10_000_017)]
    assert _rows(insights.late_order_report(spark, source)) == [("f2", later, "SO1", D(2024, 1, 5), 1, 366, True)]
