"""Maintained margins on order lines and product versions made up for the test: restated by hand, equal to a full run."""

from __future__ import annotations

import datetime as dt

from strata.plans.insights import cost_versions, daily_costable, margins_of
from strata.plans.margins import DAYS, MARGINS, maintain_margins
from strata.sources.warehouse import Warehouse

SALES = "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"
PRODUCTS = "prd_key string, prd_start_dt date, prd_id long, prd_cost int"
day = lambda year, month=1: dt.date(year, month, 1)


def test_a_late_version_restates_old_lines_of_its_product_only(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    sales = [("A", day(2023), 100, 2), ("A", day(2024), 100, 1), ("B", day(2024), 50, 1), (None, day(2024), 7, 1)]
    products = [("A", day(2020), 1, 30), ("B", day(2020), 2, 20)]
    new_sales = [("C", day(2024), 9, 1), (None, day(2024), 7, 1), ("C", None, 9, 1)]
    new_products = [("A", day(2023, 6), 3, 40)]
    frames = lambda s, p: (spark.createDataFrame(s, SALES), spark.createDataFrame(p, PRODUCTS))
    first = maintain_margins(warehouse, *frames(sales, products), "first").collect()
    assert len(first) == 4 and all(r.order_lines_before == 0 for r in first)

    found = maintain_margins(warehouse, *frames(new_sales, new_products), "second").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("A", 2024, 1, 1, 1, 1, 100, 100, 30, 40, 70, 60),
        ("C", 2024, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (None, 2024, 1, 2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    all_sales, all_products = frames(sales + new_sales, products + new_products)
    whole = margins_of(daily_costable(all_sales), cost_versions(all_products))
    stored = warehouse.read(*MARGINS)
    assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0 and stored.count() == 5

    before = warehouse.committed()
    again = maintain_margins(Warehouse(spark, scratch), *frames(new_sales, new_products), "second").collect()
    assert sorted(again, key=str) == sorted(found, key=str)
    assert warehouse.committed() == before and len(before[DAYS].paths) == 2


def test_an_empty_delivery(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    none = spark.createDataFrame([], SALES), spark.createDataFrame([], PRODUCTS)
    assert maintain_margins(warehouse, *none, "first").count() == maintain_margins(warehouse, *none, "second").count() == 0
