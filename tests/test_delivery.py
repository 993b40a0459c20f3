"""Applying a delivery equals a full refresh over all raw rows, once only, and queries read the published tables."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans.delivery import apply_delivery
from strata.plans.exploration import total_sales
from strata.plans.loads import bronze_tables, refresh_warehouse
from strata.plans.merges import customer_versions
from strata.plans.quality import quality_summary
from strata.plans.settings import AS_OF, LOAD_TS
from strata.sources.tables import RawTables, read_source_lines
from strata.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def delivered(spark, data_dir, tmp_path_factory):
    """A warehouse after a refresh and one delivery, with the delivery's lines and report."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("delivered")))
    raw = RawTables.from_dir(spark, f"{data_dir}/sf0.001")
    warehouse.run_step("bronze", {name: (lambda df=df: df) for name, df in raw.items()}, "first")
    refresh_warehouse(warehouse, raw, "first")
    lines = read_source_lines(spark, f"{data_dir}/sf0.001")
    return warehouse, lines, apply_delivery(warehouse, lines, AS_OF, LOAD_TS).collect()


def test_published_tables_equal_a_full_refresh(spark, delivered, scratch):
    warehouse, _, report = delivered
    full = Warehouse(spark, scratch)
    writes = refresh_warehouse(full, bronze_tables(warehouse), "full")
    for write in writes:
        got, expected = (w.read(write.layer, write.table_name) for w in (warehouse, full))
        assert got.columns == expected.columns
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0, write.table_name
    assert {r.table_name: r.rows_after for r in report} == {w.table_name: w.row_count for w in writes if w.layer == "silver"}


def test_a_delivery_that_comes_again_changes_nothing(delivered):
    warehouse, lines, report = delivered
    before = warehouse.committed()
    # A new object reads the log again, as a new session would.
    again = apply_delivery(Warehouse(warehouse.spark, warehouse.root), lines.repartition(3), AS_OF, LOAD_TS)
    assert sorted(again.collect()) == sorted(report)
    assert warehouse.committed() == before


def test_a_late_record_splits_the_period_it_falls_into(spark):
    # Customer records are made up for the test.
    schema = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, " \
             "cst_gndr string, valid_from date"
    day = lambda month: dt.date(2025, month, 1)
    row = lambda name, start: (1, "K1", name, "Lee", "Single", "Female", start)
    first = customer_versions(spark.createDataFrame([row("A", None), row("B", day(1)), row("D", day(9))], schema))
    late = spark.createDataFrame([row("C", day(5)), row("D", day(9))], schema)
    merged = customer_versions(first.drop("valid_to").unionByName(late))
    assert {r.cst_firstname: r.valid_to for r in merged.collect()} == {
        "A": dt.date(2024, 12, 31), "B": dt.date(2025, 4, 30), "C": dt.date(2025, 8, 31), "D": None,
    }
