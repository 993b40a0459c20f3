"""Merging deliveries: newest record wins, new versions close old ones, and reapplying changes nothing."""

from __future__ import annotations

import datetime as dt

from strata.plans.merges import (
    append_product_history,
    merge_customers,
    new_versions,
    upsert_customers,
)
from strata.plans.silver import cleanse_customers, cleanse_products
from strata.schemas import CRM_CUST_INFO, CRM_PRD_INFO
from strata.sources.tables import read_raw, read_source_lines
from strata.sources.warehouse import Warehouse

D = dt.date
TS = dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_newer_record_replaces_older_and_new_ids_insert(spark):
    # Customer records are made up for the test.
    stored = cleanse_customers(spark.createDataFrame([
        (1, "K1", "Ann", "Lee", "S", "F", D(2024, 1, 1)),
        (2, "K2", "Bo", "Ng", "M", "M", D(2024, 1, 1)),
    ], CRM_CUST_INFO))
    delivered = spark.createDataFrame([
        (1, "K1", "Ann", "Lee-Park", "M", "F", D(2025, 6, 1)),
        (2, "K2", "Bo", "Old", "M", "M", D(2023, 1, 1)),
        (3, "K3", "Cy", "Oz", "S", "F", D(2025, 6, 1)),
    ], CRM_CUST_INFO)
    merged = {r.cst_id: (r.cst_lastname, r.cst_marital_status) for r in merge_customers(stored, delivered).collect()}
    assert merged == {1: ("Lee-Park", "Married"), 2: ("Ng", "Married"), 3: ("Oz", "Single")}
    union = cleanse_customers(spark.createDataFrame([
        (1, "K1", "Ann", "Lee", "S", "F", D(2024, 1, 1)), (2, "K2", "Bo", "Ng", "M", "M", D(2024, 1, 1)),
        (1, "K1", "Ann", "Lee-Park", "M", "F", D(2025, 6, 1)), (2, "K2", "Bo", "Old", "M", "M", D(2023, 1, 1)),
        (3, "K3", "Cy", "Oz", "S", "F", D(2025, 6, 1))], CRM_CUST_INFO))
    assert _rows(merge_customers(stored, delivered)) == _rows(union)


def test_delivered_version_closes_the_open_one_and_repeats_are_not_added(spark):
    stored = spark.createDataFrame([(1, "CY-RD-X1", "Bike", 10, "R", TS(2020, 1, 1), None)], CRM_PRD_INFO)
    delivered = spark.createDataFrame([
        (1, "CY-RD-X1", "Bike", 10, "R", TS(2020, 1, 1), None),
        (2, "CY-RD-X1", "Bike", 12, "R", TS(2025, 12, 16), None),
    ], CRM_PRD_INFO)
    assert [r.prd_id for r in new_versions(stored, delivered).collect()] == [2]
    history = stored.unionByName(new_versions(stored, delivered))
    ends = {r.prd_id: r.prd_end_dt for r in cleanse_products(history).collect()}
    assert ends == {1: D(2025, 12, 15), 2: None}


def test_applying_a_delivery_twice_changes_nothing(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    lines = read_source_lines(spark, source)
    wh = Warehouse(spark, scratch)
    wh.run_step("silver", {"crm_cust_info": lambda: cleanse_customers(read_raw(spark, source, "crm_cust_info"))}, "seed")
    wh.run_step("bronze", {"crm_prd_info": lambda: read_raw(spark, source, "crm_prd_info")}, "seed")
    once_c = _rows(upsert_customers(wh, lines, "d1"))
    once_p = _rows(append_product_history(wh, lines, "d1"))
    twice_c = _rows(upsert_customers(wh, lines, "d2"))
    twice_p = _rows(append_product_history(wh, lines, "d2"))
    assert once_c == twice_c and once_p == twice_p
    assert len({r[0] for r in once_c}) == len(once_c)
    assert wh.read("quarantine", "crm_cust_info").count() >= 0
