"""Violation checks are silent on a consistent load and fire on each kind of fault."""

from __future__ import annotations

import pytest

from strata.operators.quality import duplicate_keys
from strata.plans.quality import CHECKS, run_checks
from strata.sources.tables import read_raw

from .rawdata import CLEAN, DIRTY, write_source

# Checks that can fire on silver built from dirty raw tables.
FIRING = {
    "dq_customer_key_spaces", "dq_product_pk", "dq_product_name_spaces", "dq_product_cost",
    "dq_product_date_order", "dq_raw_due_date", "dq_sales_date_order", "dq_sales_consistency",
    "dq_category_spaces", "dq_fact_orphans",
}
# Checks the load itself makes impossible (deduplication, date bounds, numbering after joins).
GUARANTEED_EMPTY = {"dq_customer_pk", "dq_birthdate_range", "dq_customer_key_unique", "dq_product_key_unique"}


@pytest.fixture(scope="module")
def summaries(spark, tmp_path_factory):
    out = {}
    for name, tables in (("clean", CLEAN), ("dirty", DIRTY)):
        folder = write_source(spark, str(tmp_path_factory.mktemp(name)), tables)
        rows = run_checks(spark, folder, str(tmp_path_factory.mktemp(f"{name}-review"))).collect()
        out[name] = {r.check_name: (r.row_count, r.is_review) for r in rows}
    return out


def test_every_check_reports(summaries):
    assert set(summaries["clean"]) == {c.name for c in CHECKS}
    reviews = {n for n, (_, review) in summaries["clean"].items() if review}
    assert reviews == {"dq_marital_values", "dq_product_line_values", "dq_gender_values", "dq_country_values",
                       "dq_maintenance_values"}


def test_violation_checks_pass_on_clean_input(summaries):
    failing = {n: c for n, (c, review) in summaries["clean"].items() if not review and c}
    assert failing == {}


def test_violation_checks_fire_on_dirty_input(summaries):
    fired = {n for n, (c, review) in summaries["dirty"].items() if not review and c}
    assert fired == FIRING
    assert all(summaries["dirty"][n][0] == 0 for n in GUARANTEED_EMPTY)


def test_key_checks_fire_on_raw_duplicates(spark, tmp_path):
    folder = write_source(spark, str(tmp_path), {"crm_cust_info": DIRTY["crm_cust_info"] + [
        (11000, "CU0000011000", "Ann", "Lee", "S", "F", None), (None, "CU9", "No", "Id", "S", "F", None)]})
    raw = read_raw(spark, folder, "crm_cust_info")
    got = {r.cst_id: r.duplicate_count for r in duplicate_keys(raw, "cst_id").collect()}
    assert got == {11000: 2, None: 1}
