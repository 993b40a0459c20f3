"""Versioned tables: atomic publication, failure recording and restart with the same run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.sources.warehouse import Warehouse


def test_failed_table_is_recorded_raised_and_never_published(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.run_step("silver", {"a": lambda: spark.range(3)}, "r1")

    def broken():
        raise RuntimeError("source unavailable")

    with pytest.raises(RuntimeError):
        wh.run_step("silver", {"a": lambda: spark.range(5), "b": broken}, "r2")
    assert wh.read("silver", "a").count() == 5
    failed = wh.audit().filter(F.col("status") == "failed").collect()
    assert [(r.table_name, r.run_id) for r in failed] == [("b", "r2")]
    assert "source unavailable" in failed[0].error and failed[0].rows is None
    with pytest.raises(KeyError):
        wh.read("silver", "b")


def test_tables_published_together_appear_together(spark, scratch):
    wh = Warehouse(spark, scratch)

    def broken():
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        wh.run_step("gold", {"x": lambda: spark.range(2), "y": broken}, "r1", together=True)
    assert wh.committed() == {}


def test_load_audit_reports_every_table_write(spark, data_dir):
    from strata.plans.loads import load_audit

    rows = load_audit(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 11 and all(r.status == "ok" and r.error is None and r.seconds >= 0 for r in rows)
    assert {r.layer for r in rows} == {"silver", "gold", "report"}
