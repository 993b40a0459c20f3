"""The command line runs the same jobs as the library."""

from __future__ import annotations

import os

from strata.__main__ import main
from strata.plans.catalog import QUERIES
from strata.sources.warehouse import Warehouse


def test_catalog_names_resolve():
    assert len(QUERIES) >= 70 and all(callable(q) for q in QUERIES.values())


def test_query_command_writes_a_result(spark, data_dir, scratch):
    out = f"{scratch}/top"
    assert main(["query", "top_products", "--source", f"{data_dir}/sf0.001", "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 5


def test_refresh_command_publishes_every_table(spark, data_dir, scratch):
    assert main(["refresh", "--source", f"{data_dir}/sf0.001", "--warehouse", scratch, "--run-id", "r1"],
                spark=spark) == 0
    assert len(Warehouse(spark, scratch).committed("r1")) == 11
