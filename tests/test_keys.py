"""Surrogate keys, latest-row selection and size-checked lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.keys import keep_latest, lookup_join, surrogate_key


def test_surrogate_key_is_gap_free_in_global_order_for_any_partitioning(spark):
    # Many ties on the first column and a NULL, spread over a few partitions.
    rows = [(i % 7 if i % 11 else None, f"n{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    for parts in (1, 3, 16):
        got = surrogate_key(df, order, "k", partitions=parts).orderBy("k").collect()
        assert [r.k for r in got] == list(range(1, 501))
        assert [(r.a, r.b) for r in got] == expected


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert surrogate_key(df, [F.col("a")], "k").count() == 0


def test_keep_latest_is_deterministic_with_tiebreakers(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, None, "z"), (2, None, "c")], "id int, d int, x string")
    out = keep_latest(df, ["id"], [F.col("d").desc_nulls_last(), F.col("x").asc()])
    assert sorted((r.id, r.d, r.x) for r in out.collect()) == [(1, 5, "a"), (2, None, "c")]


def test_keep_latest_pre_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = keep_latest(df, ["k"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lookup_join_broadcast_and_shuffle_paths_agree(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (None, 30), (9, 40), (1, 50)], "k int, v int")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "dk int, name string")
    small = lookup_join(fact, F.broadcast(dim), "k", "dk")
    large = lookup_join(fact, dim.hint("merge"), "k", "dk")
    expected = [(1, 10, "one"), (1, 50, "one"), (2, 20, "deux"), (2, 20, "two"), (9, 40, None), (None, 30, None)]
    for out in (small, large):
        assert sorted([(r.k, r.v, r.name) for r in out.collect()], key=_row_key) == sorted(expected, key=_row_key)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in large._jdf.queryExecution().sparkPlan().toString()


def _row_key(r):
    return (r[0] is None, r[0] or 0, r[1], r[2] or "")


def test_shuffle_lookup_spreads_null_keys_and_keeps_them_unmatched(spark):
    fact = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("zz", 4)], "k string, v int")
    dim = spark.createDataFrame([("a", 5)], "dk string, x int")
    out = lookup_join(fact, dim.hint("merge"), "k", "dk")
    assert sorted((r.v, r.k, r.x) for r in out.collect()) == [(1, "a", 5), (2, None, None), (3, None, None),
                                                               (4, "zz", None)]
    initial = out._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in initial and "xxhash64" in initial


def test_surrogate_key_spreads_many_copies_of_one_row(spark):
    rows = [(1, "same")] * 3000 + [(0, "first"), (2, "last")]
    df = spark.createDataFrame(rows, "a int, b string")
    keyed = surrogate_key(df, [F.col("a"), F.col("b")], "k", partitions=8)
    got = keyed.orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, 3003))
    assert (got[0].b, got[-1].b) == ("first", "last")
    per_part = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 3000
