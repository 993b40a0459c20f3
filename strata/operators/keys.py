"""Key operators: latest row per key, gap-free surrogate keys and dimension lookups.

These are the operators whose naive Spark form does not scale:

* A global ``row_number()`` puts every row into one task. :func:`surrogate_key`
  numbers rows 1..N in a global order with one range shuffle and a per-partition
  offset table whose size is bounded by the partition count.
* A left join on a key that is often NULL, or dominated by one value, sends the
  hot key to one reducer. :func:`lookup_join` spreads the NULL keys over all reducers
  and leaves hot non-NULL keys to adaptive skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shuffle_partitions

# Number of distinct stand-in keys NULL join keys are spread over in a shuffle join.
NULL_KEY_SPREAD = 1 << 16


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``.

    ``order`` must be a total order on the rows a caller can tell apart (add
    tie-breakers) so the kept row is deterministic. Spark plans the
    ``row_number() == 1`` filter with a partial window-group limit before the
    shuffle, so a key with millions of rows sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def surrogate_key(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..N without gaps in the global ``order``.

    Rows are range-partitioned and sorted on ``order``; each row's position in
    its partition is fixed by a reliable checkpoint (range boundaries come from
    a sample, so recomputing them in two plan branches could disagree). Row
    counts per partition become offsets through a running sum over a table with
    one row per partition, which is then broadcast. No step sees more than one
    partition's rows, and no window spans the whole table.

    Rows equal on every ``order`` column may receive their numbers in any order;
    many copies of one row are still spread over all partitions.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    # Identical rows share every sort key, so range partitioning alone would send
    # all copies of a heavily repeated row to one task; a last key from the row's
    # position spreads them. It orders only rows that are otherwise identical.
    spread = df.withColumn("_copy", F.monotonically_increasing_id())
    full_order = [*order, F.col("_copy")]
    ranged = (
        spread.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id() = (partition << 33) + position in partition.
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Left-join ``right`` onto ``left`` by one equality key; every match yields a row.

    ``right_key`` is dropped from the output. Unmatched left rows keep NULLs.

    Spark picks the join from the stored size of ``right``, and again from its
    measured size at run time. NULL keys never match, but would all hash to one
    reducer in a shuffled join; they get a stand-in key spread by a hash of the
    row, plus a flag that keeps them from matching anything. Hot non-NULL keys
    are split by adaptive skew-join handling.
    """
    key_type = left.schema[left_key].dataType
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_SPREAD)).cast(key_type)
    salted = left.select(
        "*",
        F.col(left_key).isNull().alias("_lk_missing"),
        F.coalesce(F.col(left_key), spread).alias("_lk"),
    )
    keyed = right.select("*", F.lit(False).alias("_rk_missing"))
    cond = (salted["_lk_missing"] == keyed["_rk_missing"]) & (salted["_lk"] == keyed[right_key])
    return salted.join(keyed, cond, "left").drop(keyed[right_key]).drop("_lk_missing", "_lk", "_rk_missing")
