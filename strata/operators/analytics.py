"""Generic analytic operators over a fact table and its dimensions.

They are written so the expensive side (the fact) is reduced as early as
possible: measures are pre-aggregated by the fact's foreign key before any
dimension attribute is attached, so the join sees one row per key instead of
one per order line, and hot keys are collapsed map-side by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import lookup_join


def rollup_via_key(
    fact: DataFrame,
    fact_key: str,
    dim: DataFrame,
    dim_key: str,
    group_cols: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Sum fact measures per dimension attribute(s), left-joining the dimension.

    ``sums`` maps output name -> fact column. Fact rows without a match (NULL or
    unknown key) fall into the all-NULL attribute group. Sums of partial sums
    equal the direct sums, NULLs included (an all-NULL group stays NULL).
    """
    partial = fact.groupBy(F.col(fact_key).alias("_fact_key")).agg(
        *[F.sum(src).alias(out) for out, src in sums.items()]
    )
    attrs = dim.select(F.col(dim_key).alias("_dim_key"), *group_cols)
    joined = lookup_join(partial, attrs, "_fact_key", "_dim_key")
    return joined.groupBy(*group_cols).agg(*[F.sum(out).alias(out) for out in sums])


def count_by(df: DataFrame, group_cols: Sequence[str | Column], name: str) -> DataFrame:
    """Rows per group, largest first."""
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc())


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a per-partition top-k, then a merge)."""
    return df.orderBy(*order).limit(k)


def numbered_top_k(df: DataFrame, order: Sequence[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows under ``order`` with their position 1..k.

    Spark applies the ``row_number() <= k`` limit inside every partition before
    the single-partition window, so only ``k`` rows per partition move.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def running_sum(df: DataFrame, order_col: str, cols: Mapping[str, str]) -> DataFrame:
    """Add cumulative sums in ``order_col`` order.

    The window has no partition key, so ``df`` must be small (one row per period).
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.sum(src).over(w).alias(out) for out, src in cols.items()])


def share_of_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Add the grand total of ``value`` to each row (``df`` holds one row per group)."""
    return df.withColumn(total_name, F.sum(value).over(Window.partitionBy()))
