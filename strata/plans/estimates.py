"""Approximate measures with bounded error, for tables where exact ones are costly.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): fixed-size
  sketches merge map-side, so no distinct value is ever shuffled. A relative
  standard deviation of 0.5% keeps the estimate within 2% with overwhelming
  probability, and the hash is fixed, so the same input gives the same estimate.
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), which
  returns actual input values with rank error at most ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import star_schema

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = star_schema(spark, source_dir).sales
    return fact.agg(F.approx_count_distinct("order_number", DISTINCT_RSD).cast("double").alias("approx_orders"))


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = star_schema(spark, source_dir).sales
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("approx_customers"))
        .orderBy("order_month")
    )


def order_values(fact: DataFrame) -> DataFrame:
    """Value of every order: the sum of its lines' amounts (orders with no amount left out)."""
    return (
        fact.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.sum("sales_amount").alias("order_value"))
        .filter(F.col("order_value").isNotNull())
    )


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    values = order_values(star_schema(spark, source_dir).sales)
    qs = F.percentile_approx("order_value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY)
    return values.agg(qs.alias("q")).select(
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(ORDER_VALUE_QUANTILES)]
    )
