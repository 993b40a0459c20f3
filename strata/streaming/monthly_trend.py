"""Maintain the monthly sales trend while raw order lines arrive as a stream.

Lines are cleansed like the silver sales table and keyed against the static
dimensions like the fact (stream-static joins). Sales and quantity are additive,
so each micro-batch appends its own monthly sums. The distinct-customer count is
not: a second query keeps every (month, customer) pair it has seen in Spark's
state store (``dropDuplicates`` with no watermark, so a late line counts however
old its month) and appends, per batch, how many pairs were new in each month.

The current trend of a month is the sum of its appended rows. Per-batch work is
proportional to the batch; nothing re-reads history. Each batch overwrites its
own output folder (``batch_id=<n>``), so a batch replayed after a crash is
harmless, and the checkpoints make a restart resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.analytics import MONTHLY_TREND_SQL
from strata.plans.gold import Star, build_fact_sales, star_schema
from strata.plans.silver import cleanse_sales
from strata.schemas import CRM_SALES_DETAILS
from strata.session import scratch_path
from strata.sources.tables import table_path
from strata.streaming import stream_parquet

def keyed_lines(raw_lines: DataFrame, star: Star) -> DataFrame:
    """Cleansed, keyed order lines (fact rows) of a stream of raw order lines."""
    return build_fact_sales(cleanse_sales(raw_lines), star.products, star.customers)


def dated_lines(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull()).select(
        F.trunc("order_date", "month").alias("order_month"), "customer_key", "sales_amount", "quantity"
    )


def _start(df: DataFrame, write_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_monthly_trend(
    fact: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two queries that keep the trend of a stream of fact rows; returns both."""
    dated = dated_lines(fact)

    def write_sums(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("order_month").agg(
            F.sum("sales_amount").alias("sales"), F.sum("quantity").cast("bigint").alias("quantity")
        ).write.mode("overwrite").parquet(f"{out_dir}/sums/batch_id={batch_id}")

    def write_new_customers(first_seen: DataFrame, batch_id: int) -> None:
        first_seen.groupBy("order_month").agg(F.count("customer_key").alias("new_customers")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/customers/batch_id={batch_id}")

    pairs = dated.select("order_month", "customer_key").dropDuplicates(["order_month", "customer_key"])
    return [
        _start(dated, write_sums, f"{checkpoint}/sums", available_now),
        _start(pairs, write_new_customers, f"{checkpoint}/customers", available_now),
    ]


def current_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trend so far: every month's appended sums and new-customer counts added up."""
    sums = spark.read.parquet(f"{out_dir}/sums").groupBy("order_month").agg(
        F.sum("sales").alias("total_sales"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    customers = spark.read.parquet(f"{out_dir}/customers").groupBy("order_month").agg(
        F.sum("new_customers").alias("total_customers")
    )
    return sums.join(customers, "order_month", "left").select(
        F.year("order_month").alias("order_year"),
        "order_month",
        "total_sales",
        F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        "total_quantity",
    ).orderBy("order_month")


def monthly_trend_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    out = scratch_path(spark, "trend_stream")
    star = star_schema(spark, source_dir)
    raw = stream_parquet(spark, table_path(source_dir, "crm_sales_details"), CRM_SALES_DETAILS)
    for query in start_monthly_trend(keyed_lines(raw, star), f"{out}/data", f"{out}/checkpoint"):
        query.awaitTermination()
    return current_trend(spark, f"{out}/data")


# Reference SQL (DuckDB): the batch monthly trend over the same lines.
MONTHLY_TREND_STREAM_SQL = MONTHLY_TREND_SQL
