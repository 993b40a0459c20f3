"""Watch delivered sales files as they arrive, and report orders that stay incomplete.

An order gets seven days from its first delivery. If, by then, fewer of its lines have arrived
than the stored sales hold, the order is reported once, as soon as a later file shows
that the days are over. The clock is the time of the files, not of the machine, so a stream that
reads an archive raises the same alerts as one that ran all along.

Spark's state store keeps every order's lines with their times of arrival. Orders whose days still
run are also kept in ``<out>/pending``, since no new line may come to wake them. A batch reads what
the one before left and writes folders of its own (``batch_id=<n>``), so a batch repeated after
a crash writes the same alerts to the same place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.schemas import CRM_SALES_DETAILS, CRM_SALES_DELIVERIES
from strata.session import scratch_path
from strata.sources.tables import read_raw, table_path
from strata.sources.warehouse import path_exists
from strata.streaming import stream_parquet

GRACE = dt.timedelta(days=7)
ALERTS = "order_number string, first_delivered_at timestamp_ntz, lines_expected bigint, lines_delivered bigint"
ORDER = "sls_ord_num"
#: What tells the lines of an order apart.
LINE = [c for c in CRM_SALES_DETAILS.fieldNames() if c != ORDER]


def expected_lines(sales: DataFrame) -> DataFrame:
    """How many different lines each stored order has. Repeated lines merge before they are shuffled by order."""
    lines = sales.where(F.col(ORDER).isNotNull()).select(ORDER, *LINE).distinct()
    return lines.groupBy(F.col(ORDER).alias("expected_order")).agg(F.count(F.lit(1)).alias("lines_expected"))


def arrived_orders(deliveries: DataFrame) -> DataFrame:
    """Each order with its first and last time of delivery and its lines, as a stream of changed orders."""
    line = F.struct("delivered_at", *LINE)
    return deliveries.where(F.col(ORDER).isNotNull()).groupBy(F.col(ORDER).alias("order_number")).agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.collect_set(line).alias("lines"),
    )


def delivered_in_time(lines: str, deadline) -> F.Column:
    """How many different lines arrived up to ``deadline``; copies of a line count once."""
    in_time = F.filter(lines, lambda line: line["delivered_at"] <= deadline)
    different = F.array_distinct(F.transform(in_time, lambda line: F.struct(*[line[c] for c in LINE])))
    return F.size(different).cast("bigint")


def start_order_alerts(
    deliveries: DataFrame, sales: DataFrame, out_dir: str, checkpoint: str, grace: dt.timedelta = GRACE, available_now: bool = True
) -> StreamingQuery:
    """Start the watch over a stream of delivered lines, which must come in the order of ``delivered_at``.

    ``sales`` are the stored order lines. Their counts per order are written to ``out_dir`` at the first
    start, and used from there.
    """
    spark = deliveries.sparkSession
    expected_path = f"{out_dir}/expected"
    if not path_exists(spark, f"{expected_path}/_SUCCESS"):
        expected_lines(sales).write.mode("overwrite").parquet(expected_path)
    expected = spark.read.parquet(expected_path)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        folder = lambda kind, batch: f"{out_dir}/{kind}/batch_id={batch}"
        changed.persist()
        now = changed.agg(F.max("last_delivered_at")).first()[0]
        orders = changed.drop("last_delivered_at")
        deadline = F.col("first_delivered_at") + F.lit(grace)
        if batch_id:
            before = spark.read.parquet(folder("clock", batch_id - 1)).first()[0]
            now = max(filter(None, (now, before)), default=None)
            waiting = spark.read.parquet(folder("pending", batch_id - 1))
            # Orders whose days were over before this batch have been judged.
            open_orders = orders if before is None else orders.where(deadline >= F.lit(before))
            orders = open_orders.unionByName(waiting.join(changed, "order_number", "left_anti"))
        over = deadline < F.lit(now).cast("timestamp_ntz")
        judged = orders.where(over).withColumn("lines_delivered", delivered_in_time("lines", deadline))
        late = judged.join(expected, F.col("order_number") == F.col("expected_order"))
        alerts = late.where("lines_delivered < lines_expected").select(
            "order_number", "first_delivered_at", "lines_expected", "lines_delivered"
        )
        alerts.write.mode("overwrite").parquet(folder("alerts", batch_id))
        orders.where(~F.coalesce(over, F.lit(False))).write.mode("overwrite").parquet(folder("pending", batch_id))
        clock = spark.createDataFrame([(now,)], "clock timestamp_ntz")
        clock.write.mode("overwrite").parquet(folder("clock", batch_id))
        changed.unpersist()

    writer = arrived_orders(deliveries).writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raised_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    if not path_exists(spark, f"{out_dir}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts/batch_id=*")


def incomplete_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the weekly sales files that still lack stored lines seven days after their first delivery."""
    out = scratch_path(spark, "order_alerts")
    files = stream_parquet(spark, table_path(source_dir, "crm_sales_deliveries"), CRM_SALES_DELIVERIES)
    sales = read_raw(spark, source_dir, "crm_sales_details")
    start_order_alerts(files, sales, f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return raised_alerts(spark, f"{out}/data")


# Reference SQL (DuckDB) over the raw tables.
_LINE_SQL = ", ".join(CRM_SALES_DETAILS.fieldNames())
INCOMPLETE_ORDER_ALERTS_SQL = f"""
WITH lines AS (
  SELECT {_LINE_SQL}, min(delivered_at) AS arrived FROM crm_sales_deliveries WHERE sls_ord_num IS NOT NULL GROUP BY ALL
), firsts AS (SELECT sls_ord_num, min(arrived) AS first_delivered_at FROM lines GROUP BY ALL),
delivered AS (
  SELECT sls_ord_num, first_delivered_at, count(*) FILTER (arrived <= first_delivered_at + INTERVAL 7 DAY) AS lines_delivered
  FROM lines JOIN firsts USING (sls_ord_num) GROUP BY ALL
), expected AS (
  SELECT sls_ord_num, count(*) AS lines_expected
  FROM (SELECT DISTINCT {_LINE_SQL} FROM crm_sales_details WHERE sls_ord_num IS NOT NULL) GROUP BY ALL
)
SELECT sls_ord_num AS order_number, first_delivered_at, lines_expected, lines_delivered
FROM delivered JOIN expected USING (sls_ord_num)
WHERE lines_delivered < lines_expected
  AND first_delivered_at + INTERVAL 7 DAY < (SELECT max(delivered_at) FROM crm_sales_deliveries)
"""
