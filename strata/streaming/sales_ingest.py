"""Stream delivered sales files into the cleansed sales table, exactly once per line.

Each micro-batch of delivered lines is parsed like the batch loader (header
binds fields; bad lines are quarantined with a reason), cleansed like the silver
sales table, and written to ``<out>/sales/batch_id=<n>`` with the rejects in
``<out>/rejected/batch_id=<n>``. The batch is then published as an extension of the
warehouse's silver sales table, under a run id of its own. A replayed batch (after a crash
between these writes and the checkpoint commit) overwrites its own folders and finds its run
published, so no row is doubled; the checkpoint makes a restart resume after the last committed batch.

Headers seen in earlier batches are kept in ``<out>/headers`` so a file whose
header and data lines arrive in different batches still parses. Data lines that
arrive before their header wait in ``<out>/waiting`` and are parsed in the batch that
first brings it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strata.plans.gold import silver_snapshot
from strata.plans.settings import LOAD_TS
from strata.plans.loads import accepted_rows_sql
from strata.plans.silver import cleanse_sales, silver_ctes_sql
from strata.schemas import SOURCE_LINES
from strata.session import scratch_path
from strata.sources.delimited import check_headers, file_headers, parse_table_lines, target_table
from strata.sources.tables import table_path
from strata.sources.warehouse import Warehouse, path_exists
from strata.streaming import stream_parquet

SALES_TABLE = "crm_sales_details"
HEADERS = StructType([
    StructField("file_name", StringType()),
    StructField("target_table", StringType()),
    StructField("header", ArrayType(StringType())),
])
OUTPUT_COLUMNS = [
    "source_file", "source_line", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", "dwh_create_date",
]


def cleanse_sales_batch(lines: DataFrame, known_headers: DataFrame | None, load_ts: dt.datetime = LOAD_TS):
    """Parse and cleanse one batch of delivered lines: ``(rows, rejects, new headers)``.

    ``known_headers`` holds the headers of files seen in earlier batches.
    """
    sales_lines = lines.filter(target_table(F.col("file_name")) == SALES_TABLE)
    new_headers = file_headers(sales_lines)
    check_headers(new_headers)
    headers = new_headers
    if known_headers is not None:
        headers = new_headers.unionByName(known_headers.select(*new_headers.columns)).dropDuplicates(["file_name"])
    parsed = parse_table_lines(sales_lines, headers, SALES_TABLE)
    accepted = parsed.accepted.withColumnRenamed("file_name", "source_file").withColumnRenamed(
        "line_no", "source_line"
    )
    rows = cleanse_sales(accepted, load_ts, carry=("source_file", "source_line"))
    return rows, parsed.rejected, new_headers


def _earlier(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` wrote to ``path``; a replayed batch rewrites its own folder."""
    if not path_exists(spark, path):
        return None
    stored = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(stored).parquet(path).filter(F.col("batch_id") < batch_id)


def start_sales_ingest(
    lines: DataFrame, out_dir: str, checkpoint: str, warehouse: Warehouse | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest query over a stream of delivered lines, which extends silver sales of ``warehouse``.

    ``out_dir`` belongs to one ``checkpoint``: a stream that starts over needs a new folder for both.
    """
    spark = lines.sparkSession
    stream_id = uuid.uuid5(uuid.NAMESPACE_URL, out_dir).hex[:16]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        headers_path, waiting_path = f"{out_dir}/headers", f"{out_dir}/waiting"
        known = _earlier(spark, headers_path, HEADERS, batch_id)
        waiting = _earlier(spark, waiting_path, SOURCE_LINES, batch_id)
        arrived = batch.persist()
        here = batch.filter(F.col("line_no") == 1).select("file_name").distinct()
        seen = here if known is None else here.unionByName(known.select("file_name"))
        if waiting is not None:
            # A header that comes again has released its lines before.
            new = here if known is None else here.join(known, "file_name", "left_anti")
            batch = batch.unionByName(waiting.select(*batch.columns).join(new, "file_name", "left_semi"))
        sales = batch.filter(target_table(F.col("file_name")) == SALES_TABLE)
        sales.join(seen, "file_name", "left_anti").write.mode("overwrite").parquet(f"{waiting_path}/batch_id={batch_id}")
        rows, rejects, new_headers = cleanse_sales_batch(batch, known)
        written = f"{out_dir}/sales/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(written)
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejected/batch_id={batch_id}")
        new_headers.select("file_name", "target_table", "header").write.mode("overwrite").parquet(
            f"{headers_path}/batch_id={batch_id}"
        )
        if warehouse is not None:
            silver = spark.read.parquet(written).drop("source_file", "source_line")
            table = ("silver", SALES_TABLE)
            warehouse.run_together({table: lambda read: silver}, f"stream-{stream_id}-{batch_id}", extended=[table])
        arrived.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleansed sales rows written so far."""
    return spark.read.parquet(f"{out_dir}/sales").select(*OUTPUT_COLUMNS)


def sales_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend a warehouse's silver sales with the delivered lines, and return the rows added."""
    out = scratch_path(spark, "sales_stream")
    lines = stream_parquet(spark, table_path(source_dir, "source_lines"), SOURCE_LINES)
    warehouse = Warehouse(spark, f"{out}/warehouse")
    stored = silver_snapshot(spark, source_dir).crm_sales_details
    warehouse.run_step("silver", {SALES_TABLE: lambda: stored}, Warehouse.new_run_id())
    start_sales_ingest(lines, f"{out}/data", f"{out}/checkpoint", warehouse).awaitTermination()
    return ingested_sales(spark, f"{out}/data")


# Reference SQL (DuckDB): silver sales over the accepted delivered sales lines, with their ids.
SALES_STREAM_INGEST_SQL = "WITH " + silver_ctes_sql(
    sales_carry="source_file, source_line, ",
    crm_sales_details="(" + accepted_rows_sql(SALES_TABLE, with_ids=True) + ")",
) + " SELECT * FROM silver_crm_sales_details"
