"""Bringing a stored warehouse up to date with one delivery.

The delivery's rows join the bronze tables. Silver tables whose rows don't depend on each
other grow by the new rows alone; the others are merged or derived again. Everything,
with the star schema and both reports, is published by one commit, so readers see the
warehouse before or after the delivery. The quality checks then run on what was published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.gold import (
    build_dim_customers,
    build_dim_products,
    build_fact_sales,
    published_silver,
    published_star,
)
from strata.plans.loads import accepted_rows, accepted_rows_sql, quarantined_lines, refresh_warehouse, stage_delivery
from strata.plans.merges import merge_customers, new_versions
from strata.plans.quality import run_checks
from strata.plans.reports import customer_report, product_report, store_counts
from strata.plans.settings import AS_OF, LOAD_TS
from strata.plans.silver import (
    cleanse_demographics,
    cleanse_locations,
    cleanse_products,
    cleanse_sales,
    copy_categories,
)
from strata.schemas import RAW_TABLES
from strata.session import scratch_path
from strata.sources.tables import RawTables, read_source_lines
from strata.sources.warehouse import Reader, Warehouse

#: Arrives as a full list, which replaces the stored one.
CATEGORIES = "erp_px_cat_g1v2"


def delivery_id(lines: DataFrame) -> str:
    """A run id that follows from the delivered lines, so that the same delivery is recognised when it comes again."""
    digest = F.xxhash64("file_name", "line_no", "line").cast("decimal(38,0)")
    found = lines.agg(F.count(F.lit(1)).alias("lines"), F.sum(digest).alias("digest")).first()
    return f"delivery-{found.lines}-{int(found.digest or 0) % (1 << 64):016x}"


def apply_delivery(
    warehouse: Warehouse, lines: DataFrame, as_of: dt.date | None = None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Add a delivery's lines to a refreshed warehouse with bronze tables, and report the rows of each silver table.

    ``as_of`` and ``load_ts`` are the reporting date and the load time, by default now. Rejected lines
    go to the quarantine. A delivery that was applied before, in whole, changes nothing; a stopped one
    is applied by calling again.
    """
    now = dt.datetime.now().replace(microsecond=0)
    as_of, load_ts = as_of or now.date(), load_ts or now
    run_id = delivery_id(lines)
    if ("delivery", "accepted_lines") not in warehouse.committed(run_id):
        _publish_delivery(warehouse, lines, run_id, as_of, load_ts)
    offending = warehouse.version_path("quality", "offending_rows", run_id)
    checked = {"quality_summary": lambda: run_checks(warehouse.spark, warehouse.root, offending)}
    warehouse.run_step("quality", checked, run_id)
    return _row_counts(warehouse, run_id)


def star_tables(warehouse: Warehouse, as_of: dt.date) -> dict[tuple[str, str], Callable[[Reader], DataFrame]]:
    """Builders of the star schema and the reports, for a run that wrote the silver tables before them."""
    counts = scratch_path(warehouse.spark, "counts")
    star = lambda read: published_star(read, warehouse.root)
    return {
        ("gold", "dim_customers"): lambda read: build_dim_customers(published_silver(read)),
        ("gold", "dim_products"): lambda read: build_dim_products(published_silver(read)),
        ("gold", "fact_sales"): lambda read: build_fact_sales(
            read("silver", "crm_sales_details"), read("gold", "dim_products"), read("gold", "dim_customers")
        ),
        # The first report stores the counts that both need.
        ("report", "report_customers"): lambda read: customer_report(
            star(read), as_of, counts=store_counts(star(read), counts)
        ),
        ("report", "report_products"): lambda read: product_report(
            star(read), as_of, warehouse.spark.read.parquet(counts)
        ),
    }


def _publish_delivery(warehouse: Warehouse, lines: DataFrame, run_id: str, as_of: dt.date, load_ts: dt.datetime) -> None:
    _, staged = stage_delivery(warehouse, lines, run_id)
    accepted = staged.filter(F.col("reason").isNull()).groupBy("target_table").count()
    arrived = {row["target_table"]: row["count"] for row in accepted.collect()}
    delivered = {table: accepted_rows(staged, table) for table in RAW_TABLES}
    stored = warehouse.snapshot()

    products = stored("bronze", "crm_prd_info")
    added = delivered | {"crm_prd_info": new_versions(products, delivered["crm_prd_info"].distinct())}
    if not arrived.get(CATEGORIES):
        added[CATEGORIES] = stored("bronze", CATEGORIES)
    tables = {("bronze", table): (lambda read, rows=rows: rows) for table, rows in added.items()}
    extended = {key for key in tables if key[1] != CATEGORIES}

    tables |= {
        ("silver", "crm_cust_info"): lambda read: merge_customers(
            stored("silver", "crm_cust_info"), delivered["crm_cust_info"], load_ts
        ),
        ("silver", "crm_prd_info"): lambda read: cleanse_products(read("bronze", "crm_prd_info"), load_ts),
        ("silver", "crm_sales_details"): lambda read: cleanse_sales(delivered["crm_sales_details"], load_ts),
        # The reporting date decides which stored birthdates count.
        ("silver", "erp_cust_az12"): lambda read: cleanse_demographics(read("bronze", "erp_cust_az12"), as_of, load_ts),
        ("silver", "erp_loc_a101"): lambda read: cleanse_locations(delivered["erp_loc_a101"], load_ts),
        ("silver", CATEGORIES): lambda read: copy_categories(read("bronze", CATEGORIES), load_ts),
        ("quarantine", "rejected_lines"): lambda read: quarantined_lines(staged),
        ("delivery", "accepted_lines"): lambda read: warehouse.spark.createDataFrame(
            [(table, arrived.get(table, 0)) for table in RAW_TABLES], "table_name string, rows_delivered bigint"
        ),
    }
    tables |= star_tables(warehouse, as_of)
    extended |= {("silver", "crm_sales_details"), ("silver", "erp_loc_a101")}
    warehouse.run_together(tables, run_id, extended)


def _row_counts(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Rows of each silver table before and after the run, from the commit log, and its accepted lines."""
    earlier = F.lag("row_count").over(Window.partitionBy("table_name").orderBy("committed_at"))
    log = warehouse.commits().filter((F.col("layer") == "silver") & (F.col("status") == "ok"))
    counts = log.withColumn("rows_before", earlier).filter(F.col("run_id") == run_id)
    arrived = warehouse.snapshot(run_id)("delivery", "accepted_lines")
    return counts.join(arrived, "table_name").select(
        "table_name", "rows_before", "rows_delivered", F.col("row_count").alias("rows_after")
    )


def register_views(warehouse: Warehouse) -> list[str]:
    """Make the published tables temporary views, all as of one commit, and return the views' names.

    The star schema and the reports keep their names; other tables are named after their layer, as in
    ``silver_crm_cust_info``.
    """
    found = warehouse.committed()
    names = []
    for layer, table in sorted(found):
        name = table if layer in ("gold", "report") else f"{layer}_{table}"
        warehouse.spark.read.parquet(*found[(layer, table)].paths).createOrReplaceTempView(name)
        names.append(name)
    return names


def refreshed_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse under the shared folder, with bronze tables and all that follows from them."""
    warehouse, run_id = Warehouse(spark, scratch_path(spark, "warehouse")), Warehouse.new_run_id()
    raw = RawTables.from_dir(spark, source_dir)
    warehouse.run_step("bronze", {name: (lambda df=df: df) for name, df in raw.items()}, run_id)
    refresh_warehouse(warehouse, raw, run_id)
    return warehouse


def delivery_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse from the raw tables, then apply the delivered lines."""
    return apply_delivery(refreshed_warehouse(spark, source_dir), read_source_lines(spark, source_dir), AS_OF, LOAD_TS)


def _counts_sql(table: str) -> str:
    new = f"({accepted_rows_sql(table)})"
    before, arrived = f"(SELECT count(*) FROM {table})", f"(SELECT count(*) FROM {new})"
    after = f"{before} + {arrived}"
    if table == "crm_cust_info":
        before = f"(SELECT count(DISTINCT cst_id) FROM {table})"
        after = f"(SELECT count(DISTINCT cst_id) FROM (SELECT cst_id FROM {table} UNION ALL SELECT cst_id FROM {new}))"
    elif table == "crm_prd_info":
        after = f"{before} + (SELECT count(*) FROM (SELECT * FROM {new} EXCEPT SELECT * FROM {table}))"
    elif table == CATEGORIES:
        after = f"CASE WHEN {arrived} > 0 THEN {arrived} ELSE {before} END"
    return f"SELECT '{table}' AS table_name, {before} AS rows_before, {arrived} AS rows_delivered, {after} AS rows_after"


# Reference SQL (DuckDB): rows of the silver tables over the raw rows without and with the delivery.
DELIVERY_REFRESH_SQL = " UNION ALL ".join(map(_counts_sql, RAW_TABLES))
