"""Orders that weekly files delivered but the warehouse never got."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.delivery import refreshed_warehouse, star_tables
from strata.plans.gold import build_fact_sales
from strata.plans.loads import GOLD_TABLES
from strata.plans.settings import AS_OF, LOAD_TS
from strata.plans.silver import SilverTables, cleanse_sales, silver_ctes_sql
from strata.schemas import CRM_SALES_DELIVERIES, CRM_SALES_DETAILS
from strata.sources.tables import read_typed, table_path
from strata.sources.warehouse import Warehouse

LINE = CRM_SALES_DETAILS.fieldNames()
SOURCE = ("source_file", "source_line")
DELIVERIES, MISSED = ("bronze", "crm_sales_deliveries"), ("recovery", "missed_lines")
SALES = "crm_sales_details"


def missed_lines(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Delivered lines, as they came, of orders that ``sales`` lacks. Equal lines are copies and count as the first one."""
    known = sales.select("sls_ord_num").distinct()
    missed = deliveries.where("sls_ord_num IS NOT NULL").join(known, "sls_ord_num", "left_anti")
    lines = missed.groupBy(*LINE).agg(F.min(F.struct("delivered_at", "file_name", "line_no")).alias("first"))
    return lines.select(F.col("first.file_name").alias("source_file"), F.col("first.line_no").alias("source_line"), *LINE)


def store_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Keep delivered sales files as a raw table of the warehouse; lines that it has are not added again."""
    new = deliveries
    if DELIVERIES in warehouse.committed():
        new = deliveries.join(warehouse.read(*DELIVERIES).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        new = new.select(*deliveries.columns)
        if new.isEmpty():
            return
    warehouse.run_together({DELIVERIES: lambda read: new}, Warehouse.new_run_id(), extended=[DELIVERIES])


def recover_orders(
    warehouse: Warehouse, deliveries: DataFrame, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> DataFrame:
    """Add missed orders to the stored sales, and return their lines as cleansed, each with the file and line it came from.

    The lines join the raw and the silver sales, so that a later refresh keeps them. They are published by one commit with
    the star schema and the reports. Where no order is missed, as after an earlier call, nothing is published.
    """
    store_deliveries(warehouse, deliveries)
    stored = warehouse.snapshot()
    missed = missed_lines(stored(*DELIVERIES), stored("silver", SALES))
    if missed.isEmpty():
        return cleanse_sales(missed, load_ts, SOURCE).drop("dwh_create_date")
    run_id = Warehouse.new_run_id()
    # The folder of this run alone: the table also names those of earlier recoveries.
    found = lambda: warehouse.spark.read.parquet(warehouse.version_path(*MISSED, run_id))
    tables = {
        MISSED: lambda read: missed,
        ("bronze", SALES): lambda read: found().select(*LINE),
        ("silver", SALES): lambda read: cleanse_sales(found(), load_ts),
    }
    extended = set(tables)
    others = [name for name in SilverTables.__dataclass_fields__ if name != SALES]
    star = star_tables(warehouse, as_of)
    published, silver = warehouse.committed(), [("silver", name) for name in SilverTables.__dataclass_fields__]
    gold = [("gold", name) for name in GOLD_TABLES]
    if len({published[key].run_id if key in published else None for key in silver + gold}) == 1:
        # The dimensions follow from the stored silver tables, so they and their keys stay: the fact grows by the new lines.
        star |= {("gold", name): (lambda read, name=name: stored("gold", name).limit(0)) for name in GOLD_TABLES[:2]}
        star["gold", "fact_sales"] = lambda read: build_fact_sales(
            cleanse_sales(found(), load_ts), stored("gold", "dim_products"), stored("gold", "dim_customers")
        )
        extended |= set(gold)
    # The other silver tables stay as published.
    current = lambda read: lambda layer, name: stored(layer, name) if layer == "silver" and name in others else read(layer, name)
    tables |= {key: (lambda read, build=build: build(current(read))) for key, build in star.items()}
    warehouse.run_together(tables, run_id, extended)
    return cleanse_sales(found(), load_ts, SOURCE).drop("dwh_create_date")


def missed_orders_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover the orders of the weekly sales files into a warehouse that was refreshed from the raw tables."""
    deliveries = read_typed(spark, table_path(source_dir, "crm_sales_deliveries"), CRM_SALES_DELIVERIES)
    return recover_orders(refreshed_warehouse(spark, source_dir), deliveries)


# Reference SQL (DuckDB) over the raw tables.
_COLUMNS = ", ".join(LINE)
_MISSED = f"""(
  SELECT first.file_name AS source_file, first.line_no AS source_line, {_COLUMNS} FROM (
    SELECT min({{'delivered_at': delivered_at, 'file_name': file_name, 'line_no': line_no}}) AS first, {_COLUMNS}
    FROM crm_sales_deliveries
    WHERE sls_ord_num IS NOT NULL
      AND sls_ord_num NOT IN (SELECT sls_ord_num FROM crm_sales_details WHERE sls_ord_num IS NOT NULL)
    GROUP BY ALL))"""
MISSED_ORDERS_RECOVERY_SQL = f"""
WITH {silver_ctes_sql("source_file, source_line,", crm_sales_details=_MISSED)}
SELECT * EXCLUDE (dwh_create_date) FROM silver_crm_sales_details
"""
