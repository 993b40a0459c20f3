"""Merging a delivery into stored silver tables.

* Customers: a delivered record replaces the stored one when it is newer; new
  ids are inserted; other ids keep their row. The stored table is kept in hash
  buckets of the customer id; an upsert reads, merges and rewrites only the
  buckets the delivery touches. :func:`merge_customers` is the same merge on
  whole tables.
* Product history: delivered versions not already stored are appended, and the
  validity ranges of the affected product keys are re-derived.
* Customer history: every record of a customer is kept, with the period in which it
  was the newest.

All merges are idempotent: applying the same delivery again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.loads import accepted_rows_sql
from strata.plans.settings import LOAD_TS
from strata.plans.silver import (
    load_stamp,
    cleanse_customers,
    cleanse_products,
    customer_columns,
    latest_customer_rows,
    silver_ctes_sql,
)
from strata.schemas import RAW_TABLES
from strata.session import scratch_path
from strata.sources.delimited import parse_delivery
from strata.sources.tables import read_raw, read_source_lines
from strata.sources.warehouse import Warehouse

CUSTOMER_KEYS = ["cst_id"]
HISTORY_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "valid_from",
]


def merge_customers(stored: DataFrame, delivered_raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Upsert raw delivered customer records into the stored silver customer table.

    Equivalent to cleansing the union of every record ever delivered, because
    keeping the latest row per id is associative under the same total order.
    """
    delivered = customer_columns(delivered_raw)
    cols = delivered.columns
    touched_ids = delivered.select(*CUSTOMER_KEYS).distinct()
    untouched = stored.join(touched_ids, CUSTOMER_KEYS, "left_anti")
    touched = stored.join(touched_ids, CUSTOMER_KEYS, "left_semi").select(*cols)
    merged = latest_customer_rows(touched.unionByName(delivered)).select(*cols, load_stamp(load_ts))
    return untouched.select(*cols, "dwh_create_date").unionByName(merged)


def new_versions(stored_raw: DataFrame, delivered_raw: DataFrame) -> DataFrame:
    """Delivered product rows not equal (NULLs equal) to any stored row."""
    cond = None
    for c in stored_raw.columns:
        eq = delivered_raw[c].eqNullSafe(stored_raw[c])
        cond = eq if cond is None else cond & eq
    return delivered_raw.join(stored_raw, cond, "left_anti")


def merge_product_history(stored_raw: DataFrame, delivered_raw: DataFrame,
                          load_ts: dt.datetime = LOAD_TS) -> tuple[DataFrame, DataFrame]:
    """Return ``(new raw history, silver products)`` after appending the delivery."""
    history = stored_raw.unionByName(new_versions(stored_raw, delivered_raw))
    return history, cleanse_products(history, load_ts)


def upsert_customers(warehouse: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Apply a delivery's customer files to the warehouse's silver customer table, which refreshes and gold use too.

    Readers see the table before or after the delivery, never a mix. Rejected customer lines go
    to the quarantine. Applying a delivery again, or after a stop, gives the same table.
    """
    parsed = parse_delivery(lines, ["crm_cust_info"])["crm_cust_info"]
    warehouse.run_step("quarantine", {"crm_cust_info": lambda: parsed.rejected}, run_id)
    if ("silver", "crm_cust_info") in warehouse.committed():
        merged = lambda: merge_customers(warehouse.read("silver", "crm_cust_info"), parsed.rows())
    else:
        merged = lambda: cleanse_customers(parsed.rows())
    warehouse.run_step("silver", {"crm_cust_info": merged}, run_id)
    return warehouse.read("silver", "crm_cust_info")


def append_product_history(warehouse: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Append a delivery's product versions to the raw history and republish silver products."""
    parsed = parse_delivery(lines, ["crm_prd_info"])["crm_prd_info"]
    stored_raw = warehouse.read("bronze", "crm_prd_info")
    history, _ = merge_product_history(stored_raw, parsed.rows())
    warehouse.run_step("quarantine", {"crm_prd_info": lambda: parsed.rejected}, run_id)
    warehouse.run_step("bronze", {"crm_prd_info": lambda: history}, run_id)
    merged_raw = warehouse.read("bronze", "crm_prd_info")
    warehouse.run_step("silver", {"crm_prd_info": lambda: cleanse_products(merged_raw)}, run_id)
    return warehouse.read("silver", "crm_prd_info")


def customer_versions(records: DataFrame) -> DataFrame:
    """One row per customer and ``valid_from``, valid until the day before the customer's next one.

    A NULL ``valid_from`` comes before all dates. Of several records of one day the one that sorts
    first is kept whole, so the result doesn't depend on the order in which records arrive.
    """
    keys = ["cst_id", "valid_from"]
    kept = [c for c in HISTORY_COLUMNS if c not in keys]
    one = records.groupBy(*keys).agg(F.min(F.struct(*kept)).alias("record")).select(*keys, "record.*")
    following = F.lead("valid_from").over(Window.partitionBy("cst_id").orderBy(F.col("valid_from").asc_nulls_first()))
    return one.select(*HISTORY_COLUMNS, F.date_sub(following, 1).alias("valid_to"))


def history_records(raw: DataFrame) -> DataFrame:
    """Cleansed customer records, dated by their creation."""
    return customer_columns(raw).withColumnRenamed("cst_create_date", "valid_from").select(*HISTORY_COLUMNS)


def extend_customer_history(warehouse: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Merge a delivery's customer files into the warehouse's stored customer history.

    A record that arrives late splits the period into which it falls. Rejected lines go to the quarantine.
    """
    parsed = parse_delivery(lines, ["crm_cust_info"])["crm_cust_info"]
    stored = warehouse.read("silver", "customer_history").select(*HISTORY_COLUMNS)
    merged = customer_versions(stored.unionByName(history_records(parsed.rows())))
    warehouse.run_together({
        ("quarantine", "customer_history"): lambda read: parsed.rejected,
        ("silver", "customer_history"): lambda read: merged,
    }, run_id)
    return warehouse.read("silver", "customer_history")


# Query entry points: seed a fresh warehouse from the raw tables, then merge the
# delivered lines into it.

def customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    seed = Warehouse.new_run_id()
    stored = cleanse_customers(read_raw(spark, source_dir, "crm_cust_info"))
    warehouse.run_step("silver", {"crm_cust_info": lambda: stored}, seed)
    return upsert_customers(warehouse, read_source_lines(spark, source_dir), Warehouse.new_run_id())


def product_history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    seed = Warehouse.new_run_id()
    raw = read_raw(spark, source_dir, "crm_prd_info")
    warehouse.run_step("bronze", {"crm_prd_info": lambda: raw}, seed)
    return append_product_history(warehouse, read_source_lines(spark, source_dir), Warehouse.new_run_id())


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    first = customer_versions(history_records(read_raw(spark, source_dir, "crm_cust_info")))
    warehouse.run_step("silver", {"customer_history": lambda: first}, Warehouse.new_run_id())
    return extend_customer_history(warehouse, read_source_lines(spark, source_dir), Warehouse.new_run_id())


# Reference SQL (DuckDB): silver cleansing applied to the union of stored and delivered rows.
_CUSTOMER_UNION = f"(SELECT * FROM crm_cust_info UNION ALL {accepted_rows_sql('crm_cust_info')})"
CUSTOMER_UPSERT_SQL = (
    f"WITH {silver_ctes_sql(crm_cust_info=_CUSTOMER_UNION)} SELECT * FROM silver_crm_cust_info"
)
_PRODUCT_COLUMNS = RAW_TABLES["crm_prd_info"].fieldNames()
_PRODUCT_UNION = (
    f"(SELECT * FROM crm_prd_info UNION ALL SELECT * FROM ({accepted_rows_sql('crm_prd_info')}) d "
    f"WHERE NOT EXISTS (SELECT 1 FROM crm_prd_info s WHERE "
    + " AND ".join(f"s.{c} IS NOT DISTINCT FROM d.{c}" for c in _PRODUCT_COLUMNS) + "))"
)
PRODUCT_HISTORY_MERGE_SQL = (
    f"WITH {silver_ctes_sql(crm_prd_info=_PRODUCT_UNION)} SELECT * FROM silver_crm_prd_info"
)
CUSTOMER_HISTORY_SQL = f"""
WITH records AS (
  SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         CAST(cst_create_date AS DATE) AS valid_from
  FROM {_CUSTOMER_UNION} WHERE cst_id IS NOT NULL
),
first_of_day AS (
  SELECT * FROM records QUALIFY row_number() OVER (
    PARTITION BY cst_id, valid_from
    ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status, cst_gndr
  ) = 1
)
SELECT *, CAST(lead(valid_from) OVER (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST) - 1 AS DATE) AS valid_to
FROM first_of_day
"""
