"""Warehouse loads: raw delivery -> bronze, bronze -> silver -> gold -> reports.

Every load writes into a :class:`~strata.sources.warehouse.Warehouse`: each
table version goes to its own folder and is published through the commit log,
so readers never see a half-written table and a stopped run resumes with the
same ``run_id``. The per-table write records rows, status and seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import (
    Star,
    build_dim_customers,
    build_dim_products,
    build_fact_sales,
    published_silver,
    published_star,
    star_sql,
)
from strata.plans.reports import customer_report, product_report, store_counts
from strata.plans.settings import AS_OF, LOAD_TS
from strata.plans.silver import SilverTables
from strata.schemas import FILE_PREFIX_TABLES, RAW_TABLES
from strata.session import scratch_path
from strata.sources.delimited import (
    check_headers,
    collect_headers,
    delivered_headers,
    parse_all_lines,
    rejected_delivery_lines,
    report_of_parsed,
    staged_column,
)
from strata.sources.delivery_files import read_delivery_files
from strata.sources.tables import RawTables, read_source_lines
from strata.sources.warehouse import TableWrite, Warehouse, summary

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
REPORT_TABLES = ("report_customers", "report_products")


def load_delivery(warehouse: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Load one delivery's text lines into the six bronze tables and quarantine rejects.

    Raises :class:`~strata.sources.delimited.HeaderMismatch` before writing
    anything if a file's header does not match its table. Every line is parsed
    in one pass and staged once, partitioned by target table; the bronze tables,
    the quarantine and the per-file report then read only their partitions. The
    bronze tables are replaced together (one commit) with the quarantine.
    """
    headers, staged = stage_delivery(warehouse, lines, run_id)
    builders = {table: (lambda t=table: accepted_rows(staged, t)) for table in RAW_TABLES}
    builders["rejected_lines"] = lambda: quarantined_lines(staged)
    warehouse.run_step("bronze", builders, run_id, together=True)
    return report_of_parsed(headers, staged)


def stage_delivery(warehouse: Warehouse, lines: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line of a delivery once and store the parse by target table: ``(file headers, parsed lines)``."""
    headers, small = collect_headers(delivered_headers(lines))
    check_headers(headers)
    staging = f"{warehouse.root}/staging/run={run_id}"
    parsed = parse_all_lines(lines, headers, small)
    parsed.write.mode("overwrite").partitionBy("target_table").parquet(staging)
    # The known schema also reads a delivery of headers only, which stages no file.
    return headers, warehouse.spark.read.schema(parsed.schema).parquet(staging)


def accepted_rows(staged: DataFrame, table: str) -> DataFrame:
    """The staged lines that became rows of ``table``."""
    rows = staged.filter((F.col("target_table") == table) & F.col("reason").isNull())
    return rows.select(*[F.col(staged_column(table, c)).alias(c) for c in RAW_TABLES[table].fieldNames()])


def quarantined_lines(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_delivery_folder(warehouse: Warehouse, root: str, run_id: str) -> DataFrame:
    """Load the delivered extract files under ``root`` (``crm/...``, ``erp/...``) into bronze."""
    return load_delivery(warehouse, read_delivery_files(warehouse.spark, root), run_id)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bronze_tables(warehouse: Warehouse) -> RawTables:
    """The published bronze tables of a warehouse, as the raw input of a refresh."""
    return RawTables(**{t: warehouse.read("bronze", t) for t in RAW_TABLES})


def refresh_silver(
    warehouse: Warehouse, raw: RawTables, run_id: str, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> list[TableWrite]:
    """Write the six silver tables; each is published as soon as it is written."""
    silver = SilverTables.from_raw(raw, as_of, load_ts)
    builders = {name: (lambda df=df: df) for name, df in silver.items()}
    return warehouse.run_step("silver", builders, run_id)


def silver_of_run(warehouse: Warehouse, run_id: str) -> SilverTables:
    return published_silver(warehouse.snapshot(run_id))


def refresh_gold(warehouse: Warehouse, silver: SilverTables, run_id: str) -> list[TableWrite]:
    """Write both dimensions and then the fact from their written keys; publish the three together."""
    spark = warehouse.spark
    paths = {t: warehouse.version_path("gold", t, run_id) for t in GOLD_TABLES}
    builders = {
        "dim_customers": lambda: build_dim_customers(silver),
        "dim_products": lambda: build_dim_products(silver),
        "fact_sales": lambda: build_fact_sales(
            silver.crm_sales_details,
            spark.read.parquet(paths["dim_products"]),
            spark.read.parquet(paths["dim_customers"]),
        ),
    }
    return warehouse.run_step("gold", builders, run_id, together=True)


def star_of_run(warehouse: Warehouse, run_id: str) -> Star:
    return published_star(warehouse.snapshot(run_id), warehouse.root)


def refresh_reports(warehouse: Warehouse, star: Star, run_id: str, as_of: dt.date = AS_OF) -> list[TableWrite]:
    done = warehouse.committed(run_id)
    counts = None
    if not all(("report", name) in done for name in REPORT_TABLES):
        counts = store_counts(star, scratch_path(warehouse.spark, "counts"))
    builders = {
        "report_customers": lambda: customer_report(star, as_of, counts=counts),
        "report_products": lambda: product_report(star, as_of, counts),
    }
    return warehouse.run_step("report", builders, run_id)


def refresh_warehouse(
    warehouse: Warehouse,
    raw: RawTables,
    run_id: str,
    as_of: dt.date = AS_OF,
    load_ts: dt.datetime = LOAD_TS,
) -> list[TableWrite]:
    """Silver, then gold, then both reports, in dependency order.

    Stops at the first failed table (after recording it) and raises. Running
    again with the same ``run_id`` reuses every table the run already published.
    """
    writes = refresh_silver(warehouse, raw, run_id, as_of, load_ts)
    writes += refresh_gold(warehouse, silver_of_run(warehouse, run_id), run_id)
    writes += refresh_reports(warehouse, star_of_run(warehouse, run_id), run_id, as_of)
    return writes


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


# Query entry points: (spark, source folder) -> DataFrame. Each writes into a
# fresh warehouse under the shared folder and reports what it wrote.

def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_delivery(_fresh_warehouse(spark), read_source_lines(spark, source_dir), Warehouse.new_run_id())


def rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_delivery_lines(read_source_lines(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    writes = refresh_silver(_fresh_warehouse(spark), RawTables.from_dir(spark, source_dir), Warehouse.new_run_id())
    return summary(spark, writes).select("table_name", "row_count")


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, run_id = _fresh_warehouse(spark), Warehouse.new_run_id()
    refresh_silver(warehouse, RawTables.from_dir(spark, source_dir), run_id)
    writes = refresh_gold(warehouse, silver_of_run(warehouse, run_id), run_id)
    return summary(spark, writes).select("table_name", "row_count")


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    writes = refresh_warehouse(_fresh_warehouse(spark), RawTables.from_dir(spark, source_dir), Warehouse.new_run_id())
    return summary(spark, writes)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver, gold and reports, and return the audit of every table write.

    One row per table: layer, table_name, rows, status, error and seconds, the
    record a load keeps instead of printing timers.
    """
    warehouse = _fresh_warehouse(spark)
    refresh_warehouse(warehouse, RawTables.from_dir(spark, source_dir), Warehouse.new_run_id())
    return warehouse.audit().select("layer", "table_name", "rows", "status", "error", "seconds")


def _reason_sql(table: str) -> str:
    """DuckDB expression for the reject reason of a data line of ``table`` (NULL if accepted)."""
    checks = []
    for f in RAW_TABLES[table].fields:
        v = f"NULLIF(fields[list_position(header, '{f.name}')], '')"
        t = f.dataType.simpleString()
        if t == "string":
            continue
        if t in ("bigint", "int"):
            ok = f"(regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {'BIGINT' if t == 'bigint' else 'INTEGER'}) IS NOT NULL)"
        elif t == "date":
            ok = f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)"
        else:
            ok = (f"(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                  f"AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
        checks.append((f"list_position(header, '{f.name}')", f"{v} IS NOT NULL AND NOT {ok}", f.name))
    if not checks:
        return "NULL"
    candidates = ", ".join(f"CASE WHEN {bad} THEN {{'pos': {pos}, 'col': '{name}'}} END" for pos, bad, name in checks)
    return f"'bad_value:' || list_min(list_filter([{candidates}], lambda x: x IS NOT NULL)).col"


# DuckDB expression: the raw table a delivered file loads into, from its name's prefix.
_TARGET_SQL = "CASE " + " ".join(
    f"WHEN starts_with(file_name, '{p}') THEN '{t}'" for p, t in FILE_PREFIX_TABLES.items()
) + " END"


def _parsed_lines_sql() -> str:
    reasons = " ".join(f"WHEN '{t}' THEN {_reason_sql(t)}" for t in RAW_TABLES)
    return f"""
WITH lines AS (SELECT *, {_TARGET_SQL} AS target_table FROM source_lines),
headers AS (SELECT file_name, string_split(line, ',') AS header FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.line, l.target_table, h.header, string_split(l.line, ',') AS fields
  FROM lines l JOIN headers h USING (file_name) WHERE l.line_no > 1
)
SELECT file_name, line_no, line, target_table, header, fields,
       CASE WHEN len(fields) != len(header) THEN 'field_count' ELSE (CASE target_table {reasons} END) END AS reason
FROM data
"""


# Reference SQL (DuckDB) over the delivered lines.
REJECTED_LINES_SQL = (
    f"SELECT file_name, line_no, line, reason FROM ({_parsed_lines_sql()}) WHERE reason IS NOT NULL"
)
LOAD_BRONZE_SQL = f"""
SELECT h.file_name, h.target_table, count(p.line_no) AS lines_read,
       count(p.line_no) FILTER (WHERE p.reason IS NULL) AS rows_loaded,
       count(p.line_no) FILTER (WHERE p.reason IS NOT NULL) AS rows_rejected
FROM (SELECT file_name, {_TARGET_SQL} AS target_table FROM source_lines WHERE line_no = 1) h
LEFT JOIN ({_parsed_lines_sql()}) p USING (file_name)
GROUP BY h.file_name, h.target_table
"""
LOAD_SILVER_SQL = star_sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM silver_{t}" for t in RAW_TABLES
))
BUILD_GOLD_SQL = star_sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in GOLD_TABLES
))
WAREHOUSE_REFRESH_SQL = star_sql(" UNION ALL ".join(
    [f"SELECT 'silver' AS layer, '{t}' AS table_name, count(*) AS row_count FROM silver_{t}" for t in RAW_TABLES]
    + [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in GOLD_TABLES]
    + ["SELECT 'report', 'report_customers', count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL "
       "THEN 1 ELSE 0 END) FROM fact_sales WHERE order_date IS NOT NULL",
       "SELECT 'report', 'report_products', count(DISTINCT product_key) + max(CASE WHEN product_key IS NULL "
       "THEN 1 ELSE 0 END) FROM fact_sales WHERE order_date IS NOT NULL"]
))



def accepted_rows_sql(table: str, with_ids: bool = False) -> str:
    """DuckDB query: the accepted data lines of ``table``'s delivered files, typed as the raw table.

    ``with_ids`` adds each line's ``source_file`` and ``source_line`` first.
    """
    casts = ["file_name AS source_file", "line_no AS source_line"] if with_ids else []
    for f in RAW_TABLES[table].fields:
        v = f"NULLIF(fields[list_position(header, '{f.name}')], '')"
        t = f.dataType.simpleString()
        if t == "string":
            casts.append(f"{v} AS {f.name}")
        elif t in ("bigint", "int"):
            casts.append(f"CAST({v} AS {'BIGINT' if t == 'bigint' else 'INTEGER'}) AS {f.name}")
        elif t == "date":
            casts.append(f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) AS {f.name}")
        else:
            casts.append(f"try_strptime({v}, '%Y-%m-%d %H:%M:%S') AS {f.name}")
    return (f"SELECT {', '.join(casts)} FROM ({_parsed_lines_sql()}) p "
            f"WHERE target_table = '{table}' AND reason IS NULL")
