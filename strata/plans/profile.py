"""Profiles of the warehouse tables: row counts per layer and per-column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import silver_snapshot, star_schema, star_sql
from strata.schemas import RAW_TABLES
from strata.sources.tables import RawTables


def row_counts(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``(layer, table_name, row_count)`` for each table, computed in one job."""
    out = None
    for layer, name, df in tables:
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, source_dir)
    silver = silver_snapshot(spark, source_dir)
    star = star_schema(spark, source_dir)
    tables = (
        [("bronze", n, df) for n, df in raw.items()]
        + [("silver", n, df) for n, df in silver.items()]
        + [("gold", n, df) for n, df in star.items()]
    )
    return row_counts(tables)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Position, type, NULL count and exact distinct count of every column of ``df``.

    The table is scanned once: every row becomes one ``(position, value text)``
    pair per column, deduplicated per column (map-side first, so frequent values
    and NULLs collapse before the shuffle), then counted per column. Text forms of
    the values are exact and distinct per type, so distinct texts are distinct values.
    """
    fields = df.schema.fields
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.col(f.name).cast("string").alias("value"))
            for i, f in enumerate(fields)
        ])).alias("p")
    ).select("p.position", "p.value")
    per_value = pairs.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    meta = df.sparkSession.createDataFrame(
        [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "table_name string, column_name string, position int, data_type string",
    )
    # A column whose values are all missing still gets a row (the table may be empty).
    return meta.join(F.broadcast(stats), "position", "left").select(
        "table_name", "column_name", "position", "data_type",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, source_dir)
    out = None
    for name, df in raw.items():
        prof = profile_columns(name, df)
        out = prof if out is None else out.unionByName(prof)
    return out


# Reference SQL (DuckDB).
TABLE_PROFILE_SQL = star_sql(" UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES]
    + [f"SELECT 'silver', '{t}', count(*) FROM silver_{t}" for t in RAW_TABLES]
    + [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in ("dim_customers", "dim_products", "fact_sales")]
))


def _column_profile_sql() -> str:
    parts = []
    for table, schema in RAW_TABLES.items():
        for i, f in enumerate(schema.fields):
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) - count({f.name}) AS null_count, "
                f"count(DISTINCT {f.name}) AS distinct_count FROM {table}"
            )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
