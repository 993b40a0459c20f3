"""Readers for the raw extract tables stored as Parquet.

A source folder holds one ``<table>.parquet`` per raw table. Reads apply the
declared schema by name and cast, so a file that stores an id as ``int`` instead of
``bigint`` still yields the declared types; Catalyst prunes unread columns and
pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.schemas import RAW_TABLES, SOURCE_LINES
from strata.sources.warehouse import Warehouse, is_warehouse


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stored_version(spark: SparkSession, source_dir: str) -> tuple:
    """Path, size and modification time of every file of the raw tables: equal only while nothing was rewritten."""
    conf = spark._jsc.hadoopConfiguration()
    found = []
    for name in RAW_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` and project it onto ``schema`` (by name, with casts)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the six raw tables, typed as declared; of a warehouse, the published bronze table."""
    if is_warehouse(spark, source_dir):
        return Warehouse(spark, source_dir).read("bronze", name)
    return read_typed(spark, table_path(source_dir, name), RAW_TABLES[name])


def read_source_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered extract files as text lines."""
    return read_typed(spark, table_path(source_dir, "source_lines"), SOURCE_LINES)


@dataclass(frozen=True)
class RawTables:
    """The six raw (bronze) tables of one load."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> RawTables:
        return cls(**{name: read_raw(spark, source_dir, name) for name in RAW_TABLES})

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in RAW_TABLES]
