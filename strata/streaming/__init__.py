"""Structured Streaming jobs: continuous ingestion of delivered sales lines and a
continuously maintained monthly trend.

Both jobs keep their progress in a checkpoint folder and write each micro-batch
idempotently (a replayed batch overwrites its own output), so a query stopped at
any point and started again ends with the same rows: none lost, none doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def is_directory(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files arriving under ``path`` as a stream, oldest files first.

    ``path`` is a landing folder, whose deliveries may sit in subfolders (or a
    single file, read as a one-file landing folder). ``files_per_batch`` bounds
    each micro-batch.
    """
    source = path if is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
