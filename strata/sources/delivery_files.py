"""Read delivered extract files as numbered text lines.

Spark's CSV reader pads short rows and drops extra fields without flagging
them, so the delivery rules (field counts, exact text, reasons per line) are
applied by :mod:`strata.sources.delimited` on plain text lines instead. This
module turns a folder of delivered files into those lines:
``file_name, delivered_at, line_no, line``.

Line numbers are assigned without funnelling a file through one task: each
scan task reads a block of a file, so a row's number is its position inside
its block plus the number of lines in the file's earlier blocks. Block line
counts come from one aggregation (one row per file block) and are broadcast
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.keys import lookup_join


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI the file scan reports."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jpath).toString().rstrip("/")


def read_delivery_files(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Lines of the files under ``root`` matching ``pattern``, numbered from 1 per file.

    ``file_name`` is the path relative to ``root`` (for example
    ``crm/cust_info_0001.csv``) and ``delivered_at`` the file's modification time.
    """
    prefix = qualified(spark, root) + "/"
    raw = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{pattern}").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Rows of one file block are contiguous in one scan task; the scan's split is
    # fixed by the file listing, so both uses of ``raw`` number rows identically.
    blocks = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.concat_ws("|", "_path", F.col("_block").cast("string")).alias("_block_id"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    keyed = raw.withColumn("_block_id", F.concat_ws("|", "_path", F.col("_block").cast("string")))
    numbered = lookup_join(keyed, offsets, "_block_id", "_block_id")
    relative = F.when(F.col("_path").startswith(prefix), F.substring(F.col("_path"), len(prefix) + 1, 1 << 30))
    return numbered.select(
        F.coalesce(relative, F.col("_path")).alias("file_name"),
        F.col("_mtime").cast("timestamp_ntz").alias("delivered_at"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace(F.col("line"), "\r$", "").alias("line"),
    )
