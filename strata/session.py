"""Session settings and the shared work folder.

Intermediate results that cut lineage (checkpoints, materialised snapshots) live
under the folder the cluster names in ``spark.checkpoint.dir``. The library never
invents a machine-local folder: a session without that setting is an error,
except in :func:`local_session`, which callers use for local runs and tests and
which must be given a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task of :func:`spread` sorts or groups.
TASK_ROWS = 500_000

# Settings the jobs are designed for: adaptive execution re-plans joins, coalesces
# small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(
    checkpoint_dir: str,
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "strata",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests, with its own checkpoint folder."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.checkpoint.dir", checkpoint_dir)
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and materialised intermediates."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(configured)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared folder."""
    return "/".join([shared_dir(spark), "strata", *parts, uuid.uuid4().hex])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` into tasks of at most about ``TASK_ROWS``.

    Spark sizes tasks by the bytes that were shuffled. Rows of a few numbers compress so well that such a task can
    need gigabytes to sort them. Join the result by inner joins: Spark moves semi and anti joins to before the dealing.
    """
    return df.repartition(max(shuffle_partitions(df.sparkSession), -(-rows // TASK_ROWS)), *keys)
