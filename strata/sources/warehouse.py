"""A warehouse of Parquet tables with atomic publication and restartable runs.

Layout under a root folder every executor can reach::

    <root>/<layer>/<table>/run=<run_id>/part-*.parquet   table versions
    <root>/_commits/part-*.parquet                       append-only commit log

A write never touches a published version: each run writes its own version
folder, then appends one commit record per table (several tables that must
appear together share one record file, written by one task). Readers resolve a
table to the newest successful commit, so they see the old or the new version,
never a partial one. A version may extend the one before: its commit then names
the earlier folders too, and only the new rows are written. One run writes at a time. A run stopped part way is resumed by running again with the
same ``run_id``: tables already committed by that run are reused, the rest are
rewritten from scratch into their (unpublished) run folders.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = (
    "layer string, table_name string, run_id string, paths array<string>, row_count bigint, "
    "status string, error string, seconds double, committed_at timestamp_ntz"
)


#: Independent tables written at the same time.
TABLES_AT_ONCE = 4

#: Gives the table of a layer and name.
Reader = Callable[[str, str], DataFrame]


@dataclass(frozen=True)
class TableWrite:
    layer: str
    table_name: str
    run_id: str
    paths: tuple[str, ...]
    row_count: int | None
    status: str
    error: str | None
    seconds: float

    def record(self) -> tuple:
        return (self.layer, self.table_name, self.run_id, list(self.paths), self.row_count, self.status,
                self.error, self.seconds, dt.datetime.now(dt.UTC).replace(tzinfo=None))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is the root of a warehouse with published tables."""
    return path_exists(spark, f"{path.rstrip('/')}/_commits")


class Warehouse:
    """Versioned Parquet tables under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit records of each run, as read from the log once and extended by our own publishes.
        self._runs: dict[str, dict[tuple[str, str], TableWrite]] = {}

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex[:16]

    # -- commit log -------------------------------------------------------
    def commits(self) -> DataFrame:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def committed(self, run_id: str | None = None) -> dict[tuple[str, str], TableWrite]:
        """Newest successful commit per table (optionally only those of ``run_id``).

        The result has one row per table, so collecting it is bounded.
        """
        if run_id is not None and run_id in self._runs:
            return dict(self._runs[run_id])
        log = self.commits().filter(F.col("status") == "ok")
        if run_id is not None:
            log = log.filter(F.col("run_id") == run_id)
        latest = log.groupBy("layer", "table_name").agg(
            F.max_by(F.struct(*[c for c in log.columns if c not in ("layer", "table_name")]),
                     F.col("committed_at")).alias("c")
        )
        out = {}
        for r in latest.collect():
            c = r["c"]
            out[(r["layer"], r["table_name"])] = TableWrite(
                r["layer"], r["table_name"], c["run_id"], tuple(c["paths"]), c["row_count"], c["status"], c["error"],
                c["seconds"],
            )
        if run_id is not None:
            self._runs[run_id] = dict(out)
        return out

    def audit(self) -> DataFrame:
        """Every recorded table write: layer, table, run, rows, status, error and seconds."""
        return self.commits().select(
            "layer", "table_name", "run_id", F.col("row_count").alias("rows"), "status", "error", "seconds",
            "committed_at",
        )

    def publish(self, writes: list[TableWrite]) -> None:
        """Append the commit records of ``writes`` as one file (one task), so they appear together."""
        rows = [w.record() for w in writes]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        for w in writes:
            if w.status == "ok" and w.run_id in self._runs:
                self._runs[w.run_id][(w.layer, w.table_name)] = w

    # -- tables -----------------------------------------------------------
    def version_path(self, layer: str, table_name: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table_name}/run={run_id}"

    def write(self, layer: str, table_name: str, df: DataFrame, run_id: str) -> TableWrite:
        """Write ``df`` as this run's version of the table (not yet published).

        Rows are counted while writing; nothing is re-read.
        """
        path = self.version_path(layer, table_name, run_id)
        started = time.monotonic()
        obs = Observation(f"{layer}.{table_name}.{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path, compression="zstd")
        return TableWrite(layer, table_name, run_id, (path,), int(obs.get["rows"]), "ok", None,
                          time.monotonic() - started)

    def read(self, layer: str, table_name: str) -> DataFrame:
        return self.snapshot()(layer, table_name)

    def snapshot(self, run_id: str | None = None) -> Reader:
        """A reader of the tables as published now (or by ``run_id``); later commits don't change what it reads."""
        return self._reader(self.committed(run_id))

    def _reader(self, found: dict[tuple[str, str], TableWrite]) -> Reader:
        def read(layer: str, table_name: str) -> DataFrame:
            if (layer, table_name) not in found:
                raise KeyError(f"no published version of {layer}.{table_name} under {self.root}")
            return self.spark.read.parquet(*found[(layer, table_name)].paths)

        return read

    def _attempt(self, layer: str, name: str, build: Callable[[], DataFrame], run_id: str) -> TableWrite:
        """Write one table; a failure is recorded with its error and raised."""
        started = time.monotonic()
        try:
            return self.write(layer, name, build(), run_id)
        except Exception as exc:
            self.publish([self._failure(layer, name, run_id, exc, started)])
            raise

    @staticmethod
    def _failure(layer: str, name: str, run_id: str, exc: Exception, started: float) -> TableWrite:
        error = f"{type(exc).__name__}: {exc}"
        return TableWrite(layer, name, run_id, (), None, "failed", error, time.monotonic() - started)

    def run_together(
        self,
        tables: dict[tuple[str, str], Callable[[Reader], DataFrame]],
        run_id: str,
        extended: Collection[tuple[str, str]] = (),
    ) -> list[TableWrite]:
        """Write tables of several layers in order and publish all of them by one commit.

        Each builder gets a reader of the tables that this call wrote before it. Builders of tables in
        ``extended`` return only new rows, which are added to the published version. A run that already
        published its tables writes nothing; one that was stopped starts afresh.
        """
        done = self.committed(run_id)
        if all(key in done for key in tables):
            return [done[key] for key in tables]
        published, written = self.committed(), {}
        for key, build in tables.items():
            write = self._attempt(*key, lambda: build(self._reader(written)), run_id)
            if key in extended and key in published:
                before = published[key]
                write = replace(write, paths=before.paths + write.paths, row_count=before.row_count + write.row_count)
            written[key] = write
        self.publish(list(written.values()))
        return list(written.values())

    def run_step(
        self,
        layer: str,
        tables: dict[str, Callable[[], DataFrame]],
        run_id: str,
        together: bool = False,
    ) -> list[TableWrite]:
        """Write and publish several tables of one layer for ``run_id``.

        Tables this run already published are reused. With ``together`` the
        whole step is published by one commit file after every table is
        written, in their order; otherwise the tables must not depend on each other: some are
        written at the same time, and each is published on its own. A failing table is recorded
        with its error, and the error is raised; no later table of the step is published.
        """
        done = self.committed(run_id)
        pending: list[TableWrite] = []
        if together and all((layer, name) in done for name in tables):
            return [done[(layer, name)] for name in tables]
        if not together:
            return self._run_apart(layer, tables, run_id, done)
        for name, build in tables.items():
            pending.append(self._attempt(layer, name, build, run_id))
        self.publish(pending)
        return pending

    def _run_apart(
        self, layer: str, tables: dict[str, Callable[[], DataFrame]], run_id: str, done: dict[tuple[str, str], TableWrite]
    ) -> list[TableWrite]:
        """Write tables that don't depend on each other, some at a time, and publish each in turn."""
        results = []
        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            writes = {
                name: pool.submit(lambda name=name, build=build: self.write(layer, name, build(), run_id))
                for name, build in tables.items()
                if (layer, name) not in done
            }
            started = time.monotonic()
            for name in tables:
                if name not in writes:
                    results.append(done[(layer, name)])
                    continue
                try:
                    results.append(writes[name].result())
                except Exception as exc:
                    pool.shutdown(cancel_futures=True)
                    self.publish([self._failure(layer, name, run_id, exc, started)])
                    raise
                self.publish([results[-1]])
        return results


def summary(spark: SparkSession, writes: list[TableWrite]) -> DataFrame:
    """``layer, table_name, row_count`` of the given writes."""
    return spark.createDataFrame(
        [(w.layer, w.table_name, w.row_count) for w in writes], "layer string, table_name string, row_count bigint"
    )
