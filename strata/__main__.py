"""Command line: ``python -m strata <command>`` (or through ``spark-submit``).

Commands:

* ``load --landing DIR --warehouse DIR [--run-id ID]``: load a delivery folder of
  extract files into the bronze tables and print the per-file report.
* ``refresh --warehouse DIR [--source DIR] [--run-id ID]``: rebuild silver, gold
  and the reports from raw tables stored as ``DIR/<table>.parquet``, or without
  ``--source`` from the warehouse's own bronze tables; rerun with the same run id
  to resume a stopped refresh. ``--as-of DATE`` and ``--load-time TIME`` (ISO format,
  by default now) set the reporting date and the load time stamped on the rows.
* ``deliver --landing DIR --warehouse DIR``: add a delivery folder to a refreshed
  warehouse with bronze tables, publish silver, gold and reports together and run the
  quality checks; takes ``--as-of`` and ``--load-time`` too.
* ``query NAME --source DIR [--output PATH]``: run one named query over raw
  tables, or over the published tables if ``DIR`` is a warehouse; print it, or write
  it as Parquet to ``PATH``.

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from strata.plans.catalog import QUERIES
from strata.plans.delivery import apply_delivery
from strata.plans.loads import bronze_tables, load_delivery_folder, refresh_warehouse
from strata.sources.delivery_files import read_delivery_files
from strata.sources.tables import RawTables
from strata.sources.warehouse import Warehouse, summary


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strata", description="Retail CRM/ERP warehouse on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load a delivery folder into bronze")
    load.add_argument("--landing", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--run-id", default=None)
    refresh = sub.add_parser("refresh", help="rebuild silver, gold and reports")
    refresh.add_argument("--source", default=None)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--run-id", default=None)
    deliver = sub.add_parser("deliver", help="bring a warehouse up to date with a delivery")
    deliver.add_argument("--landing", required=True)
    deliver.add_argument("--warehouse", required=True)
    for dated in (refresh, deliver):
        dated.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
        dated.add_argument("--load-time", type=dt.datetime.fromisoformat, default=None)
    query = sub.add_parser("query", help="run one named query")
    query.add_argument("name", choices=sorted(QUERIES))
    query.add_argument("--source", required=True)
    query.add_argument("--output", default=None)
    return parser


def show_all(df: DataFrame) -> None:
    """Print every row, fetched a partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "load":
        report = load_delivery_folder(Warehouse(spark, args.warehouse), args.landing,
                                      args.run_id or Warehouse.new_run_id())
        show_all(report)
    elif args.command == "refresh":
        warehouse = Warehouse(spark, args.warehouse)
        raw = RawTables.from_dir(spark, args.source) if args.source else bronze_tables(warehouse)
        now = dt.datetime.now().replace(microsecond=0)
        writes = refresh_warehouse(warehouse, raw, args.run_id or Warehouse.new_run_id(),
                                   args.as_of or now.date(), args.load_time or now)
        show_all(summary(spark, writes))
    elif args.command == "deliver":
        lines = read_delivery_files(spark, args.landing)
        show_all(apply_delivery(Warehouse(spark, args.warehouse), lines, args.as_of, args.load_time))
    else:
        result = QUERIES[args.name](spark, args.source)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            show_all(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
