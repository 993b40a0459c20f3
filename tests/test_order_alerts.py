"""Alerts for incomplete orders, over deliveries that the test makes up and lands one after another."""

from __future__ import annotations

import datetime as dt
import random

from strata.schemas import CRM_SALES_DELIVERIES, CRM_SALES_DETAILS
from strata.streaming import stream_parquet
from strata.streaming.order_alerts import raised_alerts, start_order_alerts

START = dt.datetime(2024, 1, 1, 6)


def _line(order, n):
    return (order, f"P{n}", 1, 20240101, None, 0, n, 1, n)


def _deliveries(rng, orders):
    """Weekly files: lines come whole, late, twice, exactly at the end of the seven days or never."""
    files = [[] for _ in range(8)]
    for order, size in orders.items():
        first = rng.randrange(7)
        for n in range(size):
            week = min(7, first + rng.choice([0, 0, 0, 1, 2, 99]))
            files[week].append(_line(order, n))
            if rng.random() < 0.2:
                files[min(7, week + 1)].append(_line(order, n))
    files[3].append(_line(None, 1))
    return [(START + dt.timedelta(days=7 * i, seconds=i % 2), lines) for i, lines in enumerate(files)]


def _expected(files, orders):
    found = set()
    for order, size in orders.items():
        times = [(at, line) for at, lines in files for line in lines if line[0] == order]
        if times and order != "new":
            first = min(at for at, _ in times)
            end = first + dt.timedelta(days=7)
            arrived = len({line for at, line in times if at <= end})
            if arrived < size and max(at for at, _ in files) > end:
                found.add((order, first, size, arrived))
    return found


def test_alerts_come_once_and_survive_restarts(spark, scratch):
    rng = random.Random(1)
    orders = {f"SO{i}": rng.randint(1, 5) for i in range(60)} | {"new": 2}
    files = _deliveries(rng, orders)
    sales = [_line(o, n) for o, size in orders.items() if o != "new" for n in range(size)] + [_line("never sent", 1), _line(None, 2)]
    sales = spark.createDataFrame(sales + sales[:50], CRM_SALES_DETAILS)
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def land(number):
        at, lines = files[number]
        rows = [(f"crm/sales_{number}.csv", at, i + 2, *line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, CRM_SALES_DELIVERIES).coalesce(1).write.mode("append").parquet(landing)

    def watch():
        stream = stream_parquet(spark, landing, CRM_SALES_DELIVERIES, files_per_batch=1)
        start_order_alerts(stream, sales, out, f"{scratch}/checkpoint").awaitTermination()
        return sorted(map(tuple, raised_alerts(spark, out).collect()))

    for number in range(len(files)):
        land(number)
        if number in (0, 3, 7):  # between these, the watch is stopped
            assert watch() == sorted(_expected(files[: number + 1], orders))
    assert len(watch()) > 10
