"""The stored summary of order days against counting, after additions in any order, on order days made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from strata.plans.periods import DAYS, SUMMARY, add_days, customers_between, rolling_customers
from strata.sources.warehouse import Warehouse

START = dt.date(2024, 1, 1)


def test_any_span_after_later_late_and_repeated_days(spark, scratch):
    rng = random.Random(3)
    rows = [(rng.randint(1, 12), START + dt.timedelta(rng.randint(0, 60))) for _ in range(150)]
    rows += [(77, START + dt.timedelta(n)) for n in range(60)]
    warehouse = Warehouse(spark, scratch)
    frame = lambda part: spark.createDataFrame([*part, (None, START), (5, None)], "customer long, day date")
    parts = [rows[:80], rows[80:], rows[:30]]
    for part in parts:
        before = warehouse.committed().get(SUMMARY)
        add_days(warehouse, frame(part))
        # What was stored stays in place.
        assert before is None or warehouse.committed()[SUMMARY].paths[: len(before.paths)] == before.paths
    summary = warehouse.read(*SUMMARY)
    assert warehouse.read(*DAYS).count() == len(set(rows))

    counted = lambda first, last: len({c for c, day in rows if first <= day <= last})
    for _ in range(8):
        first = START + dt.timedelta(rng.randint(-3, 60))
        last = first + dt.timedelta(rng.randint(0, 40))
        assert customers_between(summary, first, last) == counted(first, last)
    found = {(r.order_date, r.period_days): r.approx_customers for r in rolling_customers(summary, (1, 10)).collect()}
    assert found == {(day, n): counted(day - dt.timedelta(n - 1), day) for _, day in rows for n in (1, 10)}


def test_no_orders(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    add_days(warehouse, spark.createDataFrame([], "customer long, day date"))
    assert customers_between(warehouse.read(*SUMMARY), START, START) == 0
    assert rolling_customers(warehouse.read(*SUMMARY)).count() == 0
