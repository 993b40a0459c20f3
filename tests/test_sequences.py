"""Product sequences against counting every sequence that a made-up customer follows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from strata.plans.sequences import purchase_patterns
from strata.session import TASK_ROWS, spread


def _followed(days):
    """All sequences of two or more products on rising days."""
    found = {()}
    for day in sorted(days):
        found |= {(*s, p) for s in found for p in days[day]}
    return found


@pytest.mark.parametrize("share", [0.1, 0.3])
def test_patterns_equal_brute_force(spark, share):
    rng = random.Random(7)
    rows = [(c, rng.choice("aaabbcdefgh"), dt.date(2024, 1, rng.randint(1, 9))) for c in range(40) for _ in range(rng.randint(1, 7))]
    rows += [(99, rng.choice("ab"), dt.date(2024, 1, 1 + i % 8)) for i in range(200)]
    customers = {c: {} for c, *_ in rows}
    for customer, product, day in rows:
        customers[customer].setdefault(day, set()).add(product)
    counts = Counter(s for days in customers.values() for s in _followed(days))
    want = {s: (n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= share * len(customers)}
    got = purchase_patterns(spark.createDataFrame(rows, "customer long, product string, day date"), share).collect()
    assert {tuple(r.products): (r.customers, r.next_rate) for r in got} == want and len(got) == len(want)


def test_tasks_follow_the_number_of_rows(spark):
    rows = spark.range(1000).withColumnRenamed("id", "customer")
    assert spread(rows, 40 * TASK_ROWS + 1, "customer").rdd.getNumPartitions() == 41


def test_no_purchases(spark):
    assert purchase_patterns(spark.createDataFrame([], "customer long, product string, day date")).count() == 0
