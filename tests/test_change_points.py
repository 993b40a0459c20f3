"""Level periods against every possible division of short series, and on shifts planted in made-up order lines."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from strata.plans.change_points import level_periods, level_starts


def _divisions(size, start=0):
    """All ways to cut ``size`` months into periods of three or more."""
    if size - start >= 3:
        yield [start]
    for cut in range(start + 3, size - 2):
        for rest in _divisions(size, cut):
            yield [start, *rest]


def _cost(values, starts):
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (len(values) - 1) / 2
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    spread = sum(sum((v - sum(part) / len(part)) ** 2 for v in part) for part in parts)
    return spread + 3 * math.log(len(values)) * noise * len(parts)


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_division(seed):
    rng = random.Random(seed)
    level, values = 100, []
    for _ in range(rng.randint(6, 19)):
        level = rng.choice([0, 40, 100, 400]) if rng.random() < 0.2 else level
        values.append(level + rng.randint(-9, 9))
    best = min(_cost(values, starts) for starts in _divisions(len(values)))
    found = level_starts(np.array(values, dtype=float))
    assert found[0] == 0 and all(b - a >= 3 for a, b in zip(found, [*found[1:], len(values)]))
    assert _cost(values, found) == pytest.approx(best)


def test_a_level_series_or_a_short_one_is_one_period():
    assert [level_starts(np.array(v, dtype=float)) for v in ([5] * 40, [7], [0, 0, 9, 9, 9])] == [[0]] * 3


def test_planted_shifts_and_odd_lines(spark):
    day = lambda month: dt.date(2020 + month // 12, month % 12 + 1, 15)
    rows = [("moved", day(m), (100 if m < 20 else 900) + m % 3) for m in range(40)]
    rows += [("twice", day(m), 50) for m in range(12) for _ in range(2)]
    # Sold for four months and then, after a gap of ten, again for four.
    rows += [("gap", day(m), 600 + m % 2) for m in (0, 1, 2, 3, 14, 15, 16, 17)]
    rows += [("once", day(3), None), ("never", None, 5), (None, day(1), 5)]
    found = level_periods(spark.createDataFrame(rows, "sls_prd_key string, sls_order_dt date, sls_sales int")).collect()
    month = lambda date: (date.year - 2020) * 12 + date.month - 1
    assert sorted((r.product_number, month(r.first_month), month(r.last_month), round(r.mean_sales)) for r in found) == [
        ("gap", 0, 3, 600), ("gap", 4, 13, 0), ("gap", 14, 17, 600),
        ("moved", 0, 19, 101), ("moved", 20, 39, 901), ("once", 3, 3, 0), ("twice", 0, 11, 100),
    ]


def test_no_sales(spark):
    assert level_periods(spark.createDataFrame([], "sls_prd_key string, sls_order_dt date, sls_sales int")).count() == 0
