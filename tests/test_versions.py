"""Changes between two published versions of a warehouse against counting rows in Python."""

from __future__ import annotations

import datetime as dt
from strata.plans.versions import  row_changes


def test_repeated_and_null_rows_count(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id int, name string")
    before = frame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c"), (None, None)])
    after = frame([(1, "a"), (2, None), (3, "d"), (None, None), (None, None)])
    assert sorted(row_changes(before, after).collect(), key=str) == [(1, "a", -2), (3, "c", -1), (3, "d", 1), (None, None, 1)]
