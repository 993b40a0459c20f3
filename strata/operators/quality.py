"""Generic data-quality checks.

A *violation* check returns the offending rows (it passes when empty); a *review*
check returns the distinct values of a column for a person to read. All are
plain filters and aggregations, so they run as distributed jobs and push their
predicates into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import as_col, trim_spaces


def duplicate_keys(df: DataFrame, key: str, include_null: bool = True, name: str = "duplicate_count") -> DataFrame:
    """Key values on more than one row (and, optionally, the NULL key on any row)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    cond = F.col(name) > 1
    if include_null:
        cond = cond | F.col(key).isNull()
    return counts.filter(cond)


def untrimmed(c: Column | str) -> Column:
    """True when a value has leading or trailing spaces; NULL is never flagged."""
    c = as_col(c)
    return c != trim_spaces(c)


def any_untrimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = untrimmed(c) if cond is None else cond | untrimmed(c)
    return df.filter(cond)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``, NULL included as one row."""
    return df.select(col).distinct()


def violations(df: DataFrame, predicate: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``predicate`` is true (NULL counts as false)."""
    flagged = df.filter(predicate)
    return flagged.select(*cols) if cols else flagged
