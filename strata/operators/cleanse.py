"""Generic cleansing expressions for raw extract columns.

Each helper maps input columns to one output column. Transforms compose them in
one ``select`` per table so every expression reads the raw input, never another
output of the same step.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from strata.functions import as_col, idiv, trim_spaces


def split_prefix(c: Column | str, length: int, sep_from: str = "-", sep_to: str = "_") -> Column:
    """The first ``length`` characters of a composite key, with separators replaced."""
    return F.replace(F.substring(as_col(c), 1, length), F.lit(sep_from), F.lit(sep_to))


def split_rest(c: Column | str, start: int, sep_from: str = "-", sep_to: str = "_") -> Column:
    """The key from character ``start`` (1-based) onward, with separators replaced."""
    return F.replace(F.substring(as_col(c), start, 2_147_483_647), F.lit(sep_from), F.lit(sep_to))


def fill_null(c: Column | str, value) -> Column:
    return F.coalesce(as_col(c), F.lit(value))


def strip_prefix_ci(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched ignoring case."""
    c = as_col(c)
    hit = F.lower(F.substring(c, 1, len(prefix))) == F.lit(prefix.lower())
    return F.when(hit, F.substring(c, len(prefix) + 1, 2_147_483_647)).otherwise(c)


def remove_all(c: Column | str, sep: str) -> Column:
    return F.replace(as_col(c), F.lit(sep), F.lit(""))


def null_outside(c: Column | str, low, high) -> Column:
    """Keep values within ``[low, high]`` (both kept), NULL otherwise."""
    c = as_col(c)
    return F.when(c.between(F.lit(low), F.lit(high)), c)


def normalize_alias(c: Column | str, aliases: dict[str, str], blank: str = "n/a") -> Column:
    """Trim; map aliases matched ignoring case; blank or NULL to ``blank``; others stay trimmed."""
    t = trim_spaces(c)
    key = F.upper(t)
    expr = None
    for code, label in aliases.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    blank_cond = t.isNull() | (t == F.lit(""))
    expr = F.when(blank_cond, F.lit(blank)) if expr is None else expr.when(blank_cond, F.lit(blank))
    return expr.otherwise(t)


def repaired_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount: ``qty * |price|`` when the delivered amount is missing, non-positive or inconsistent."""
    s = as_col(sales).cast("bigint")
    expected = as_col(qty).cast("bigint") * F.abs(as_col(price).cast("bigint"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def derived_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: raw ``sales / qty`` (truncated) when the delivered price is missing or non-positive."""
    p = as_col(price).cast("bigint")
    return F.when(p.isNull() | (p <= 0), idiv(sales, qty)).otherwise(p)


def validity_end(start: str, partition_by: list[str], tiebreak: list[str]) -> Column:
    """End of a version's validity: the day before the next version's start, NULL for the last.

    Versions are ordered by ``start`` then ``tiebreak`` within ``partition_by``;
    the window holds only one key's versions.
    """
    order = [F.col(c).asc_nulls_first() for c in [start, *tiebreak]]
    nxt = F.lead(start).over(Window.partitionBy(*partition_by).orderBy(*order))
    return F.date_sub(F.to_date(nxt), 1)


def source_precedence(primary: Column | str, fallback: Column | str, unknown: str = "n/a") -> Column:
    """``primary`` unless it is the unknown marker (or NULL), else ``fallback``, else the marker."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(unknown)), as_col(fallback), F.lit(unknown))


def current_rows(df, end: str):
    """Versions that are still open (no end date)."""
    return df.filter(F.col(end).isNull())
