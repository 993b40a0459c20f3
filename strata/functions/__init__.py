"""Column expressions shared by every layer.

All helpers return Spark ``Column`` objects built from built-in functions, so they
stay inside whole-stage code generation and never call back into Python.

The arithmetic follows the warehouse's integer conventions: integer division and
integer means truncate toward zero, calendar differences count boundaries
crossed, and money is carried as ``bigint``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col",
    "idiv",
    "iavg",
    "months",
    "years",
    "decode",
    "trim_spaces",
    "int_to_date",
    "round_half_away_div",
    "percent_text",
    "band",
    "first_label",
    "null_safe_concat",
]


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL."""
    a, b = as_col(a), as_col(b)
    return _div(a.cast("bigint"), F.nullif(b.cast("bigint"), F.lit(0).cast("bigint")))


def _div(a: Column, b: Column) -> Column:
    # div() truncates toward zero: div(-7, 2) = -3.
    return F.call_function("div", a, b)


def iavg(c: Column | str) -> Column:
    """Aggregate: integer mean of the non-NULL values, truncated toward zero."""
    c = as_col(c)
    return idiv(F.sum(c.cast("bigint")), F.count(c))


def months(a: Column | str, b: Column | str) -> Column:
    """Month boundaries crossed from ``a`` to ``b``: 31 Jan to 1 Feb is 1."""
    a, b = as_col(a), as_col(b)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def years(a: Column | str, b: Column | str) -> Column:
    """Year boundaries crossed from ``a`` to ``b``: 31 Dec to 1 Jan is 1."""
    return F.year(as_col(b)) - F.year(as_col(a))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only (tabs stay)."""
    return F.trim(as_col(c))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; anything else, NULL included, is ``default``."""
    key = F.upper(trim_spaces(c))
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(key == F.lit(code), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    0, NULL, negative values, values whose text is not eight characters and
    impossible calendar dates all give NULL. With ``strict``, an eight-digit
    value that is not a real calendar date (such as 20230230) fails the job.
    """
    c = as_col(c)
    eight_digits = c.between(10_000_000, 99_999_999)
    year, month, day = _div(c, F.lit(10_000)), _div(c, F.lit(100)) % 100, c % 100
    date = lambda d: F.make_date(year.cast("int"), month.cast("int"), d.cast("int"))
    # make_date() fails on impossible dates, so only days that some month lacks need a look at theirs.
    parsed = F.when(eight_digits & month.between(1, 12), F.when(day.between(1, 28), date(day)).when(
        day.between(29, 31), F.when(day <= F.dayofmonth(F.last_day(date(F.lit(1)))), date(day))))
    if not strict:
        return parsed
    impossible = F.raise_error(F.concat(F.lit("impossible yyyyMMdd date: "), c.cast("string"))).cast("date")
    return F.when(eight_digits & parsed.isNull(), impossible).otherwise(parsed)


def round_half_away_div(num: Column, den: Column) -> Column:
    """Exact ``round(num / den)`` with halves rounded away from zero, on integers.

    Works in ``decimal(38,0)`` so large sums cannot overflow; NULL when ``den``
    is 0 or either side is NULL.
    """
    n = num.cast("decimal(38,0)")
    d = F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    twice, by = F.abs(n) * 2 + F.abs(d), F.abs(d) * 2
    # div() returns 64 bits; a multiple of the divisor divides exactly in decimal.
    q = ((twice - twice % by) / by).cast("decimal(38,0)")
    return F.when((n < 0) != (d < 0), -q).otherwise(q).cast("decimal(38,0)")


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places, as text.

    Written without trailing zeros or a trailing point and followed by ``%``:
    4 of 8 is ``50%``, 3 of 8 is ``37.5%``. NULL when either side is NULL or the
    whole is 0. Integer arithmetic keeps the text exact.
    """
    hundredths = round_half_away_div(as_col(part).cast("decimal(38,0)") * 10000, as_col(whole))
    mag = F.abs(hundredths)
    whole_part = _div(mag, F.lit(100)).cast("string")
    frac = (mag % 100).cast("int")
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    sign = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(hundredths.isNotNull(), F.concat(sign, whole_part, frac_text, F.lit("%")))


def first_label(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    """A searched CASE: the first true condition's label wins, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def band(c: Column | str, upper_bounds: Iterable[tuple[float, str, bool]], default: str) -> Column:
    """Label ``c`` by the first band whose upper bound it does not exceed.

    ``upper_bounds`` holds ``(bound, label, inclusive)``; NULL falls to ``default``.
    """
    c = as_col(c)
    rules = [((c <= b) if inclusive else (c < b), label) for b, label, inclusive in upper_bounds]
    return first_label(rules, default)


def null_safe_concat(*parts: Column | str) -> Column:
    """Concatenate, treating NULL parts as empty text."""
    return F.concat_ws("", *[as_col(p) for p in parts])
