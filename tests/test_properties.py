"""Property tests of the exact arithmetic helpers against Python's rational numbers."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions import idiv, percent_text, round_half_away_div

INTS = st.one_of(
    st.integers(min_value=-(10**12), max_value=10**12),
    st.sampled_from([0, 1, -1, 2, -2, 3, -3, 7, 8, 200, -200, 10**12]),
)


def _round_half_away(q: Fraction) -> int:
    n = abs(q)
    whole = int(n)
    r = whole + (1 if n - whole >= Fraction(1, 2) else 0)
    return r if q >= 0 else -r


def _percent(part: int, whole: int) -> str | None:
    if whole == 0:
        return None
    h = _round_half_away(Fraction(100 * 100 * part, whole))
    sign = "-" if h < 0 else ""
    h = abs(h)
    text = str(h // 100)
    if h % 100:
        text += "." + f"{h % 100:02d}".rstrip("0")
    return f"{sign}{text}%"


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(INTS, INTS), min_size=50, max_size=50))
def test_integer_helpers_match_exact_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    rows = df.select(
        "a", "b",
        idiv("a", "b").alias("q"),
        round_half_away_div(df["a"], df["b"]).alias("r"),
        percent_text("a", "b").alias("p"),
    ).collect()
    for row in rows:
        a, b = row.a, row.b
        if b == 0:
            assert row.q is None and row.r is None and row.p is None
            continue
        truncated = abs(a) // abs(b) * (1 if (a < 0) == (b < 0) else -1)
        assert row.q == truncated
        assert int(row.r) == _round_half_away(Fraction(a, b))
        assert row.p == _percent(a, b)


ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from(["a", "b", "B", " a", None])),
    min_size=0, max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(min_value=1, max_value=9))
def test_surrogate_keys_number_rows_in_sorted_order(spark, rows, partitions):
    from pyspark.sql import functions as F

    from strata.operators.keys import surrogate_key

    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = surrogate_key(df, order, "k", partitions=partitions).orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, len(rows) + 1))

    def sort_key(row):
        a, b = row
        return (a is not None, a if a is not None else 0, b is not None, (b or "").encode())

    assert [(r.a, r.b) for r in got] == sorted(rows, key=sort_key)
