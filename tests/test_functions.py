"""Column helpers: integer arithmetic, calendar differences, dates and percentages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import band, decode, iavg, idiv, int_to_date, months, percent_text, round_half_away_div, years


def test_idiv_truncates_toward_zero_and_nulls_division_by_zero(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (7, 0), (None, 2), (101, 2)], "a int, b int")
    got = [r.q for r in df.select(idiv("a", "b").alias("q")).collect()]
    assert got == [-3, 3, None, None, 50]


def test_iavg_ignores_nulls_and_truncates(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "p int")
    assert df.agg(iavg("p").alias("m")).first().m == 1
    empty = spark.createDataFrame([(None,)], "p int")
    assert empty.agg(iavg("p").alias("m")).first().m is None


def test_months_and_years_count_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31), dt.date(2021, 1, 1)),
                                (dt.date(2021, 1, 31), dt.date(2021, 2, 1)),
                                (dt.date(2021, 1, 1), dt.date(2021, 12, 31))], "a date, b date")
    got = [(r.m, r.y) for r in df.select(months("a", "b").alias("m"), years("a", "b").alias("y")).collect()]
    assert got == [(1, 1), (1, 0), (11, 0)]


def test_int_to_date_rejects_zero_short_and_impossible_values(spark):
    values = [20230228, 0, 32154, None, 20230230, -1234567, 99991231, 20240229]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r.d for r in df.select(int_to_date("v").alias("d")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None, None, dt.date(9999, 12, 31), dt.date(2024, 2, 29)]


def test_int_to_date_knows_the_last_day_of_every_month(spark):
    months = [year * 100 + month for year in (1900, 2000, 2023, 2024) for month in range(14)]
    values = [month * 100 + day for month in months for day in (0, 1, 28, 29, 30, 31, 32)]

    def date(value):
        try:
            return dt.date(value // 10000, value // 100 % 100, value % 100)
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "v int")
    assert {r.v: r.d for r in df.select("v", int_to_date("v").alias("d")).collect()} == {v: date(v) for v in values}


def test_percent_text_is_exact_and_drops_trailing_zeros(spark):
    df = spark.createDataFrame([(4, 8), (3, 8), (1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 5), (-1, 8)],
                               "p long, w long")
    got = [r.t for r in df.select(percent_text("p", "w").alias("t")).collect()]
    assert got == ["50%", "37.5%", "12.5%", "33.33%", "66.67%", "0%", None, None, "-12.5%"]


def test_decode_trims_and_uppercases_else_default(spark):
    df = spark.createDataFrame([(" f ",), ("M",), ("Female",), (None,)], "g string")
    got = [r.x for r in df.select(decode("g", {"F": "Female", "M": "Male"}).alias("x")).collect()]
    assert got == ["Female", "Male", "n/a", "n/a"]


def test_band_first_matching_bound_wins(spark):
    bands = [(100, "below 100", False), (500, "100-500", True), (1000, "500-1000", True)]
    df = spark.createDataFrame([(v,) for v in [99, 100, 500, 501, 1000, 1001, None]], "c int")
    got = [r.b for r in df.select(band(F.col("c"), bands, "above 1000").alias("b")).collect()]
    assert got == ["below 100", "100-500", "100-500", "500-1000", "500-1000", "above 1000", "above 1000"]


def test_strict_int_dates_fail_on_impossible_values(spark):
    import pytest

    ok = spark.createDataFrame([(20230228,), (0,), (None,)], "v int")
    assert ok.select(int_to_date("v", strict=True).alias("d")).first().d == dt.date(2023, 2, 28)
    bad = spark.createDataFrame([(20230230,)], "v int")
    with pytest.raises(Exception, match="impossible"):
        bad.select(int_to_date("v", strict=True)).collect()


def test_rounded_division_beyond_64_bits(spark):
    by_ten = lambda n: round_half_away_div(F.lit(str(n)).cast("decimal(38,0)"), F.lit(10))
    row = spark.range(1).select(by_ten(10**30 + 5).alias("up"), by_ten(-(10**30) - 5).alias("down")).first()
    assert (int(row.up), int(row.down)) == (10**29 + 1, -(10**29) - 1)
