"""Forecasts of customers' orders on histories drawn from known rates, and on the stored sales of a held-out year."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans.lifetime_value import customer_lifetime_value, forecast_customers

ORDERS = "customer long, day date, amount long"


def test_forecasts_are_near_the_rates_that_made_the_orders(spark):
    # Made-up customers: 300 order about once in two years and 100 about ten times a year.
    rng = np.random.default_rng(5)
    rates = np.array([0.5] * 300 + [10.0] * 100)
    rows = []
    for customer, rate in enumerate(rates):
        days = rng.integers(0, 6 * 365, rng.poisson(6 * rate))
        rows += [(customer, dt.date(2020, 1, 1) + dt.timedelta(int(day)), int(rng.integers(50, 150))) for day in days]
    found = forecast_customers(spark.createDataFrame(rows, ORDERS), dt.date(2026, 1, 1)).toPandas()
    coming = found[found.forecast_year == 2026]
    slow, fast = coming[coming.customer_id < 300], coming[coming.customer_id >= 300]
    assert slow.expected_orders.mean() == pytest.approx(0.5, rel=0.15)
    first = {}
    for customer, day, _ in rows:
        first[customer] = min(first.get(customer, day), day)
    years = np.array([(dt.date(2026, 1, 1) - first[customer]).days / 365 for customer in coming.customer_id])
    off = lambda guess: ((guess - rates[coming.customer_id]) ** 2).sum()
    assert off(coming.expected_orders) < 0.5 * off(coming.past_orders / years)
    assert fast.expected_orders.mean() == pytest.approx(10, rel=0.05)
    assert (coming.expected_sales / coming.expected_orders).between(80, 120).all()
    assert coming.actual_orders.isna().all() and found[found.forecast_year == 2025].actual_orders.notna().all()


def test_a_year_that_was_held_out(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    found = customer_lifetime_value(spark, source).where("forecast_year = 2025").toPandas()
    rows = spark.read.parquet(f"{source}/crm_sales_details.parquet").where("sls_order_dt BETWEEN 20190101 AND 20241231")
    day = F.try_to_date(F.col("sls_order_dt").cast("string"), "yyyyMMdd")
    first = rows.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(F.min(day).alias("first"))
    found = found.merge(first.toPandas(), on="customer_id")
    assert len(found) > 1000
    days = np.array([(dt.date(2025, 1, 1) - day).days for day in found["first"]])
    own_rate = found.past_orders * 365 / days
    error = lambda guess, truth: np.abs(guess - truth).sum()
    assert error(found.expected_orders, found.actual_orders) < 0.97 * error(own_rate, found.actual_orders)
    assert found.expected_orders.sum() == pytest.approx(found.actual_orders.sum(), rel=0.1)


def test_odd_histories(spark):
    day = dt.date(2024, 12, 31)
    rows = [(1, day, 0), (2, day, -5), (3, dt.date(2026, 3, 1), 9), (4, dt.date(2025, 5, 1), 7)]
    found = forecast_customers(spark.createDataFrame(rows, ORDERS), dt.date(2026, 1, 1)).collect()
    assert sorted((r.forecast_year, r.customer_id) for r in found) == [(2025, 1), (2025, 2), (2026, 1), (2026, 2), (2026, 4)]
    assert all(r.expected_orders >= 0 and r.expected_sales >= 0 for r in found)
    assert forecast_customers(spark.createDataFrame([], ORDERS)).count() == 0
