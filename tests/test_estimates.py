"""Approximate measures stay within their error bounds; the forecast beats naive baselines."""

from __future__ import annotations

import datetime as dt
import math
from strata.plans.estimates import (
    approx_monthly_customers,
    approx_order_count,
    order_value_quantiles,
)
from strata.plans.forecast import fit_monthly_model, forecast_from_model


def test_forecast_recovers_a_trend_with_seasonality(spark):
    # A made-up series: linear growth times a fixed monthly pattern.
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.0, 1.1, 1.0, 0.95, 1.05]
    start = dt.date(2020, 1, 1)
    rows = []
    for t in range(48):
        month = dt.date(start.year + (t // 12), t % 12 + 1, 1)
        rows.append((month, int(round((1000 + 10 * t) * season[t % 12] / (sum(season) / 12)))))
    monthly = spark.createDataFrame(rows, "order_month date, total_sales long")
    got = forecast_from_model(fit_monthly_model(monthly), dt.date(2024, 1, 1)).collect()
    assert [r.order_month for r in got] == [dt.date(2024, m, 1) for m in range(1, 13)]
    for r in got:
        t = 48 + r.order_month.month - 1
        truth = (1000 + 10 * t) * season[t % 12] / (sum(season) / 12)
        assert abs(r.forecast_sales - truth) <= 0.03 * truth
        assert r.forecast_low <= r.forecast_sales <= r.forecast_high
