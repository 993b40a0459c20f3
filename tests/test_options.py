"""Opt-in corrections of long-standing reporting conventions; defaults keep the conventions."""

from __future__ import annotations

import datetime as dt

from strata.plans.analytics import running_totals_of

D = dt.date


def _fact(spark, rows):
    return spark.createDataFrame(rows, "order_number string, product_key long, customer_key long, order_date date, "
                                       "shipping_date date, due_date date, sales_amount long, quantity int, price long")


def test_running_price_is_a_running_sum_unless_a_true_mean_is_asked(spark):
    fact = _fact(spark, [("a", 1, 1, D(2020, 5, 1), None, None, 10, 1, 10),
                         ("b", 1, 1, D(2021, 5, 1), None, None, 20, 1, 20)])
    assert [r.moving_average_price for r in running_totals_of(fact).collect()] == [10, 30]
    assert [r.moving_average_price for r in running_totals_of(fact, true_mean=True).collect()] == [10, 15]
    monthly = running_totals_of(fact, grain="month").collect()
    assert [r.order_date for r in monthly] == [D(2020, 5, 1), D(2021, 5, 1)]
