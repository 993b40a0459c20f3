"""Physical plans: everything stays in the JVM, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from strata.plans import analytics, estimates, exploration, forecast, quality, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

LAZY_QUERIES = [
    exploration.revenue_by_category, exploration.revenue_by_customer, exploration.items_by_country,
    exploration.top_products, exploration.ranked_products, exploration.key_metrics,
    analytics.monthly_trend, analytics.running_totals, analytics.product_yoy, analytics.category_share,
    analytics.customer_segments, reports.report_customers, reports.report_products,
    quality.dq_fact_orphans, quality.dq_sales_consistency, estimates.order_value_quantiles,
    forecast.monthly_sales_forecast,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dated_queries_push_the_date_filter_and_prune_columns(spark, data_dir):
    df = reports.report_customers(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "IsNotNull(order_date)" in plan
    fact_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "order_date" in line]
    assert fact_scans and all("shipping_date" not in s and "due_date" not in s for s in fact_scans)


def test_dimension_lookups_are_broadcast_when_small(spark, data_dir):
    plan = _plan(exploration.revenue_by_category(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_measures_are_aggregated_before_the_dimension_join(spark, data_dir):
    plan = _plan(exploration.revenue_by_customer(spark, f"{data_dir}/sf0.001"))
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:], "the fact side of the join should be pre-aggregated"
