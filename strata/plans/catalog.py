"""Catalog of the warehouse's queries by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (
    analytics,
    change_points,
    customer_records,
    delivery,
    estimates,
    exploration,
    forecast,
    gold,
    insights,
    lifetime_value,
    loads,
    margins,
    merges,
    periods,
    profile,
    quality,
    recovery,
    reports,
    sequences,
    silver,
    summaries,
    versions,
)
from strata.streaming import monthly_trend, order_alerts, sales_ingest

Query = Callable[[SparkSession, str], DataFrame]


def _public_queries() -> dict[str, Query]:
    modules = [insights, silver, gold, profile, exploration, analytics, reports, quality, estimates, forecast, merges, loads,
               delivery, sales_ingest, monthly_trend, customer_records, sequences, order_alerts,
               summaries, change_points, lifetime_value, periods, versions, margins, recovery]
    names = {
        insights: ["product_margin", "customer_retention", "products_bought_together", "delivery_reconciliation",
                   "late_order_report"],
        silver: ["silver_customers", "silver_products", "silver_sales", "silver_demographics", "silver_locations",
                 "silver_categories"],
        gold: ["dim_customers", "dim_products", "fact_sales"],
        profile: ["table_profile", "column_profile"],
        exploration: ["distinct_countries", "order_date_range", "customer_age_range", "total_sales",
                      "total_quantity", "average_price", "order_line_count", "order_count", "product_count",
                      "product_name_count", "customer_count", "ordering_customer_count", "key_metrics",
                      "customers_by_country", "customers_by_gender", "products_by_category",
                      "avg_cost_by_category", "revenue_by_category", "revenue_by_customer", "items_by_country",
                      "top_products", "ranked_products", "bottom_products"],
        analytics: ["monthly_trend", "running_totals", "product_yoy", "category_share", "cost_segments",
                    "customer_segments"],
        reports: ["report_customers", "report_products"],
        quality: [c.name for c in quality.CHECKS]
        + ["dq_customer_id_unique", "dq_product_number_unique", "dq_repeated_sales_lines", "quality_summary"],
        estimates: ["approx_order_count", "approx_monthly_customers", "order_value_quantiles"],
        forecast: ["monthly_sales_forecast"],
        merges: ["customer_upsert", "product_history_merge", "customer_history"],
        delivery: ["delivery_refresh"],
        loads: ["load_bronze", "rejected_lines", "load_silver", "build_gold", "warehouse_refresh", "load_audit"],
        sales_ingest: ["sales_stream_ingest"],
        monthly_trend: ["monthly_trend_stream"],
        customer_records: ["sales_by_customer_record", "customer_matching"],
        sequences: ["next_purchase_patterns"],
        summaries: ["sales_cube", "month_completeness"],
        change_points: ["sales_change_points"],
        lifetime_value: ["customer_lifetime_value"],
        periods: ["customers_in_any_period"],
        versions: ["warehouse_changes"],
        margins: ["maintained_margin"],
        recovery: ["missed_orders_recovery"],
        order_alerts: ["incomplete_order_alerts"],
    }
    return {name: getattr(mod, name) for mod in modules for name in names[mod]}


QUERIES: dict[str, Query] = _public_queries()
