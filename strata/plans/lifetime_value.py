"""Each customer's expected orders and sales in the coming year.

Customers order at rates that stay their own but differ widely, and few orders say little about a rate. So
the spread of rates over all customers is learned first, and a customer's forecast is the mean rate of
customers with such a history. The spread is a mix of ``RATES`` groups of customers around evenly spaced
(on a log scale) yearly rates; the share of each group is fitted by repeated likelihood steps, each one
aggregation. The first order only tells since when a customer has been one, so the orders after it count.
A customer's mean order value moves towards that of all customers by as much as order values vary within customers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import silver_snapshot
from strata.plans.settings import AS_OF
from strata.session import scratch_path
from strata.sources.tables import read_raw

#: Groups of customers, and how closely rates keep to that of their group (as if seen in so many orders).
RATES = 24
ORDERS_A_RATE = 8.0
SLOWEST_RATE = 0.02
#: Likelihood steps. On later ones the forecasts hardly move.
STEPS = 15


def order_histories(orders: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """What was known of each customer before each of ``years``, and what the customer did in it.

    ``orders`` has ``customer``, ``day`` and ``amount``, one row per order.
    """
    seen = orders.select("*", F.explode(F.array(*map(F.lit, years))).alias("forecast_year"))
    seen = seen.where(F.year("day") <= F.col("forecast_year"))
    past, amount = F.year("day") < F.col("forecast_year"), F.col("amount").cast("double")
    start = F.make_date("forecast_year", F.lit(1), F.lit(1))
    histories = seen.groupBy("forecast_year", F.col("customer").alias("customer_id")).agg(
        F.count_if(past).alias("past_orders"),
        F.datediff(F.any_value(start), F.min("day")).alias("days"),
        F.coalesce(F.sum(F.when(past, amount)), F.lit(0.0)).alias("past_sales"),
        F.coalesce(F.sum(F.when(past, amount * amount)), F.lit(0.0)).alias("past_squares"),
        F.count_if(~past).alias("actual_orders"),
        F.coalesce(F.sum(F.when(~past, F.col("amount"))), F.lit(0)).alias("actual_sales"),
    )
    return histories.where("past_orders > 0")


def _by_year(values: dict[int, list[float]]) -> Column:
    """The list of numbers that belongs to a row's forecast year."""
    lists = [part for year, numbers in values.items() for part in (F.lit(year), F.array(*map(F.lit, numbers)))]
    return F.create_map(*lists)[F.col("forecast_year")]


def _group_chances(repeats: pd.Series, years: pd.Series, rates: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How likely each customer belongs to each group of rates: one row per customer, which adds up to 1.

    Rates within a group follow a gamma distribution, so that the chance of ``repeats`` orders in ``years`` has
    a closed form; factors that all groups share are left out.
    """
    scales = ORDERS_A_RATE / rates
    logs = np.log(np.maximum(shares, 1e-300)) + ORDERS_A_RATE * np.log(scales)
    logs = logs - np.log(scales + years.to_numpy()[:, None]) * (repeats.to_numpy()[:, None] + ORDERS_A_RATE)
    weights = np.exp(logs - logs.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def fit_shares(histories: DataFrame, rates: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The share of customers in each group of rates, per forecast year.

    Customers with equal histories are merged first. Each step returns one number per year and group.
    """
    spark, path = histories.sparkSession, scratch_path(histories.sparkSession, "histories")
    histories.groupBy("forecast_year", "repeats", "years").agg(F.count(F.lit(1)).alias("customers")).write.parquet(path)
    merged = spark.read.parquet(path)
    shares = {year: np.full(RATES, 1 / RATES) for year in rates}

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, part in batch.groupby("forecast_year"):
                chances = _group_chances(part["repeats"], part["years"], rates[year], shares[year])
                members = part["customers"].to_numpy() @ chances
                yield pd.DataFrame({"forecast_year": year, "rate": range(RATES), "size": members})

    for _ in range(STEPS):
        parts = merged.mapInPandas(sizes, "forecast_year int, rate int, size double")
        for row in parts.groupBy("forecast_year", "rate").agg(F.sum("size").alias("size")).collect():
            shares[row.forecast_year][row.rate] = row["size"]
        shares = {year: found / found.sum() for year, found in shares.items()}
    return shares


def _order_value(totals: dict[int, dict]) -> Column:
    """A customer's expected order value: between the own mean and that of all, by how much can be told from the past."""
    between = {}
    for year, t in totals.items():
        mean = t["sales"] / t["orders"]
        within = max(t["squares"] - t["own"], 0) / max(t["orders"] - t["customers"], 1)
        spread = t["own"] - t["sales"] * mean - (t["customers"] - 1) * within
        size = t["orders"] - t["orders_squared"] / t["orders"]
        between[year] = [mean, within, max(spread / size, 0) if size > 0 else 0.0]
    known, orders = _by_year(between), F.col("past_orders")
    told = F.coalesce(F.try_divide(orders * known[2], orders * known[2] + known[1]), F.lit(0.0))
    return F.greatest(told * F.col("past_sales") / orders + (1 - told) * known[0], F.lit(0.0))


def forecast_customers(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Forecasts for the year of ``as_of``, and for the year before as if made at its start, with what came true.

    ``orders`` has ``customer``, ``day`` and ``amount``, one row per order; nothing from a forecast year is used to forecast it.
    """
    spark, path = orders.sparkSession, scratch_path(orders.sparkSession, "order-histories")
    order_histories(orders, (as_of.year - 1, as_of.year)).write.parquet(path)
    histories = spark.read.parquet(path).withColumns(
        {"repeats": F.col("past_orders") - 1, "years": F.col("days") / 365}
    )
    orders_, sales = F.col("past_orders").cast("double"), F.col("past_sales")
    totals = {
        row.forecast_year: row.asDict()
        for row in histories.groupBy("forecast_year").agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(orders_).alias("orders"),
            F.sum(orders_ * orders_).alias("orders_squared"),
            F.sum(sales).alias("sales"),
            F.sum("past_squares").alias("squares"),
            F.sum(sales * sales / orders_).alias("own"),
            F.max(orders_ / F.greatest("years", F.lit(1.0))).alias("fastest"),
        ).collect()
    }
    results = "forecast_year int, customer_id bigint, past_orders bigint, expected_orders double, expected_sales double, " \
              "actual_orders bigint, actual_sales bigint"
    if not totals:
        return spark.createDataFrame([], results)
    rates = {year: np.geomspace(SLOWEST_RATE, 2 * max(t["fastest"], 1), RATES) for year, t in totals.items()}
    shares = fit_shares(histories, rates)

    @F.pandas_udf("double")
    def expected(year: pd.Series, repeats: pd.Series, years: pd.Series) -> pd.Series:
        result = pd.Series(0.0, index=year.index)
        for one in year.unique():
            r, y = repeats[year == one], years[year == one]
            means = (r.to_numpy()[:, None] + ORDERS_A_RATE) / (ORDERS_A_RATE / rates[one] + y.to_numpy()[:, None])
            result[year == one] = (_group_chances(r, y, rates[one], shares[one]) * means).sum(axis=1)
        return result

    forecast = histories.withColumn("expected_orders", expected("forecast_year", "repeats", "years"))
    over = F.col("forecast_year") < as_of.year
    return forecast.select(
        "forecast_year",
        "customer_id",
        "past_orders",
        "expected_orders",
        (F.col("expected_orders") * _order_value(totals)).alias("expected_sales"),
        F.when(over, F.col("actual_orders")).alias("actual_orders"),
        F.when(over, F.col("actual_sales")).alias("actual_sales"),
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected orders and sales of every customer, for the coming year and, to prove the forecast, the last one."""
    known = read_raw(spark, source_dir, "crm_cust_info").select(F.col("cst_id").alias("customer")).distinct()
    lines = silver_snapshot(spark, source_dir).crm_sales_details.where("sls_ord_num IS NOT NULL")
    orders = lines.groupBy(F.col("sls_cust_id").alias("customer"), "sls_ord_num").agg(
        F.min("sls_order_dt").alias("day"), F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("amount")
    )
    return forecast_customers(orders.where("day IS NOT NULL").join(known, "customer", "left_semi"))
