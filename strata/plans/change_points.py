"""Months in which a product's sales moved to a lastingly different level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import silver_snapshot

#: No level lasts less than this many months.
LEAST_MONTHS = 3


def level_starts(values: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where each period of the cheapest division of ``values`` into level periods starts.

    A division costs the squared distances from the mean of each period, and for each period three times the
    logarithm of the length times the noise, which is half the mean squared step between neighbours. The best
    division up to each place follows from the best ones before it. A start that loses to a cut at some
    place by then also loses to it later, so it is tried no more once a whole period fits behind that cut.
    """
    size = len(values)
    noise = float(np.mean(np.diff(values) ** 2) / 2) if size > 1 else 0.0
    if size < 2 * least or noise == 0:
        return [0]
    price = 3 * np.log(size) * noise
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred**2))
    cost = np.full(size + 1, np.inf)
    cost[0] = 0
    previous = np.zeros(size + 1, dtype=int)
    tried_until = np.full(size + 1, size + 1)
    starts = np.array([], dtype=int)
    for end in range(least, size + 1):
        starts = np.append(starts[tried_until[starts] > end], end - least)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        through = cost[starts] + spread
        best = int(np.argmin(through))
        cost[end], previous[end] = through[best] + price, starts[best]
        losing = starts[through >= cost[end]]
        tried_until[losing] = np.minimum(tried_until[losing], end + least)
    found = [int(previous[size])]
    while found[-1]:
        found.append(int(previous[found[-1]]))
    return found[::-1]


def _periods(months: pd.DataFrame) -> pd.DataFrame:
    """The level periods of one product, from its months with sales; months between them count as 0."""
    first = months["month"].min()
    values = np.zeros(months["month"].max() - first + 1)
    values[months["month"] - first] = months["sales"]
    starts = level_starts(values)
    ends = [*starts[1:], len(values)]
    return pd.DataFrame(
        {
            "product_number": months["product_number"].iloc[0],
            "first": [first + start for start in starts],
            "last": [first + end - 1 for end in ends],
            "mean_sales": [values[start:end].mean() for start, end in zip(starts, ends)],
        }
    )


def level_periods(sales: DataFrame) -> DataFrame:
    """Periods of level monthly sales per product, from cleansed order lines.

    Lines are summed per month before they meet, so a task gets at most one row a month of each product.
    """
    dated = sales.where("sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL")
    month = F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1
    monthly = dated.groupBy(F.col("sls_prd_key").alias("product_number"), month.alias("month")).agg(
        F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("sales")
    )
    periods = monthly.groupBy("product_number").applyInPandas(
        _periods, "product_number string, first int, last int, mean_sales double"
    )
    as_date = lambda month: F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return periods.select(
        "product_number",
        as_date(F.col("first")).alias("first_month"),
        as_date(F.col("last")).alias("last_month"),
        "mean_sales",
    )


def sales_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product and period of level monthly sales; a product whose level never moved has one."""
    return level_periods(silver_snapshot(spark, source_dir).crm_sales_details)
