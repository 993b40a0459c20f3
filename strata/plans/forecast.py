"""Monthly sales forecast from the monthly trend.

Model: a least-squares linear trend over the month index, times a seasonal index
per calendar month (the mean ratio of actual to trend in that month, normalised
to average 1). The band is the trend forecast plus or minus 1.96 standard
deviations of the seasonal model's residuals.

The fit runs on the monthly aggregate (one row per month), so its windows and
collected seasonal map are bounded by the number of months and twelve; the
horizon rows are generated by ``explode(sequence(...))`` from the single fitted
row, with no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import months
from strata.plans.analytics import monthly_trend_of
from strata.plans.gold import star_schema
from strata.plans.settings import AS_OF

HORIZON_MONTHS = 12
BAND_Z = 1.96


def fit_monthly_model(monthly: DataFrame) -> DataFrame:
    """One row: trend intercept and slope, seasonal index map, last month and index, residual sigma."""
    whole = Window.partitionBy()
    indexed = monthly.select(
        "order_month",
        F.col("total_sales").cast("double").alias("y"),
        months(F.min("order_month").over(whole), F.col("order_month")).cast("double").alias("t"),
    )
    n = F.count(F.lit(1)).over(whole)
    st, sy = F.sum("t").over(whole), F.sum("y").over(whole)
    stt, sty = F.sum(F.col("t") * F.col("t")).over(whole), F.sum(F.col("t") * F.col("y")).over(whole)
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * sty - st * sy) / denom).otherwise(F.lit(0.0))
    with_fit = indexed.select("*", slope.alias("slope"), ((sy - slope * st) / n).alias("intercept"))
    fitted = F.col("intercept") + F.col("slope") * F.col("t")
    with_ratio = with_fit.select(
        "*", fitted.alias("fitted"),
        F.when(fitted != 0, F.col("y") / fitted).alias("ratio"),
        F.month("order_month").alias("moy"),
    )
    by_month = with_ratio.groupBy("moy").agg(
        F.avg("ratio").alias("raw_index"),
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.max("t").alias("t_last"), F.max("order_month").alias("last_month"),
        F.collect_list(F.struct("y", "fitted")).alias("obs"),
    )
    norm = F.avg("raw_index").over(whole)
    seasonal = by_month.select("*", F.coalesce(F.col("raw_index") / norm, F.lit(1.0)).alias("index"))
    resid = seasonal.select(
        "*", F.explode("obs").alias("o")
    ).select("*", (F.col("o.y") - F.col("o.fitted") * F.col("index")).alias("resid"))
    return resid.agg(
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.max("t_last").alias("t_last"), F.max("last_month").alias("last_month"),
        F.map_from_entries(F.collect_set(F.struct("moy", "index"))).alias("season"),
        F.coalesce(F.stddev_samp("resid"), F.lit(0.0)).alias("sigma"),
    )


def forecast_from_model(model: DataFrame, as_of: dt.date, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """The ``horizon`` months from that of ``as_of`` on."""
    first = F.trunc(F.lit(as_of), "month")
    ahead = months(F.col("last_month"), first)
    steps = model.select("*", F.explode(F.sequence(ahead, ahead + horizon - 1)).alias("h"))
    month = F.add_months(F.col("last_month"), F.col("h"))
    trend = F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("h"))
    index = F.coalesce(F.element_at(F.col("season"), F.month(month)), F.lit(1.0))
    point = trend * index
    band = F.lit(BAND_Z) * F.col("sigma")
    return steps.select(
        month.alias("order_month"),
        F.round(point).cast("bigint").alias("forecast_sales"),
        F.round(point - band).cast("bigint").alias("forecast_low"),
        F.round(point + band).cast("bigint").alias("forecast_high"),
    ).orderBy("order_month")


def forecast_monthly_sales(fact: DataFrame, as_of: dt.date = AS_OF, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Fit on the months before that of ``as_of``, so lines with a later date can't move the forecast."""
    monthly = monthly_trend_of(fact).select("order_month", "total_sales")
    past = monthly.filter(F.col("order_month") < F.trunc(F.lit(as_of), "month"))
    return forecast_from_model(fit_monthly_model(past), as_of, horizon)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_monthly_sales(star_schema(spark, source_dir).sales)
