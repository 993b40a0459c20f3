"""Distinct customers of any span of days, from a stored summary that new days only add to.

A customer counts once in a span: on the first of its order days there, which is the one whose previous
order day lies before the span. So the summary holds, for each pair of an order day and a previous order day, how
many customers have them one after the other. A span's customers are the sum over its days with the previous day
before it. That is exact, reads no sales, and takes at most one row per pair of days however many customers there are.

A late order between two stored days of a customer parts them; the summary then gets rows with
negative numbers that take the parted pair back, so stored rows never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.gold import silver_snapshot
from strata.plans.settings import AS_OF
from strata.plans.silver import SILVER_CTES_SQL
from strata.session import scratch_path, spread
from strata.sources.tables import read_raw
from strata.sources.warehouse import Reader, Warehouse

PERIODS = (1, 7, 30, 365)
LAYER = "summary"
#: The order days of each customer, which only additions read, and the summary that answers questions.
DAYS, SUMMARY = (LAYER, "customer_days"), (LAYER, "customers_by_previous_day")
CUSTOMER_DAYS = "customer bigint, day date"


def _pairs(days: DataFrame) -> DataFrame:
    previous = F.lag("day").over(Window.partitionBy("customer").orderBy("day"))
    return days.select("day", previous.alias("previous_day"))


def add_days(warehouse: Warehouse, orders: DataFrame, run_id: str | None = None) -> None:
    """Add the order days in ``orders`` (``customer``, ``day``) to the stored summary, late ones too.

    Days that a customer already has change nothing. Only customers with new days are looked at again.
    """
    spark, run_id = warehouse.spark, run_id or Warehouse.new_run_id()
    stored = spark.createDataFrame([], CUSTOMER_DAYS)
    if DAYS in warehouse.committed():
        stored = warehouse.read(*DAYS)
    orders = orders.where("customer IS NOT NULL AND day IS NOT NULL").select("customer", "day").distinct()

    def changes(read: Reader) -> DataFrame:
        new = spark.read.schema(CUSTOMER_DAYS).parquet(warehouse.version_path(*DAYS, run_id))
        rows = stored.count() + new.count()
        before = spread(stored, rows, "customer").join(new.select("customer").distinct(), "customer")
        after = _pairs(spread(before.unionByName(new), rows, "customer")).withColumn("customers", F.lit(1))
        parted = _pairs(before).withColumn("customers", F.lit(-1))
        pairs = after.unionByName(parted).groupBy("day", "previous_day")
        return pairs.agg(F.sum("customers").alias("customers")).where("customers <> 0")

    known = spread(stored, stored.count(), "customer")
    new_days = {DAYS: lambda read: orders.join(known, ["customer", "day"], "left_anti"), SUMMARY: changes}
    warehouse.run_together(new_days, run_id, extended=new_days)


def customers_between(summary: DataFrame, first: dt.date, last: dt.date) -> int:
    """How many different customers ordered from ``first`` to ``last``, both included."""
    inside = F.col("day").between(first, last) & (F.col("previous_day").isNull() | (F.col("previous_day") < first))
    return summary.where(inside).agg(F.coalesce(F.sum("customers"), F.lit(0))).first()[0]


def rolling_customers(summary: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Different customers of the ``period_days`` days that end with each order day.

    A pair of days counts in the periods that hold the day but not the previous one: it enters on one
    date and leaves on another, and a running sum over dates gives the number of each period.
    """
    pairs = summary.select("*", F.explode(F.array(*map(F.lit, periods))).alias("period_days"))
    enters = F.greatest("day", F.date_add("previous_day", F.col("period_days")))
    leaves = F.date_add("day", F.col("period_days"))
    step = lambda date, change, open_day: F.struct(date.alias("date"), change.alias("change"), open_day.alias("open"))
    none, customers = F.lit(0).cast("bigint"), F.col("customers")
    steps = pairs.select(
        "period_days",
        F.inline(F.array(step(enters, customers, none), step(leaves, -customers, none), step(F.col("day"), none, customers))),
    )
    # One row per period length and date from here on.
    daily = steps.groupBy("period_days", "date").agg(F.sum("change").alias("change"), F.sum("open").alias("open"))
    so_far = Window.partitionBy("period_days").orderBy("date")
    found = daily.withColumn("customers", F.sum("change").over(so_far)).where("open > 0")
    return found.select(
        F.col("date").alias("order_date"), "period_days", F.col("customers").cast("double").alias("approx_customers")
    )


def customers_in_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the last 1, 7, 30 and 365 days at each order date, from a summary stored year by year.

    The summary is first built for all but the last year, which is then added to it.
    """
    known = read_raw(spark, source_dir, "crm_cust_info").select(F.col("cst_id").alias("customer")).distinct()
    sales = silver_snapshot(spark, source_dir).crm_sales_details
    orders = sales.select(F.col("sls_cust_id").alias("customer"), F.col("sls_order_dt").alias("day"))
    orders = orders.where("customer IS NOT NULL AND day IS NOT NULL")
    orders = spread(orders, sales.count(), "customer").join(known, "customer")
    warehouse = Warehouse(spark, scratch_path(spark, "periods"))
    last_year = F.col("day") >= AS_OF.replace(year=AS_OF.year - 1)
    add_days(warehouse, orders.where(~last_year))
    add_days(warehouse, orders.where(last_year))
    return rolling_customers(warehouse.read(*SUMMARY))


# Reference SQL (DuckDB): counts the customers of every period anew from the sales.
CUSTOMERS_IN_ANY_PERIOD_SQL = f"""
WITH {SILVER_CTES_SQL}, days AS (
  SELECT DISTINCT sls_cust_id AS customer, sls_order_dt AS day FROM silver_crm_sales_details
  WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
), ends AS (SELECT DISTINCT day AS order_date, period_days FROM days, (VALUES (1), (7), (30), (365)) p(period_days))
SELECT order_date, period_days, CAST(count(DISTINCT customer) AS DOUBLE) AS approx_customers
FROM ends JOIN days ON day <= order_date AND day > order_date - period_days
GROUP BY ALL
"""
