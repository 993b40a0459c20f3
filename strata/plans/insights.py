"""Questions that reach across the sales model: margins, retention, baskets, and how deliveries arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import int_to_date, months
from strata.plans.gold import silver_snapshot
from strata.plans.silver import SILVER_CTES_SQL, cleanse_sales, silver_ctes_sql
from strata.sources.tables import read_raw, table_path

DELIVERY = ["file_name", "delivered_at"]


def daily_costable(sales: DataFrame) -> DataFrame:
    """Cleansed order lines summed per product and day: all of them, and those that can be costed.

    A product with a large share of all lines then meets its versions as one row a day.
    """
    costable = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    return sales.where("sls_order_dt IS NOT NULL").groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(costable).alias("costed"),
        F.sum(F.when(costable, F.col("sls_sales").cast("long"))).alias("sales"),
        F.sum(F.when(costable, F.col("sls_quantity").cast("long"))).alias("quantity"),
    )


def cost_versions(products: DataFrame) -> DataFrame:
    """The cost of each cleansed product version by its start; of several with one start, the last id counts."""
    versions = products.select(
        "prd_key", F.col("prd_start_dt").cast("date").alias("start"), F.struct("prd_id", "prd_cost").alias("version")
    )
    return versions.where("start IS NOT NULL").groupBy("prd_key", "start").agg(F.max("version").alias("version"))


def margins_of(daily: DataFrame, versions: DataFrame) -> DataFrame:
    """Yearly margins from :func:`daily_costable` rows and the versions in force on their days."""
    until = F.lead("start").over(Window.partitionBy("prd_key").orderBy("start"))
    versions = versions.select("prd_key", "start", until.alias("until"), F.col("version.prd_cost").cast("long").alias("cost"))
    day = F.col("sls_order_dt")
    in_force = (F.col("sls_prd_key") == F.col("prd_key")) & (day >= F.col("start"))
    in_force &= F.col("until").isNull() | (day < F.col("until"))
    found = F.col("start").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(found, value)), F.lit(0)).cast("long")
    yearly = daily.join(versions, in_force, "left").groupBy(
        F.col("sls_prd_key").alias("product_number"), F.year(day).alias("order_year")
    ).agg(
        F.sum("lines").alias("order_lines"),
        total(F.col("costed")).alias("costed_lines"),
        total(F.col("sales")).alias("total_sales"),
        total(F.col("quantity") * F.col("cost")).alias("total_cost"),
    )
    profit = F.col("total_sales") - F.col("total_cost")
    share = 100 * profit.cast("double") / F.nullif(F.col("total_sales"), F.lit(0))
    return yearly.select("*", profit.alias("gross_profit"), share.alias("margin_pct"))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross profit per product number and year, each line costed at the product version in force on its order date."""
    silver = silver_snapshot(spark, source_dir)
    return margins_of(daily_costable(silver.crm_sales_details), cost_versions(silver.crm_prd_info))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers that order again in every later month."""
    sales = silver_snapshot(spark, source_dir).crm_sales_details.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
    active = sales.groupBy("sls_cust_id").agg(F.collect_set(F.trunc("sls_order_dt", "month")).alias("active"))
    known = read_raw(spark, source_dir, "crm_cust_info").select(F.col("cst_id").alias("sls_cust_id")).distinct()
    active = active.join(known, "sls_cust_id", "left_semi")
    each = active.select(F.array_min("active").alias("cohort_month"), F.explode("active").alias("month"))
    counts = each.groupBy("cohort_month", months(F.col("cohort_month"), F.col("month")).alias("months_since"))
    counts = counts.agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    first = F.when(F.col("months_since") == 0, F.col("active_customers"))
    cohort = F.max(first).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        cohort.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / cohort).alias("retention_rate"),
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products that some order holds, and how much more often than by chance."""
    lines = read_raw(spark, source_dir, "crm_sales_details").where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    orders = lines.groupBy("sls_ord_num").agg(F.array_sort(F.collect_set("sls_prd_key")).alias("products"))
    singles = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    later = lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = orders.select(F.explode(F.flatten(F.transform("products", later))).alias("pair"))
    pairs = pairs.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("product").alias(side), F.col("n").alias(f"orders_{side}")), side)
    lift = F.col("orders_together").cast("double") * orders.count() / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def _deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "crm_sales_deliveries"))


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered sales file against the order totals in silver, to catch partial and doubled deliveries."""
    sums = F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("total")
    sent = cleanse_sales(_deliveries(spark, source_dir), carry=DELIVERY).groupBy(*DELIVERY, "sls_ord_num").agg(*sums)
    sent = sent.withColumn("first_sent", F.min("delivered_at").over(Window.partitionBy("sls_ord_num")))
    stored = silver_snapshot(spark, source_dir).crm_sales_details.groupBy("sls_ord_num").agg(*sums)
    stored = stored.select(F.col("sls_ord_num").alias("stored"), F.col("lines").alias("s_lines"), F.col("total").alias("s_total"))
    named, new = F.col("sls_ord_num").isNotNull(), F.col("stored").isNull()
    more, same = F.col("lines") - F.col("s_lines"), F.col("total") == F.col("s_total")
    return sent.join(stored, sent["sls_ord_num"] == stored["stored"], "left").groupBy(*DELIVERY).agg(
        F.sum("lines").alias("lines_delivered"),
        F.count_if(named & new).alias("orders_new"),
        F.count_if(more < 0).alias("orders_short"),
        F.count_if(more > 0).alias("orders_over"),
        F.count_if((more == 0) & ~same).alias("orders_changed"),
        F.count_if((more == 0) & same).alias("orders_equal"),
        F.count_if(named & (F.col("first_sent") < F.col("delivered_at"))).alias("orders_sent_before"),
        F.sum(F.when(named, F.col("total")).otherwise(0)).alias("delivered_sales"),
        F.sum(F.coalesce("s_total", F.lit(0))).alias("silver_sales"),
    )


def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery, the orders with lines that arrived after lines of newer orders, and how far back they reach."""
    lines = _deliveries(spark, source_dir).select(
        *DELIVERY, "line_no", F.col("sls_ord_num").alias("order_number"), int_to_date("sls_order_dt").alias("day")
    )
    lines = lines.where((F.col("order_number").isNotNull()) & (F.col("day") <= F.col("delivered_at").cast("date")))
    # One row per time of arrival, so this window over all of them is small.
    newest = lines.groupBy("delivered_at").agg(F.max("day").alias("newest"))
    before = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.select("delivered_at", F.max("newest").over(before).alias("earlier"))
    above = Window.partitionBy(*DELIVERY).orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    seen = lines.withColumn("above", F.max("day").over(above)).join(newest, "delivered_at")
    back = F.datediff(F.greatest("above", "earlier"), "day")
    first = lines.groupBy("order_number").agg(F.min("delivered_at").alias("first_sent"))
    late = seen.withColumn("back", back).where("back > 0").groupBy(*DELIVERY, "order_number").agg(
        F.min("day").alias("order_date"), F.count(F.lit(1)).alias("late_lines"), F.max("back").alias("days_back")
    )
    sent_before = (F.col("first_sent") < F.col("delivered_at")).alias("sent_before")
    return late.join(first, "order_number").select(
        *DELIVERY, "order_number", "order_date", "late_lines", "days_back", sent_before
    )


# Reference SQL (DuckDB) over the raw tables.
def product_margin_sql(**sources: str) -> str:
    """Margins over the raw tables, or over the queries that ``sources`` names in their place."""
    return f"""
WITH {silver_ctes_sql(**sources)}, lines AS (
  SELECT *, row_number() OVER () AS line FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL
), costs AS (
  SELECT line, arg_max(prd_cost, (prd_start_dt, coalesce(prd_id, -1), prd_cost)) AS cost
  FROM lines JOIN silver_crm_prd_info ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
  WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
  GROUP BY line
), yearly AS (
  SELECT sls_prd_key AS product_number, year(sls_order_dt) AS order_year, count(*) AS order_lines,
         count(cost) AS costed_lines, coalesce(sum(sls_sales) FILTER (cost IS NOT NULL), 0) AS total_sales,
         coalesce(sum(sls_quantity * cost), 0) AS total_cost
  FROM lines LEFT JOIN costs USING (line)
  GROUP BY ALL
)
SELECT *, total_sales - total_cost AS gross_profit,
       CAST(100 * (total_sales - total_cost) AS DOUBLE) / nullif(total_sales, 0) AS margin_pct
FROM yearly
"""


PRODUCT_MARGIN_SQL = product_margin_sql()
CUSTOMER_RETENTION_SQL = f"""
WITH {SILVER_CTES_SQL}, active AS (
  SELECT DISTINCT sls_cust_id AS id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month
  FROM silver_crm_sales_details
  WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
), cohorts AS (SELECT id, min(order_month) AS cohort_month FROM active GROUP BY id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_month) AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) / cohort_customers AS retention_rate
FROM active JOIN cohorts USING (id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT sls_ord_num AS id, sls_prd_key AS product FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), singles AS (SELECT product, count(*) AS n FROM held GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.id = b.id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT id) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN singles a ON a.product = product_a JOIN singles b ON b.product = product_b
"""
