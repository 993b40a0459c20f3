"""Analytics: trends over time, running totals, period comparison, shares and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import band, first_label, iavg, idiv, months, percent_text
from strata.operators.analytics import count_by, rollup_via_key, running_sum, share_of_total
from strata.operators.keys import lookup_join
from strata.plans.gold import star_schema, star_sql

# Product cost bands: (upper bound, label, bound inclusive); above the last is 'above 1000'.
COST_BANDS = [(100, "below 100", False), (500, "100-500", True), (1000, "500-1000", True)]
COST_TOP_BAND = "above 1000"

# Spending segments: at least a year of history and spending above the bound is VIP.
SEGMENT_MIN_LIFESPAN = 12
SEGMENT_VIP_SPEND = 5000


def spending_segment(lifespan, spend):
    return first_label(
        [
            ((lifespan >= SEGMENT_MIN_LIFESPAN) & (spend > SEGMENT_VIP_SPEND), "VIP"),
            ((lifespan >= SEGMENT_MIN_LIFESPAN) & (spend <= SEGMENT_VIP_SPEND), "Regular"),
        ],
        "New",
    )


def monthly_trend_of(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per calendar month of dated lines."""
    dated = fact.filter(F.col("order_date").isNotNull())
    return (
        dated.groupBy(
            F.year("order_date").alias("order_year"),
            F.trunc("order_date", "month").alias("order_month"),
        )
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("order_month")
    )


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_trend_of(star_schema(spark, source_dir).sales)


def running_totals_of(fact: DataFrame, grain: str = "year", true_mean: bool = False) -> DataFrame:
    """Sales per period (``year`` or ``month``) with the running total of sales.

    ``moving_average_price`` is, by default, the running *sum* of each period's
    integer mean price, as the warehouse has always reported it; with
    ``true_mean=True`` it is the running integer mean of those period means.
    """
    periods = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", grain).alias("order_date"))
        .agg(F.sum("sales_amount").alias("total_sales"), iavg("price").alias("avg_price"))
    )
    sums = running_sum(periods, "order_date", {
        "running_total_sales": "total_sales",
        "moving_average_price": "avg_price",
    })
    if true_mean:
        upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = sums.withColumn(
            "moving_average_price", idiv(F.col("moving_average_price"), F.count("avg_price").over(upto))
        )
    return sums.select("order_date", "total_sales", "running_total_sales", "moving_average_price").orderBy(
        "order_date"
    )


def running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales with running totals; the 'moving average' is a running sum of yearly means."""
    return running_totals_of(star_schema(spark, source_dir).sales)


def product_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product name against its mean year and its previous year with sales."""
    star = star_schema(spark, source_dir)
    per_key = (
        star.sales.filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), F.col("product_key").alias("_fact_key"))
        .agg(F.sum("sales_amount").alias("current_sales"))
    )
    names = star.products.select(F.col("product_key").alias("_dim_key"), "product_name")
    yearly = (
        lookup_join(per_key, names, "_fact_key", "_dim_key")
        .groupBy("order_year", "product_name")
        .agg(F.sum("current_sales").alias("current_sales"))
    )
    by_name = Window.partitionBy("product_name")
    avg_sales = idiv(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    prev_sales = F.lag("current_sales").over(by_name.orderBy("order_year"))
    base = yearly.select("order_year", "product_name", "current_sales",
                         avg_sales.alias("avg_sales"), prev_sales.alias("prev_sales"))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_prev = F.col("current_sales") - F.col("prev_sales")
    return base.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        first_label([(diff_avg > 0, "Above Avg"), (diff_avg < 0, "Below Avg")], "Avg").alias("avg_change"),
        "prev_sales",
        diff_prev.alias("diff_prev"),
        first_label([(diff_prev > 0, "Increase"), (diff_prev < 0, "Decrease")], "No Change").alias("prev_change"),
    ).orderBy("product_name", "order_year")


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of all sales (undated lines included), largest first."""
    star = star_schema(spark, source_dir)
    per_cat = rollup_via_key(star.sales, "product_key", star.products, "product_key", ["category"],
                             {"total_sales": "sales_amount"})
    shared = share_of_total(per_cat, "total_sales", "overall_sales")
    return shared.select(
        "category", "total_sales", "overall_sales",
        percent_text("total_sales", "overall_sales").alias("percentage_total"),
    ).orderBy(F.col("total_sales").desc())


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    prod = star_schema(spark, source_dir).products
    banded = prod.select(band("cost", COST_BANDS, COST_TOP_BAND).alias("cost_range"))
    return count_by(banded, ["cost_range"], "total_products")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per spending segment over all their sales (undated included).

    Fact customer keys come from the customer dimension, so grouping the fact by
    its key equals grouping the left join by the dimension's key; the join is
    skipped. The group of lines without a customer counts as no customer.
    """
    fact = star_schema(spark, source_dir).sales
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        months(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    segmented = per_customer.select(
        "customer_key", spending_segment(F.col("lifespan"), F.col("spending")).alias("customer_segment")
    )
    return (
        segmented.groupBy("customer_segment")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc())
    )


# Reference SQL (DuckDB) over the star-schema CTEs.
MONTHLY_TREND_SQL = star_sql("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 2
""")
RUNNING_TOTALS_SQL = star_sql("""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_date) AS BIGINT) AS moving_average_price
FROM (
  SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         sum(price) // NULLIF(count(price), 0) AS avg_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
) ORDER BY order_date
""")
PRODUCT_YOY_SQL = star_sql("""
SELECT order_year, product_name, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
            ELSE 'Avg' END AS avg_change,
       prev_sales, current_sales - prev_sales AS diff_prev,
       CASE WHEN current_sales - prev_sales > 0 THEN 'Increase' WHEN current_sales - prev_sales < 0 THEN 'Decrease'
            ELSE 'No Change' END AS prev_change
FROM (
  SELECT order_year, product_name, current_sales,
         CAST(sum(current_sales) OVER (PARTITION BY product_name)
              // NULLIF(count(current_sales) OVER (PARTITION BY product_name), 0) AS BIGINT) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS prev_sales
  FROM (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
           CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2
  ) y
) z
""")
CATEGORY_SHARE_SQL = star_sql("""
SELECT category, total_sales, overall_sales,
       CASE WHEN h IS NULL THEN NULL ELSE
         (CASE WHEN h < 0 THEN '-' ELSE '' END) || CAST(abs(h) // 100 AS VARCHAR) ||
         (CASE WHEN abs(h) % 100 = 0 THEN ''
               WHEN abs(h) % 10 = 0 THEN '.' || CAST((abs(h) % 100) // 10 AS VARCHAR)
               ELSE '.' || lpad(CAST(abs(h) % 100 AS VARCHAR), 2, '0') END) || '%' END AS percentage_total
FROM (
  SELECT *, CASE WHEN overall_sales = 0 THEN NULL ELSE
           (CASE WHEN (total_sales < 0) != (overall_sales < 0) THEN -1 ELSE 1 END)
           * ((abs(CAST(total_sales AS HUGEINT) * 10000) * 2 + abs(overall_sales)) // (abs(overall_sales) * 2)) END AS h
  FROM (
    SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
    FROM (
      SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category
    ) a
  ) b
) c ORDER BY total_sales DESC
""")
COST_SEGMENTS_SQL = star_sql("""
SELECT cost_range, count(*) AS total_products FROM (
  SELECT CASE WHEN cost < 100 THEN 'below 100' WHEN cost <= 500 THEN '100-500' WHEN cost <= 1000 THEN '500-1000'
              ELSE 'above 1000' END AS cost_range FROM dim_products
) GROUP BY cost_range ORDER BY total_products DESC
""")
CUSTOMER_SEGMENTS_SQL = star_sql("""
SELECT customer_segment, count(customer_key) AS total_customers FROM (
  SELECT c.customer_key,
         CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP' WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular'
              ELSE 'New' END AS customer_segment
  FROM (
    SELECT c.customer_key, sum(f.sales_amount) AS spending,
           (year(max(f.order_date)) - year(min(f.order_date))) * 12 + month(max(f.order_date)) - month(min(f.order_date))
             AS lifespan
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.customer_key
  ) c
) GROUP BY customer_segment ORDER BY total_customers DESC
""")
