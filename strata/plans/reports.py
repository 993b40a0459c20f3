"""Customer and product reports: one row per entity with dated sales.

Both reports aggregate the dated fact lines per surrogate key first and then
attach the dimension's descriptive columns with a size-checked lookup. The exact
distinct counts drop repeats in tasks of a bounded number of lines, apart from the
sums, so neither a large scan nor a hot product or customer fills a task's memory.
Lines without a matching entity collapse into one row with NULL attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import first_label, idiv, months, null_safe_concat, round_half_away_div, years
from strata.operators.keys import lookup_join
from strata.plans.analytics import spending_segment
from strata.plans.gold import Star, star_schema, star_sql
from strata.plans.settings import AS_OF
from strata.session import spread

# Age groups by completed calendar years: (upper bound exclusive, label); unknown ages
# fall to the last label.
AGE_GROUPS = [(20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49")]
AGE_TOP_GROUP = "50 and above"

# Product revenue tiers.
HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000

# Fixed-point scale for the exact mean of per-line prices (12 decimal places).
_PRICE_SCALE = 10**12


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _with_counts(lines: DataFrame, key: str, distinct: dict[str, tuple[str, str]]) -> DataFrame:
    """``lines`` and, for each different value that a ``key`` has in some columns, a row with the key and a 1 to sum up.

    ``distinct`` names the column of the ones, that of the values, and the one by which lines are dealt to tasks. Lines
    that are equal in the key and the value must meet, so it is either of the two.
    """
    rows, found = lines.count(), lines
    for name, (column, dealt_by) in distinct.items():
        pairs = spread(lines.where(F.col(column).isNotNull()).select(key, column), rows, dealt_by).distinct()
        found = found.unionByName(pairs.select(key, F.lit(1).alias(name)), allowMissingColumns=True)
    return found


def store_counts(star: Star, path: str) -> DataFrame:
    """Write the distinct counts of both reports to ``path``, so that they share the dealing of lines to tasks.

    One row per customer (``of`` is ``customer_key``) and product (``product_key``): its ``key``, its orders, and how
    many of the other it has dated sales with.
    """
    lines = _dated(star.sales).select("order_number", "customer_key", "product_key")
    rows, keys = lines.count(), ("customer_key", "product_key")
    each = lambda **more: F.inline(F.array(*[
        F.struct(F.lit(key).alias("of"), F.col(key).alias("key"), *[value(key).alias(name) for name, value in more.items()])
        for key in keys
    ]))
    orders = spread(lines.where(F.col("order_number").isNotNull()), rows, "order_number")
    orders = orders.select("order_number", each()).distinct().select("of", "key", F.lit(1).alias("orders"), F.lit(0).alias("others"))
    other = lambda key: F.col(keys[1 - keys.index(key)]).isNotNull().cast("int")
    pairs = spread(lines.select(*keys), rows, "customer_key").distinct().select(each(orders=lambda key: F.lit(0), others=other))
    counts = orders.unionByName(pairs).groupBy("of", "key").agg(F.sum("orders").alias("orders"), F.sum("others").alias("others"))
    counts.write.mode("overwrite").parquet(path)
    return star.sales.sparkSession.read.parquet(path)


def _with_stored_counts(lines: DataFrame, key: str, counts: DataFrame, others: str) -> DataFrame:
    """``lines`` and a row for each ``key`` with its stored counts, as :func:`_with_counts` adds them one by one."""
    found = counts.where(F.col("of") == key).select(
        F.col("key").alias(key), F.col("orders").alias("total_orders"), F.col("others").alias(others)
    )
    return lines.unionByName(found, allowMissingColumns=True)


def customer_report(
    star: Star, as_of: dt.date = AS_OF, unknown_age_group: str | None = AGE_TOP_GROUP, counts: DataFrame | None = None
) -> DataFrame:
    """Per customer with dated sales: value, recency, lifespan, age group and segment.

    A customer without a birthdate falls in the oldest age group by default, as
    the warehouse has always reported; pass ``unknown_age_group`` to label them
    separately (``None`` leaves the group NULL). ``counts`` are those of :func:`store_counts`, if they are stored.
    """
    if counts is None:
        distinct = {"total_orders": ("order_number", "order_number"), "total_products": ("product_key", "customer_key")}
        counted = _with_counts(_dated(star.sales), "customer_key", distinct)
    else:
        counted = _with_stored_counts(_dated(star.sales), "customer_key", counts, "total_products")
    per_key = counted.groupBy(F.col("customer_key").alias("_fact_key")).agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_products"), F.lit(0)).alias("total_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    attrs = star.customers.select(
        F.col("customer_key").alias("_dim_key"), "customer_key", "customer_number", "first_name", "last_name",
        "birthdate",
    )
    r = lookup_join(per_key, attrs, "_fact_key", "_dim_key")
    as_of_col = F.lit(as_of)
    age = years("birthdate", as_of_col)
    lifespan = months("first_order_date", "last_order_date")
    return r.select(
        "customer_key",
        "customer_number",
        null_safe_concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        age.alias("age"),
        F.when(age.isNull() & F.lit(unknown_age_group != AGE_TOP_GROUP), F.lit(unknown_age_group))
        .otherwise(first_label([(age < bound, label) for bound, label in AGE_GROUPS], AGE_TOP_GROUP))
        .alias("age_group"),
        spending_segment(lifespan, F.col("total_sales")).alias("customer_segment"),
        "last_order_date",
        months("last_order_date", as_of_col).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(idiv("total_sales", "total_orders")).alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales"))
        .otherwise(idiv(F.col("total_sales"), lifespan)).alias("avg_monthly_spend"),
    )


def _ratio_sums(part: str, by: str) -> tuple[list[Column], Column]:
    """Aggregates for the exact sum of ``part / by`` over rows with both and ``by`` not 0, and the sum made of them.

    The sum counts units of ``1 / _PRICE_SCALE``; ``_ratio_n`` counts the rows. Whole parts and remainders add
    up as 64-bit numbers, the remainders in two halves; only a huge ``by`` takes decimals on each row.
    """
    there = F.col(by).isNotNull() & (F.col(by) != 0) & F.col(part).isNotNull()
    small = there & F.col(by).between(-4_000_000, 4_000_000)
    size = F.abs(F.col(by).cast("bigint"))
    rest = F.abs(F.col(part) % F.nullif(F.col(by), F.lit(0))) * _PRICE_SCALE
    rounded = idiv(rest * 2 + size, size * 2)
    rounded = F.when((F.col(part) < 0) != (F.col(by) < 0), -rounded).otherwise(rounded)
    exact = round_half_away_div(F.col(part).cast("decimal(38,0)") * _PRICE_SCALE, F.col(by))
    sums = {
        "_ratio_whole": F.when(small, idiv(part, by)),
        "_ratio_high": F.when(small, idiv(rounded, F.lit(10**6))),
        "_ratio_low": F.when(small, rounded % 10**6),
        "_ratio_exact": F.when(there & ~small, exact),
    }
    units = {"_ratio_whole": _PRICE_SCALE, "_ratio_high": 10**6, "_ratio_low": 1, "_ratio_exact": 1}
    total = sum(F.coalesce(F.col(c).cast("decimal(38,0)"), F.lit(0)) * F.lit(unit) for c, unit in units.items())
    made = [F.sum(value).alias(name) for name, value in sums.items()]
    return [*made, F.count_if(there).alias("_ratio_n")], total.cast("decimal(38,0)")


def product_report(star: Star, as_of: dt.date = AS_OF, counts: DataFrame | None = None) -> DataFrame:
    # Exact mean of sales/quantity: sum fixed-point ratios as integers, round once at the end.
    ratio_sums, ratio_total = _ratio_sums("sales_amount", "quantity")
    if counts is None:
        distinct = {"total_orders": ("order_number", "order_number"), "total_customers": ("customer_key", "customer_key")}
        counted = _with_counts(_dated(star.sales), "product_key", distinct)
    else:
        counted = _with_stored_counts(_dated(star.sales), "product_key", counts, "total_customers")
    per_key = counted.groupBy(F.col("product_key").alias("_fact_key")).agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_customers"), F.lit(0)).alias("total_customers"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        *ratio_sums,
    )
    attrs = star.products.select(
        F.col("product_key").alias("_dim_key"), "product_key", "product_number", "product_name", "category",
        "subcategory", "cost",
    )
    r = lookup_join(per_key, attrs, "_fact_key", "_dim_key")
    lifespan = months("first_sale_date", "last_sale_date")
    tenths = round_half_away_div(ratio_total, F.col("_ratio_n").cast("decimal(38,0)") * (_PRICE_SCALE // 10))
    return r.select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "total_orders",
        "total_sales",
        first_label(
            [(F.col("total_sales") > HIGH_PERFORMER_SALES, "High-Performers"),
             (F.col("total_sales") >= MID_RANGE_SALES, "Mid-Range")],
            "Low-Performers",
        ).alias("products_revenue"),
        "total_quantity",
        "total_customers",
        "last_sale_date",
        lifespan.alias("lifespan"),
        months("last_sale_date", F.lit(as_of)).alias("recency"),
        (tenths.cast("double") / 10.0).alias("avg_selling_price"),
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(idiv("total_sales", "total_orders")).alias("avg_order_revenue"),
        F.when(lifespan == 0, F.lit(0).cast("bigint"))
        .otherwise(idiv(F.col("total_sales"), lifespan)).alias("avg_monthly_revenue"),
    )


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_report(star_schema(spark, source_dir))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_report(star_schema(spark, source_dir))


# Reference SQL (DuckDB) over the star-schema CTEs.
REPORT_CUSTOMERS_SQL = star_sql("""
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       last_order_date,
       CAST((2026 - year(last_order_date)) * 12 + 1 - month(last_order_date) AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // NULLIF(total_orders, 0) END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // NULLIF(lifespan, 0) END AS avg_monthly_spend
FROM (
  SELECT c.customer_key, c.customer_number,
         coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
         CAST(2026 - year(c.birthdate) AS INTEGER) AS age,
         count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.product_key) AS total_products,
         max(f.order_date) AS last_order_date,
         CAST((year(max(f.order_date)) - year(min(f.order_date))) * 12 + month(max(f.order_date))
              - month(min(f.order_date)) AS INTEGER) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate
) a
""")
REPORT_PRODUCTS_SQL = star_sql("""
SELECT product_key, product_number, product_name, category, subcategory, cost, total_orders, total_sales,
       CASE WHEN total_sales > 50000 THEN 'High-Performers' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performers' END AS products_revenue,
       total_quantity, total_customers, last_sale_date, lifespan,
       CAST((2026 - year(last_sale_date)) * 12 + 1 - month(last_sale_date) AS INTEGER) AS recency,
       CASE WHEN ratio_n = 0 THEN NULL ELSE CAST(
         (CASE WHEN ratio_sum < 0 THEN -1 ELSE 1 END)
         * ((abs(ratio_sum) * 2 + ratio_n * 100000000000) // (ratio_n * 200000000000)) AS DOUBLE) / 10.0 END
         AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // NULLIF(total_orders, 0) END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN 0 ELSE total_sales // NULLIF(lifespan, 0) END AS avg_monthly_revenue
FROM (
  SELECT p.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.cost,
         count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.customer_key) AS total_customers,
         max(f.order_date) AS last_sale_date,
         CAST((year(max(f.order_date)) - year(min(f.order_date))) * 12 + month(max(f.order_date))
              - month(min(f.order_date)) AS INTEGER) AS lifespan,
         sum(r) AS ratio_sum, count(r) AS ratio_n
  FROM (
    SELECT *, CASE WHEN quantity IS NOT NULL AND quantity != 0 AND sales_amount IS NOT NULL THEN
             (CASE WHEN (sales_amount < 0) != (quantity < 0) THEN -1 ELSE 1 END)
             * ((abs(CAST(sales_amount AS HUGEINT) * 1000000000000) * 2 + abs(quantity)) // (abs(quantity) * 2))
           END AS r
    FROM fact_sales
  ) f
  LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY p.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.cost
) a
""")
