"""Exploration: magnitudes, ranges, counts and rankings over the star schema.

Every query reads the materialised star snapshot of a source folder. Measures
by a dimension attribute are summed per surrogate key first and only then
joined to the (size-checked) dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import iavg, years
from strata.operators.analytics import count_by, numbered_top_k, rollup_via_key, top_k
from strata.plans.gold import star_schema, star_sql
from strata.plans.settings import AS_OF

TOP_N = 5


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).customers.select("country").distinct()


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = star_schema(spark, source_dir).sales
    r = fact.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return r.select("*", years("first_order_date", "last_order_date").alias("order_range_years"))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    cust = star_schema(spark, source_dir).customers
    r = cust.agg(F.min("birthdate").alias("oldest_customer"), F.max("birthdate").alias("youngest_customer"))
    as_of = F.lit(AS_OF)
    return r.select(
        "oldest_customer",
        years("oldest_customer", as_of).alias("oldest_age"),
        "youngest_customer",
        years("youngest_customer", as_of).alias("youngest_age"),
    )


def _fact_measures(fact: DataFrame) -> DataFrame:
    """All headline fact measures in one pass over the fact."""
    return fact.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        iavg("price").alias("average_price"),
        F.count("order_number").alias("order_lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("ordering_customers"),
    )


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).sales.agg(F.sum("sales_amount").alias("total_sales"))


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).sales.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).sales.agg(iavg("price").alias("average_price"))


def order_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).sales.agg(F.count("order_number").alias("total_orders"))


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).sales.agg(F.count_distinct("order_number").alias("total_orders"))


def product_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).products.agg(F.count("product_name").alias("total_products"))


def product_name_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).products.agg(F.count_distinct("product_name").alias("total_products"))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).customers.agg(F.count("customer_key").alias("total_customers"))


def ordering_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = star_schema(spark, source_dir).sales
    return fact.agg(F.count_distinct("customer_key").alias("total_customers_order"))


# Labels of the headline measures, in report order.
KEY_METRIC_LABELS = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "average_price": "Average Price",
    "orders": "Total No Orders",
    "products": "Total No Products",
    "customers": "Total No Customers",
    "ordering_customers": "Total No Customers With Orders",
}


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline measures as labelled rows: one pass per table, then an unpivot."""
    star = star_schema(spark, source_dir)
    per_table = [
        _fact_measures(star.sales).select("total_sales", "total_quantity", "average_price", "orders",
                                          "ordering_customers"),
        star.products.agg(F.count("product_name").alias("products")),
        star.customers.agg(F.count("customer_key").alias("customers")),
    ]
    rows = None
    for agg in per_table:
        long = agg.select(*[F.col(c).cast("bigint").alias(c) for c in agg.columns]).unpivot(
            [], agg.columns, "measure", "measure_value"
        )
        rows = long if rows is None else rows.unionByName(long)
    labels = F.create_map(*[x for k, v in KEY_METRIC_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return rows.select(labels[F.col("measure")].alias("measure_name"), "measure_value")


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(star_schema(spark, source_dir).customers, ["country"], "total_customers")


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(star_schema(spark, source_dir).customers, ["gender"], "total_customers")


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(star_schema(spark, source_dir).products, ["category"], "total_products")


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    prod = star_schema(spark, source_dir).products
    return prod.groupBy("category").agg(iavg("cost").alias("average_cost")).orderBy(F.col("average_cost").desc())


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_schema(spark, source_dir)
    r = rollup_via_key(star.sales, "product_key", star.products, "product_key", ["category"],
                       {"total_revenue": "sales_amount"})
    return r.orderBy(F.col("total_revenue").desc())


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_schema(spark, source_dir)
    r = rollup_via_key(star.sales, "customer_key", star.customers, "customer_key",
                       ["customer_key", "first_name", "last_name"], {"total_revenue": "sales_amount"})
    return r.orderBy(F.col("total_revenue").desc())


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    star = star_schema(spark, source_dir)
    r = rollup_via_key(star.sales, "customer_key", star.customers, "customer_key", ["country"],
                       {"total_sold_items": "quantity"})
    return r.select("country", F.col("total_sold_items").cast("bigint").alias("total_sold_items")).orderBy(
        F.col("total_sold_items").desc()
    )


def revenue_by_product_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product name; sales without a product form the NULL-name group."""
    star = star_schema(spark, source_dir)
    return rollup_via_key(star.sales, "product_key", star.products, "product_key", ["product_name"],
                          {"total_revenue": "sales_amount"})


def _best_first():
    return [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]


def _worst_first():
    return [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()]


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_k(revenue_by_product_name(spark, source_dir), _best_first(), TOP_N)


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return numbered_top_k(revenue_by_product_name(spark, source_dir), _best_first(), TOP_N, "rank_products")


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_k(revenue_by_product_name(spark, source_dir), _worst_first(), TOP_N)


# Reference SQL (DuckDB) over the star-schema CTEs.
DISTINCT_COUNTRIES_SQL = star_sql("SELECT DISTINCT country FROM dim_customers")
ORDER_DATE_RANGE_SQL = star_sql(
    "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date, "
    "CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_years FROM fact_sales"
)
CUSTOMER_AGE_RANGE_SQL = star_sql(
    "SELECT min(birthdate) AS oldest_customer, CAST(2026 - year(min(birthdate)) AS INTEGER) AS oldest_age, "
    "max(birthdate) AS youngest_customer, CAST(2026 - year(max(birthdate)) AS INTEGER) AS youngest_age "
    "FROM dim_customers"
)
TOTAL_SALES_SQL = star_sql("SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales")
TOTAL_QUANTITY_SQL = star_sql("SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales")
AVERAGE_PRICE_SQL = star_sql(
    "SELECT CAST(sum(price) // NULLIF(count(price), 0) AS BIGINT) AS average_price FROM fact_sales"
)
ORDER_LINE_COUNT_SQL = star_sql("SELECT count(order_number) AS total_orders FROM fact_sales")
ORDER_COUNT_SQL = star_sql("SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales")
PRODUCT_COUNT_SQL = star_sql("SELECT count(product_name) AS total_products FROM dim_products")
PRODUCT_NAME_COUNT_SQL = star_sql("SELECT count(DISTINCT product_name) AS total_products FROM dim_products")
CUSTOMER_COUNT_SQL = star_sql("SELECT count(customer_key) AS total_customers FROM dim_customers")
ORDERING_CUSTOMER_COUNT_SQL = star_sql(
    "SELECT count(DISTINCT customer_key) AS total_customers_order FROM fact_sales"
)
KEY_METRICS_SQL = star_sql("""
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // NULLIF(count(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total No Orders', count(DISTINCT order_number) FROM fact_sales
UNION ALL SELECT 'Total No Products', count(product_name) FROM dim_products
UNION ALL SELECT 'Total No Customers', count(customer_key) FROM dim_customers
UNION ALL SELECT 'Total No Customers With Orders', count(DISTINCT customer_key) FROM fact_sales
""")
CUSTOMERS_BY_COUNTRY_SQL = star_sql(
    "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country ORDER BY total_customers DESC"
)
CUSTOMERS_BY_GENDER_SQL = star_sql(
    "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender ORDER BY total_customers DESC"
)
PRODUCTS_BY_CATEGORY_SQL = star_sql(
    "SELECT category, count(*) AS total_products FROM dim_products GROUP BY category ORDER BY total_products DESC"
)
AVG_COST_BY_CATEGORY_SQL = star_sql(
    "SELECT category, CAST(sum(cost) // NULLIF(count(cost), 0) AS BIGINT) AS average_cost "
    "FROM dim_products GROUP BY category ORDER BY average_cost DESC"
)
REVENUE_BY_CATEGORY_SQL = star_sql(
    "SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.category ORDER BY total_revenue DESC"
)
REVENUE_BY_CUSTOMER_SQL = star_sql(
    "SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue "
    "FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key "
    "GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC"
)
ITEMS_BY_COUNTRY_SQL = star_sql(
    "SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items FROM fact_sales f "
    "LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.country ORDER BY total_sold_items DESC"
)
_REVENUE_BY_NAME = (
    "SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue FROM fact_sales f "
    "LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY p.product_name"
)
TOP_PRODUCTS_SQL = star_sql(
    f"SELECT * FROM ({_REVENUE_BY_NAME}) ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"
)
RANKED_PRODUCTS_SQL = star_sql(
    f"SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, "
    f"product_name ASC NULLS FIRST) AS INTEGER) AS rank_products FROM ({_REVENUE_BY_NAME})) WHERE rank_products <= 5"
)
BOTTOM_PRODUCTS_SQL = star_sql(
    f"SELECT * FROM ({_REVENUE_BY_NAME}) ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5"
)
