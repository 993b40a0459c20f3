"""Data-quality checks on the silver and gold tables, and a summary job.

Silver checks read the cleansed tables built from a source folder; one check
(raw due dates) reads the raw order lines; gold checks read the star snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import lookup_join
from strata.operators.quality import any_untrimmed, distinct_values, duplicate_keys, untrimmed, violations
from strata.plans.gold import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS, silver_snapshot, star_schema, star_sql
from strata.plans.settings import AS_OF, BIRTHDATE_CHECK_FLOOR
from strata.session import scratch_path
from strata.sources.tables import read_raw

# Raw integer dates must lie in this range (as yyyyMMdd numbers).
RAW_DATE_MIN = 19000101
RAW_DATE_MAX = 20500101


def dq_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(silver_snapshot(spark, source_dir).crm_cust_info, "cst_id")


def dq_customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return violations(silver_snapshot(spark, source_dir).crm_cust_info, untrimmed("cst_key"), ["cst_key"])


def dq_marital_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(silver_snapshot(spark, source_dir).crm_cust_info, "cst_marital_status")


def dq_product_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(silver_snapshot(spark, source_dir).crm_prd_info, "prd_id")


def dq_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return violations(silver_snapshot(spark, source_dir).crm_prd_info, untrimmed("prd_nm"), ["prd_nm"])


def dq_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    cost = F.col("prd_cost")
    return violations(silver_snapshot(spark, source_dir).crm_prd_info, (cost < 0) | cost.isNull(), ["prd_cost"])


def dq_product_line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(silver_snapshot(spark, source_dir).crm_prd_info, "prd_line")


def dq_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return violations(silver_snapshot(spark, source_dir).crm_prd_info, F.col("prd_end_dt") < F.col("prd_start_dt"))


def dq_raw_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    due = F.col("sls_due_dt")
    bad = (due <= 0) | (F.length(due.cast("string")) != 8) | (due > RAW_DATE_MAX) | (due < RAW_DATE_MIN)
    raw = read_raw(spark, source_dir, "crm_sales_details")
    return violations(raw, bad).select(F.nullif(due, F.lit(0)).alias("sls_due_dt"))


def dq_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    order = F.col("sls_order_dt")
    return violations(silver_snapshot(spark, source_dir).crm_sales_details,
                      (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")))


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (s != q.cast("bigint") * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
    triples = violations(silver_snapshot(spark, source_dir).crm_sales_details, bad, ["sls_sales", "sls_quantity", "sls_price"])
    return triples.distinct().orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())


def dq_birthdate_range(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    b = F.col("bdate")
    demo = silver_snapshot(spark, source_dir).erp_cust_az12
    return violations(demo, (b < F.lit(BIRTHDATE_CHECK_FLOOR)) | (b > F.lit(as_of)), ["bdate"]).distinct()


def dq_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(silver_snapshot(spark, source_dir).erp_cust_az12, "gen")


def dq_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(silver_snapshot(spark, source_dir).erp_loc_a101, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def dq_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return any_untrimmed(silver_snapshot(spark, source_dir).erp_px_cat_g1v2, ["cat", "subcat", "maintenance"])


def dq_maintenance_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(silver_snapshot(spark, source_dir).erp_px_cat_g1v2, "maintenance")


def dq_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(star_schema(spark, source_dir).customers, "customer_key", include_null=False)


def dq_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(star_schema(spark, source_dir).products, "product_key", include_null=False)


def dq_customer_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business customer ids on several dimension rows; each multiplies its fact lines."""
    return duplicate_keys(star_schema(spark, source_dir).customers, "customer_id", include_null=False)


def dq_product_number_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers on several dimension rows; each multiplies its fact lines."""
    return duplicate_keys(star_schema(spark, source_dir).products, "product_number", include_null=False)


def dq_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines missing a customer or a product, with whatever dimension columns matched."""
    star = star_schema(spark, source_dir)
    orphans = star.sales.filter(F.col("customer_key").isNull() | F.col("product_key").isNull())
    cust = star.customers.withColumnRenamed("customer_key", "_cust_key")
    prod = star.products.withColumnRenamed("product_key", "_prod_key")
    joined = lookup_join(lookup_join(orphans, cust, "customer_key", "_cust_key"), prod, "product_key", "_prod_key")
    return joined.select(*SALES_COLUMNS, *CUSTOMER_COLUMNS[1:], *PRODUCT_COLUMNS[1:])


def dq_repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines delivered more than once (every column equal, NULLs equal), with their copies.

    Repeats survive cleansing and double the line's amount in every sum; this
    lists them for review. Partial aggregation counts copies map-side, so a
    heavily repeated line does not load one reducer.
    """
    raw = read_raw(spark, source_dir, "crm_sales_details")
    counts = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


@dataclass(frozen=True)
class Check:
    name: str
    run: Callable[[SparkSession, str], DataFrame]
    is_review: bool


# Every silver and gold check, in the order they are reported.
CHECKS: list[Check] = [
    Check("dq_customer_pk", dq_customer_pk, False),
    Check("dq_customer_key_spaces", dq_customer_key_spaces, False),
    Check("dq_marital_values", dq_marital_values, True),
    Check("dq_product_pk", dq_product_pk, False),
    Check("dq_product_name_spaces", dq_product_name_spaces, False),
    Check("dq_product_cost", dq_product_cost, False),
    Check("dq_product_line_values", dq_product_line_values, True),
    Check("dq_product_date_order", dq_product_date_order, False),
    Check("dq_raw_due_date", dq_raw_due_date, False),
    Check("dq_sales_date_order", dq_sales_date_order, False),
    Check("dq_sales_consistency", dq_sales_consistency, False),
    Check("dq_birthdate_range", dq_birthdate_range, False),
    Check("dq_gender_values", dq_gender_values, True),
    Check("dq_country_values", dq_country_values, True),
    Check("dq_category_spaces", dq_category_spaces, False),
    Check("dq_maintenance_values", dq_maintenance_values, True),
    Check("dq_customer_key_unique", dq_customer_key_unique, False),
    Check("dq_product_key_unique", dq_product_key_unique, False),
    Check("dq_fact_orphans", dq_fact_orphans, False),
]


def run_checks(spark: SparkSession, source_dir: str, review_dir: str) -> DataFrame:
    """Run every check, keep its rows under ``review_dir/<check>`` and report the counts.

    Each check is written once, counting its rows while writing, so the
    offending rows of a failing check are kept for review without a second pass.
    """
    results = []
    for check in CHECKS:
        obs = Observation(check.name)
        rows = check.run(spark, source_dir).observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").parquet(f"{review_dir}/{check.name}")
        results.append((check.name, int(obs.get["rows"]), check.is_review))
    return spark.createDataFrame(results, "check_name string, row_count bigint, is_review boolean")


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_checks(spark, source_dir, scratch_path(spark, "quality"))


# Reference SQL (DuckDB): silver checks over the silver CTEs, gold checks over the star CTEs.
DQ_CUSTOMER_PK_SQL = star_sql(
    "SELECT cst_id, count(*) AS duplicate_count FROM silver_crm_cust_info GROUP BY cst_id "
    "HAVING count(*) > 1 OR cst_id IS NULL"
)
DQ_CUSTOMER_KEY_SPACES_SQL = star_sql(
    "SELECT cst_key FROM silver_crm_cust_info WHERE cst_key != trim(cst_key, ' ')"
)
DQ_MARITAL_VALUES_SQL = star_sql("SELECT DISTINCT cst_marital_status FROM silver_crm_cust_info")
DQ_PRODUCT_PK_SQL = star_sql(
    "SELECT prd_id, count(*) AS duplicate_count FROM silver_crm_prd_info GROUP BY prd_id "
    "HAVING count(*) > 1 OR prd_id IS NULL"
)
DQ_PRODUCT_NAME_SPACES_SQL = star_sql("SELECT prd_nm FROM silver_crm_prd_info WHERE prd_nm != trim(prd_nm, ' ')")
DQ_PRODUCT_COST_SQL = star_sql("SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL")
DQ_PRODUCT_LINE_VALUES_SQL = star_sql("SELECT DISTINCT prd_line FROM silver_crm_prd_info")
DQ_PRODUCT_DATE_ORDER_SQL = star_sql("SELECT * FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt")
DQ_RAW_DUE_DATE_SQL = (
    "SELECT NULLIF(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details WHERE sls_due_dt <= 0 "
    "OR length(CAST(sls_due_dt AS VARCHAR)) != 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"
)
DQ_SALES_DATE_ORDER_SQL = star_sql(
    "SELECT * FROM silver_crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)
DQ_SALES_CONSISTENCY_SQL = star_sql("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details
WHERE sls_sales != sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
""")
DQ_BIRTHDATE_RANGE_SQL = star_sql(
    "SELECT DISTINCT bdate FROM silver_erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'"
)
DQ_GENDER_VALUES_SQL = star_sql("SELECT DISTINCT gen FROM silver_erp_cust_az12")
DQ_COUNTRY_VALUES_SQL = star_sql("SELECT DISTINCT cntry FROM silver_erp_loc_a101 ORDER BY cntry NULLS FIRST")
DQ_CATEGORY_SPACES_SQL = star_sql(
    "SELECT * FROM silver_erp_px_cat_g1v2 WHERE cat != trim(cat, ' ') OR subcat != trim(subcat, ' ') "
    "OR maintenance != trim(maintenance, ' ')"
)
DQ_MAINTENANCE_VALUES_SQL = star_sql("SELECT DISTINCT maintenance FROM silver_erp_px_cat_g1v2")
DQ_CUSTOMER_KEY_UNIQUE_SQL = star_sql(
    "SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1"
)
DQ_PRODUCT_KEY_UNIQUE_SQL = star_sql(
    "SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1"
)
DQ_CUSTOMER_ID_UNIQUE_SQL = star_sql(
    "SELECT customer_id, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_id HAVING count(*) > 1"
)
DQ_PRODUCT_NUMBER_UNIQUE_SQL = star_sql(
    "SELECT product_number, count(*) AS duplicate_count FROM dim_products GROUP BY product_number "
    "HAVING count(*) > 1"
)
DQ_REPEATED_SALES_LINES_SQL = (
    "SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"
)
DQ_FACT_ORPHANS_SQL = star_sql("""
SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status, c.gender,
       c.birthdate, c.create_date, p.product_id, p.product_number, p.product_name, p.category_id, p.category,
       p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.customer_key IS NULL OR f.product_key IS NULL
""")


def _quality_summary_sql() -> str:
    checks = globals()
    parts = [
        f"SELECT '{c.name}' AS check_name, (SELECT count(*) FROM ({checks[c.name.upper() + '_SQL']}) q) AS row_count, "
        f"{'true' if c.is_review else 'false'} AS is_review"
        for c in CHECKS
    ]
    return " UNION ALL ".join(parts)


QUALITY_SUMMARY_SQL = _quality_summary_sql()
