"""Silver layer: cleansed copies of the six raw tables.

Each transform is one ``select`` over its raw table (plus one per-key window for
customers and product versions), stamped with the load time. Only the customer
step drops rows; the others keep repeats so the quality checks can still see them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import decode, int_to_date, trim_spaces
from strata.operators.cleanse import (
    derived_price,
    fill_null,
    normalize_alias,
    null_outside,
    remove_all,
    repaired_amount,
    split_prefix,
    split_rest,
    strip_prefix_ci,
    validity_end,
)
from strata.operators.keys import keep_latest
from strata.plans.settings import AS_OF, BIRTHDATE_FLOOR, LOAD_TS
from strata.schemas import RAW_TABLES
from strata.sources.tables import RawTables, read_raw

# Code tables: trimmed, upper-cased code -> label. Anything else is 'n/a'.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes normalised to names; other non-blank values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def load_stamp(load_ts: dt.datetime):
    """The load time as a ``timestamp_ntz`` column, built from text so no time zone shifts it."""
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("dwh_create_date")


def cleanse_customers(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """One current row per customer id, with trimmed names and decoded codes."""
    cleansed = customer_columns(raw)
    return latest_customer_rows(cleansed).select(*cleansed.columns, load_stamp(load_ts))


def customer_columns(raw: DataFrame) -> DataFrame:
    """Customer records with an id, names trimmed and codes decoded (no deduplication)."""
    return raw.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("cst_create_date"),
    )


def latest_customer_rows(cleansed: DataFrame) -> DataFrame:
    """Per ``cst_id``, the row with the latest create date (NULL dates lose).

    Remaining ties are broken on the cleansed columns, so the kept row is
    deterministic and merging new records in later gives the same answer.
    """
    order = [
        F.col("cst_create_date").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in
          ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")],
    ]
    return keep_latest(cleansed, ["cst_id"], order)


def cleanse_products(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Product versions with the key split, cost defaulted and validity re-derived.

    A version ends the day before the next version of the same raw key starts;
    the delivered end date is ignored. Versions sharing a start date are ordered
    by id and then their other columns.
    """
    ends = validity_end("prd_start_dt", ["prd_key"], ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"])
    return raw.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        split_prefix("prd_key", 5).alias("cat_id"),
        split_rest("prd_key", 7).alias("prd_key"),
        F.col("prd_nm"),
        fill_null("prd_cost", 0).cast("int").alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.to_date("prd_start_dt").alias("prd_start_dt"),
        ends.alias("prd_end_dt"),
        load_stamp(load_ts),
    )


def cleanse_sales(
    raw: DataFrame, load_ts: dt.datetime = LOAD_TS, carry: tuple[str, ...] = (), strict_dates: bool = False
) -> DataFrame:
    """Order lines with parsed dates and repaired amounts; no row is dropped.

    Both repairs read the raw amounts, so a price derived from a bad amount uses
    the delivered amount, not the repaired one. ``carry`` columns pass through
    first, unchanged (for example a line's source file and number). With
    ``strict_dates`` an impossible eight-digit date fails the load instead of
    becoming NULL.
    """
    return raw.select(
        *carry,
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        int_to_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_stamp(load_ts),
    )


def cleanse_demographics(raw: DataFrame, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """ERP birthdates and genders keyed by the CRM customer number."""
    return raw.select(
        strip_prefix_ci("cid", "NAS").alias("cid"),
        null_outside("bdate", BIRTHDATE_FLOOR, as_of).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
        load_stamp(load_ts),
    )


def cleanse_locations(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """ERP countries keyed by the CRM customer number (dashes removed)."""
    return raw.select(
        remove_all("cid", "-").alias("cid"),
        normalize_alias("cntry", COUNTRY_ALIASES).alias("cntry"),
        load_stamp(load_ts),
    )


def copy_categories(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """The category extract as delivered."""
    return raw.select("id", "cat", "subcat", "maintenance", load_stamp(load_ts))


@dataclass(frozen=True)
class SilverTables:
    """The six cleansed tables of one load, keyed by their source table names."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def from_raw(cls, raw: RawTables, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS) -> SilverTables:
        return cls(
            crm_cust_info=cleanse_customers(raw.crm_cust_info, load_ts),
            crm_prd_info=cleanse_products(raw.crm_prd_info, load_ts),
            crm_sales_details=cleanse_sales(raw.crm_sales_details, load_ts),
            erp_cust_az12=cleanse_demographics(raw.erp_cust_az12, as_of, load_ts),
            erp_loc_a101=cleanse_locations(raw.erp_loc_a101, load_ts),
            erp_px_cat_g1v2=copy_categories(raw.erp_px_cat_g1v2, load_ts),
        )

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in self.__dataclass_fields__]


# Query entry points: (spark, source folder) -> DataFrame.

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_customers(read_raw(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_products(read_raw(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_sales(read_raw(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_demographics(read_raw(spark, source_dir, "erp_cust_az12"))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse_locations(read_raw(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return copy_categories(read_raw(spark, source_dir, "erp_px_cat_g1v2"))


# Reference SQL (DuckDB) for the silver layer over the raw tables, as CTEs named
# silver_<source table>. Used by the tests to cross-check the Spark transforms.
SILVER_CTES_TEMPLATE = """
silver_crm_cust_info AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
         TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM (
      SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key,
             trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
             CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
               AS cst_marital_status,
             CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
             CAST(cst_create_date AS DATE) AS cst_create_date
      FROM {crm_cust_info} WHERE cst_id IS NOT NULL
    ) c
  ) r WHERE rn = 1
),
silver_crm_prd_info AS (
  SELECT CAST(p.prd_id AS BIGINT) AS prd_id,
         replace(substring(p.prd_key, 1, 5), '-', '_') AS cat_id,
         replace(substring(p.prd_key, 7), '-', '_') AS prd_key,
         p.prd_nm,
         CAST(coalesce(p.prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE upper(trim(p.prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(p.prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(p.prd_start_dt) OVER (
           PARTITION BY p.prd_key
           ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_id ASC NULLS FIRST, p.prd_nm ASC NULLS FIRST,
                    p.prd_cost ASC NULLS FIRST, p.prd_line ASC NULLS FIRST, p.prd_end_dt ASC NULLS FIRST
         ) AS DATE) - 1 AS prd_end_dt,
         TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {crm_prd_info} p
),
silver_crm_sales_details AS (
  SELECT {sales_carry}sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
         CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              ELSE CAST(sls_sales AS BIGINT) END AS sls_sales,
         CAST(sls_quantity AS INTEGER) AS sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0)
              ELSE CAST(sls_price AS BIGINT) END AS sls_price,
         TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {crm_sales_details}
),
silver_erp_cust_az12 AS (
  SELECT CASE WHEN lower(substring(cid, 1, 3)) = 'nas' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate < DATE '1925-01-01' OR bdate > DATE '2026-01-01' THEN NULL ELSE CAST(bdate AS DATE) END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
         TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {erp_cust_az12}
),
silver_erp_loc_a101 AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {erp_loc_a101}
),
silver_erp_px_cat_g1v2 AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM {erp_px_cat_g1v2}
)
"""




def silver_ctes_sql(sales_carry: str = "", **sources: str) -> str:
    """The silver CTEs reading each raw table from ``sources[name]`` (default: the table itself).

    ``sales_carry`` is a column list (with a trailing comma) passed through ahead
    of the cleansed sales columns.
    """
    names = {t: sources.get(t, t) for t in RAW_TABLES}
    return SILVER_CTES_TEMPLATE.format(sales_carry=sales_carry, **names)


SILVER_CTES_SQL = silver_ctes_sql()


def _silver_select(table: str) -> str:
    return f"WITH {SILVER_CTES_SQL} SELECT * FROM silver_{table}"


SILVER_CUSTOMERS_SQL = _silver_select("crm_cust_info")
SILVER_PRODUCTS_SQL = _silver_select("crm_prd_info")
SILVER_SALES_SQL = _silver_select("crm_sales_details")
SILVER_DEMOGRAPHICS_SQL = _silver_select("erp_cust_az12")
SILVER_LOCATIONS_SQL = _silver_select("erp_loc_a101")
SILVER_CATEGORIES_SQL = _silver_select("erp_px_cat_g1v2")
