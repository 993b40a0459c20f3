"""Declared schemas of the raw extracts.

Raw (bronze) tables are typed as delivered: every column is nullable and no key is
enforced. Column order is the extract's field order, which the delimited-text
loader binds to.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_CUST_INFO = _schema(
    ("cst_id", LongType()),
    ("cst_key", StringType()),
    ("cst_firstname", StringType()),
    ("cst_lastname", StringType()),
    ("cst_marital_status", StringType()),
    ("cst_gndr", StringType()),
    ("cst_create_date", DateType()),
)

CRM_PRD_INFO = _schema(
    ("prd_id", LongType()),
    ("prd_key", StringType()),
    ("prd_nm", StringType()),
    ("prd_cost", IntegerType()),
    ("prd_line", StringType()),
    ("prd_start_dt", TimestampNTZType()),
    ("prd_end_dt", TimestampNTZType()),
)

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", StringType()),
    ("sls_prd_key", StringType()),
    ("sls_cust_id", LongType()),
    ("sls_order_dt", IntegerType()),
    ("sls_ship_dt", IntegerType()),
    ("sls_due_dt", IntegerType()),
    ("sls_sales", IntegerType()),
    ("sls_quantity", IntegerType()),
    ("sls_price", IntegerType()),
)

ERP_CUST_AZ12 = _schema(
    ("cid", StringType()),
    ("bdate", DateType()),
    ("gen", StringType()),
)

ERP_LOC_A101 = _schema(
    ("cid", StringType()),
    ("cntry", StringType()),
)

ERP_PX_CAT_G1V2 = _schema(
    ("id", StringType()),
    ("cat", StringType()),
    ("subcat", StringType()),
    ("maintenance", StringType()),
)

# Order lines as their weekly files delivered them.
CRM_SALES_DELIVERIES = StructType([
    StructField("file_name", StringType()),
    StructField("delivered_at", TimestampNTZType()),
    StructField("line_no", LongType()),
    *CRM_SALES_DETAILS.fields,
])

SOURCE_LINES = _schema(
    ("file_name", StringType()),
    ("delivered_at", TimestampNTZType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# The six raw tables, in load order (CRM first, then ERP).
RAW_TABLES: dict[str, StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Delivered file-name prefix -> raw table it loads into.
FILE_PREFIX_TABLES: dict[str, str] = {
    "crm/cust_info": "crm_cust_info",
    "crm/prd_info": "crm_prd_info",
    "crm/sales_details": "crm_sales_details",
    "erp/cust_az12": "erp_cust_az12",
    "erp/loc_a101": "erp_loc_a101",
    "erp/px_cat_g1v2": "erp_px_cat_g1v2",
}

# Integer columns that carry 64-bit ids in delivered text; other integers are 32-bit.
WIDE_ID_COLUMNS = frozenset({"cst_id", "prd_id", "sls_cust_id"})
