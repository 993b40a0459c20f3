"""Product margins that are kept up to date with deliveries, and the figures that each delivery restates.

A delivered product version changes the cost of lines that were sold long ago. So the store keeps what margins are
made of: daily sums per product, and product versions. A delivery adds its own rows to both, and only products with
delivered lines or versions are worked out again, from those sums and not from the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.delivery import delivery_id
from strata.plans.gold import silver_snapshot
from strata.plans.insights import cost_versions, daily_costable, margins_of, product_margin_sql
from strata.plans.loads import accepted_rows_sql
from strata.plans.silver import cleanse_products, cleanse_sales
from strata.session import scratch_path
from strata.sources.delimited import parse_delivery
from strata.sources.tables import read_source_lines
from strata.sources.warehouse import Reader, Warehouse

DAYS, VERSIONS = ("margin", "product_days"), ("margin", "product_versions")
MARGINS, RESTATED = ("margin", "product_margin"), ("margin", "restated")
FIGURES = ["order_lines", "costed_lines", "total_sales", "total_cost"]


def _same_product(left: str, right: str):
    """Lines without a product are one group."""
    return F.col(left).eqNullSafe(F.col(right))


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each product and year whose figures differ, with the figures of both; one that is new had 0 before."""
    old = before.select(
        F.col("product_number").alias("old_number"),
        F.col("order_year").alias("old_year"),
        *[F.col(figure).alias(f"{figure}_before") for figure in FIGURES],
    )
    both = after.join(old, _same_product("product_number", "old_number") & (F.col("order_year") == F.col("old_year")), "left")
    both = both.withColumns({f"{figure}_before": F.coalesce(f"{figure}_before", F.lit(0)) for figure in FIGURES})
    differs = F.lit(False)
    for figure in FIGURES:
        differs |= F.col(figure) != F.col(f"{figure}_before")
    pairs = [column for figure in FIGURES for column in (F.col(f"{figure}_before"), F.col(figure).alias(f"{figure}_after"))]
    profits = [
        (F.col("total_sales_before") - F.col("total_cost_before")).alias("gross_profit_before"),
        F.col("gross_profit").alias("gross_profit_after"),
    ]
    return both.where(differs).select("product_number", "order_year", *pairs, *profits)


def maintain_margins(warehouse: Warehouse, sales: DataFrame, products: DataFrame, run_id: str) -> DataFrame:
    """Add cleansed order lines and product versions to the stored margins, and return the figures that they restate.

    All tables are published by one commit. A run that was published before changes nothing and returns the same figures.
    """
    spark = warehouse.spark
    days, versions = daily_costable(sales), cost_versions(products)
    stored = warehouse.snapshot() if MARGINS in warehouse.committed() else None

    def brought(key: tuple[str, str], rows: DataFrame, product: str) -> DataFrame:
        """Products of the rows that this run adds to a table."""
        added = spark.read.schema(rows.schema).parquet(warehouse.version_path(*key, run_id))
        return added.select(F.col(product).alias("touched"))

    def updated(read: Reader) -> DataFrame:
        touched = brought(DAYS, days, "sls_prd_key").unionByName(brought(VERSIONS, versions, "prd_key")).distinct()
        again = read(*DAYS).join(touched, _same_product("sls_prd_key", "touched"), "left_semi")
        known = read(*VERSIONS).groupBy("prd_key", "start").agg(F.max("version").alias("version"))
        margins = margins_of(again, known)
        if stored is None:
            return margins
        kept = stored(*MARGINS).join(touched, _same_product("product_number", "touched"), "left_anti")
        return kept.unionByName(margins)

    def restated(read: Reader) -> DataFrame:
        after = read(*MARGINS)
        return restated_figures(stored(*MARGINS) if stored else after.limit(0), after)

    tables = {DAYS: lambda read: days, VERSIONS: lambda read: versions, MARGINS: updated, RESTATED: restated}
    warehouse.run_together(tables, run_id, extended=(DAYS, VERSIONS))
    return warehouse.snapshot(run_id)(*RESTATED)


def deliver_margins(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring stored margins up to date with the order lines and product versions of a delivery, once only."""
    parsed = parse_delivery(lines, ["crm_sales_details", "crm_prd_info"])
    sales, products = cleanse_sales(parsed["crm_sales_details"].rows()), cleanse_products(parsed["crm_prd_info"].rows())
    return maintain_margins(warehouse, sales, products, delivery_id(lines))


def maintained_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the margins of the raw tables, apply the delivered lines, and return every figure that they restate."""
    warehouse, silver = Warehouse(spark, scratch_path(spark, "margins")), silver_snapshot(spark, source_dir)
    maintain_margins(warehouse, silver.crm_sales_details, silver.crm_prd_info, Warehouse.new_run_id())
    return deliver_margins(warehouse, read_source_lines(spark, source_dir))


def _with_delivery(table: str) -> str:
    return f"(SELECT * FROM {table} UNION ALL {accepted_rows_sql(table)})"


# Reference SQL (DuckDB): all margins without and with the delivery, compared.
_AFTER = {table: _with_delivery(table) for table in ("crm_sales_details", "crm_prd_info")}
_PAIRS = ", ".join(f"coalesce(b.{f}, 0) AS {f}_before, a.{f} AS {f}_after" for f in [*FIGURES, "gross_profit"])
MAINTAINED_MARGIN_SQL = f"""
SELECT a.product_number, a.order_year, {_PAIRS}
FROM ({product_margin_sql(**_AFTER)}) a LEFT JOIN ({product_margin_sql()}) b
  ON a.product_number IS NOT DISTINCT FROM b.product_number AND a.order_year = b.order_year
WHERE {" OR ".join(f"a.{f} <> coalesce(b.{f}, 0)" for f in FIGURES)}
"""
