"""What changed between two published versions of a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import lookup_join
from strata.plans.delivery import apply_delivery, refreshed_warehouse
from strata.plans.gold import build_fact_sales
from strata.plans.loads import GOLD_TABLES
from strata.plans.settings import AS_OF, LOAD_TS
from strata.schemas import RAW_TABLES
from strata.sources.tables import read_source_lines
from strata.sources.warehouse import Reader, TableWrite, Warehouse

#: The published tables at one time, as :meth:`~strata.sources.warehouse.Warehouse.committed` gives them.
Version = Mapping[tuple[str, str], TableWrite]

SALES, FACT = ("silver", "crm_sales_details"), ("gold", "fact_sales")
DIMENSIONS = [("gold", "dim_products"), ("gold", "dim_customers")]
COMPARED = [("silver", table) for table in RAW_TABLES] + [("gold", table) for table in GOLD_TABLES]
#: Numbered or stamped anew by every load, so equal records differ in them.
ASSIGNED = {"dwh_create_date", "customer_key", "product_key"}


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row with the copies that ``after`` has more (or, negative, fewer); unchanged ones are left out."""
    rows = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    return rows.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def _folders(warehouse: Warehouse, table: TableWrite, paths: list[str]) -> DataFrame:
    """The rows of some, or none, of a table's folders."""
    return warehouse.spark.read.parquet(*paths) if paths else warehouse.spark.read.parquet(*table.paths).limit(0)


def _rows(warehouse: Warehouse, version: Version, key: tuple[str, str], besides: tuple[str, ...] = ()) -> DataFrame:
    """The comparable columns of a table, without the rows in the folders ``besides``."""
    read = warehouse.spark.read.parquet
    table = version[key]
    rows = _folders(warehouse, table, [path for path in table.paths if path not in besides])
    if key == FACT:
        # The keys of the dimensions shift, so lines are compared by what the keys stand for.
        for name, column in (("product", "product_number"), ("customer", "customer_id")):
            dimension = read(*version["gold", f"dim_{name}s"].paths)
            found = dimension.select(F.col(f"{name}_key").alias("of_key"), column)
            rows = lookup_join(rows, found, f"{name}_key", "of_key")
        rows = rows.drop("of_key")
    columns = [column for column in rows.columns if column not in ASSIGNED]
    return rows.select(*columns)


def _shared(key: tuple[str, str], before: Version, after: Version) -> tuple[str, ...]:
    """Folders that both versions of a table consist of: their rows can't differ, unless other tables give them meaning."""
    if key == FACT:
        return ()
    return tuple(set(before[key].paths) & set(after[key].paths))


def _from_one_run(version: Version) -> bool:
    """Whether the fact was made of the same version's silver sales and dimensions."""
    return len({version[key].run_id for key in (SALES, FACT, *DIMENSIONS)}) == 1


def _fact_lines(warehouse: Warehouse, version: Version, sales: DataFrame) -> DataFrame:
    """The comparable rows that a version's fact has for some of its silver sales."""
    products, customers = (warehouse.spark.read.parquet(*version[key].paths) for key in DIMENSIONS)
    numbered = build_fact_sales(
        sales,
        products.select("product_number", F.col("product_number").alias("product_key")),
        customers.select("customer_id", F.col("customer_id").alias("customer_key")),
    )
    product, customer = F.col("product_key").alias("product_number"), F.col("customer_key").alias("customer_id")
    return numbered.select(*[c for c in numbered.columns if c not in ASSIGNED], product, customer)


def fact_changes(warehouse: Warehouse, before: Version, after: Version, changes: Reader) -> DataFrame:
    """The changed rows of the fact, found without comparing the lines that can't differ.

    A silver line that both versions have gives other rows only if its product or customer has more or fewer rows in
    the later dimension, which the stored ``changes`` of the dimensions tell.
    """
    if not (_from_one_run(before) and _from_one_run(after)):
        return row_changes(_rows(warehouse, before, FACT), _rows(warehouse, after, FACT))
    shared = _shared(SALES, before, after)
    moved = _folders(warehouse, after[SALES], list(shared))
    columns = moved.columns
    for key, number, column in zip(DIMENSIONS, ("product_number", "customer_id"), ("sls_prd_key", "sls_cust_id"), strict=True):
        copies = changes("changes", "_".join(key)).groupBy(F.col(number).alias("of_key")).agg(F.sum("copies").alias(number))
        moved = lookup_join(moved, copies.where(F.col(number) != 0), column, "of_key")
    moved = moved.where("product_number IS NOT NULL OR customer_id IS NOT NULL").select(*columns)
    lines = []
    for version in (before, after):
        own = _folders(warehouse, version[SALES], [path for path in version[SALES].paths if path not in shared])
        lines.append(_fact_lines(warehouse, version, own.unionByName(moved)))
    return row_changes(*lines)


def compare_versions(warehouse: Warehouse, before: Version, after: Version, run_id: str | None = None) -> DataFrame:
    """Rows added, removed and changed in every silver and gold table between two published versions.

    The added and removed rows themselves are published in the layer ``changes``, with a column ``copies`` that is
    negative for removed ones. ``records_changed`` counts the values of a table's first compared column that both
    versions have, with other rows. What a later version took over from the earlier one is not read for the rows.
    """
    run_id = run_id or Warehouse.new_run_id()
    builders = {}
    for key in COMPARED:
        if key == FACT:
            continue
        shared = _shared(key, before, after)
        builders["_".join(key)] = lambda key=key, shared=shared: row_changes(
            _rows(warehouse, before, key, shared), _rows(warehouse, after, key, shared)
        )
    warehouse.run_step("changes", builders, run_id)
    dimensions = warehouse.snapshot(run_id)
    warehouse.run_step("changes", {"_".join(FACT): lambda: fact_changes(warehouse, before, after, dimensions)}, run_id)
    read = warehouse.snapshot(run_id)
    return reduce(
        DataFrame.unionByName,
        [_summary(warehouse, before, after, key, read("changes", "_".join(key))) for key in COMPARED],
    )


def _summary(warehouse: Warehouse, before: Version, after: Version, key: tuple[str, str], changes: DataFrame) -> DataFrame:
    record = changes.columns[0]
    # The rows of a record in the later version are those in the earlier one and its added copies.
    added = changes.where(F.col(record).isNotNull()).groupBy(record).agg(F.sum("copies").alias("more"))
    earlier = warehouse.spark.read.parquet(*before[key].paths).groupBy(record).agg(F.count(F.lit(1)).alias("rows"))
    touched = earlier.join(added, record).where("rows + more > 0")
    copies, none = F.col("copies"), F.lit(0).cast("bigint")
    parts = changes.select(
        F.greatest(copies, none).alias("added"), F.greatest(-copies, none).alias("removed"), none.alias("records")
    ).unionByName(touched.select(none.alias("added"), none.alias("removed"), F.lit(1).cast("bigint").alias("records")))
    total = lambda part: F.coalesce(F.sum(part), none)
    return parts.agg(
        F.lit(key[0]).alias("layer"),
        F.lit(key[1]).alias("table_name"),
        F.lit(before[key].row_count).cast("bigint").alias("rows_before"),
        F.lit(after[key].row_count).cast("bigint").alias("rows_after"),
        total("added").alias("rows_added"),
        total("removed").alias("rows_removed"),
        total("records").alias("records_changed"),
    )


def warehouse_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the delivered lines change in a warehouse that was refreshed from the raw tables."""
    warehouse = refreshed_warehouse(spark, source_dir)
    before = warehouse.committed()
    apply_delivery(warehouse, read_source_lines(spark, source_dir), AS_OF, LOAD_TS)
    return compare_versions(warehouse, before, warehouse.committed())
