"""Which products customers buy one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import cleanse_sales
from strata.session import scratch_path, spread
from strata.sources.tables import read_raw

PATTERNS = "products array<string>, customers bigint, next_rate double"


def purchase_patterns(purchases: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Sequences of two or more products that at least ``least_share`` of the customers follow, each on a later day.

    ``purchases`` has ``customer``, ``product`` and ``day``. Sequences grow by one product at a time. For every
    customer who follows a sequence, only the earliest day on which it can be complete is kept: whatever
    follows a later one also follows that. A sequence is tried only if it is also frequent without its
    first product, and dropped if too few customers follow it. The search ends when none is left.
    """
    spark = purchases.sparkSession
    store = scratch_path(spark, "patterns")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{store}/{name}")
        return spark.read.parquet(f"{store}/{name}")

    days = purchases.select("customer", "product", "day").distinct()
    days = days.groupBy("customer", "product").agg(F.array_sort(F.collect_list("day")).alias("days"))
    bought = stored(days, "bought")
    least = least_share * bought.select("customer").distinct().count()
    often = bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
    # A sequence goes by a number made from its products. ``start`` and ``end`` are those without the last and the first.
    none = F.lit(0).cast("bigint")
    number = lambda start: F.xxhash64(start, "product").alias("number")
    level = often.select(number(none), none.alias("start"), none.alias("end"), "product", F.array("product").alias("products"), "customers")
    level = stored(level, "patterns-1")
    # Only frequent products can be part of a sequence.
    bought = stored(bought.join(level.select("product"), "product"), "frequent")
    rows = bought.count()
    reached = bought.select(number(none), "customer", F.col("days")[0].alias("done"))
    result = spark.createDataFrame([], PATTERNS)
    length = 2
    while not level.isEmpty():
        ends = level.select(F.col("start").alias("end"), F.col("number").alias("new_end"), "product")
        begun = level.select(F.col("number").alias("start"), "end", "products", F.col("customers").alias("customers_before"))
        # Stored first, so that its size is known: the steps are many more and should stay where they are.
        tried = stored(begun.join(ends, "end").withColumn("number", number("start")), f"tried-{length}")
        after = F.array_min(F.filter("days", lambda day: day > F.col("done"))).alias("done")
        # Few bytes become many steps here, so their size must not decide the number of tasks.
        dealt = spread(reached, rows, "customer")
        steps = dealt.withColumnRenamed("number", "start").join(bought, "customer")
        grown = steps.join(tried.select("start", "product", "number"), ["start", "product"]).select("number", "customer", after)
        grown = stored(grown.where("done IS NOT NULL"), f"grown-{length}")
        rows = max(rows, grown.count())
        counts = grown.groupBy("number").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
        level = tried.join(counts, "number").select(
            "number",
            "start",
            F.col("new_end").alias("end"),
            "product",
            F.concat("products", F.array("product")).alias("products"),
            "customers",
            (F.col("customers") / F.col("customers_before")).alias("next_rate"),
        )
        level = stored(level, f"patterns-{length}")
        result = result.unionByName(level.select("products", "customers", "next_rate"))
        reached = grown.join(level.select("number"), "number", "left_semi")
        length += 1
    return result


def next_purchase_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sequences that at least a tenth of the customers follow, and how often the last step follows."""
    known = read_raw(spark, source_dir, "crm_cust_info").select(F.col("cst_id").alias("customer")).distinct()
    sales = read_raw(spark, source_dir, "crm_sales_details")
    lines = cleanse_sales(sales).select(
        F.col("sls_cust_id").alias("customer"), F.col("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day")
    )
    lines = lines.where("customer IS NOT NULL AND product IS NOT NULL AND day IS NOT NULL")
    return purchase_patterns(spread(lines, sales.count(), "customer").join(known, "customer"))
