"""Streaming jobs end with the batch result, whatever the batching, stops and replays."""

from __future__ import annotations

import datetime as dt
import os
from strata.plans.silver import cleanse_sales
from strata.schemas import CRM_SALES_DETAILS, SOURCE_LINES
from strata.sources.delimited import parse_delivery
from strata.sources.warehouse import Warehouse
from strata.streaming import stream_parquet
from strata.streaming.sales_ingest import ingested_sales, start_sales_ingest

T0 = dt.datetime(2026, 1, 2, 1, 0, 0)
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _drop(spark, landing, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _uncommit_last_batch(checkpoint):
    """Forget the last batch's commit, as if the query died after writing its output."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_sales_ingest_is_exactly_once_across_restarts_and_replays(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Order lines are made up for the test; the header arrives in an earlier file than most data.
    lines_a = [("crm/sales_details_0001.csv", T0, 1, HEADER),
               ("crm/sales_details_0001.csv", T0, 2, "SO1,P1,11000,20250901,20250906,20250913,30,3,10"),
               ("crm/sales_details_0001.csv", T0, 3, "SO2,P2,11001,20250902,20250907,20250914,,2,5")]
    lines_b = [("crm/sales_details_0001.csv", T0, 4, "SO3,P1,11000,2025-09-03,20250908,20250915,10,1,10"),
               ("crm/sales_details_0001.csv", T0, 5, "SO1,P1,11000,20250901,20250906,20250913,30,3,10"),
               ("crm/cust_info_0001.csv", T0, 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,"
                                                  "cst_gndr,cst_create_date")]
    lines_c = [("crm/sales_details_0002.csv", T0, 1, HEADER),
               ("crm/sales_details_0002.csv", T0, 2, "SO4,P9,11002,20251001,20251006,20251013,8,2,4,extra"),
               ("crm/sales_details_0002.csv", T0, 3, "SO5,P9,11002,20251001,20251006,20251013,8,2,4")]

    stored = cleanse_sales(spark.createDataFrame([("SO0", "P1", 1, 20250101, None, None, 10, 1, 10)] * 2, CRM_SALES_DETAILS))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.run_step("silver", {"crm_sales_details": lambda: stored}, "first")

    def run():
        stream = stream_parquet(spark, landing, SOURCE_LINES, files_per_batch=1)
        start_sales_ingest(stream, out, ckpt, Warehouse(spark, warehouse.root)).awaitTermination()

    _drop(spark, landing, "a", lines_a, SOURCE_LINES)
    run()
    _drop(spark, landing, "b", lines_b, SOURCE_LINES)
    run()
    _uncommit_last_batch(ckpt)
    _drop(spark, landing, "c", lines_c, SOURCE_LINES)
    run()

    everything = spark.createDataFrame(lines_a + lines_b + lines_c, SOURCE_LINES)
    accepted = parse_delivery(everything, ["crm_sales_details"])["crm_sales_details"].accepted
    expected = cleanse_sales(accepted.withColumnRenamed("file_name", "source_file")
                             .withColumnRenamed("line_no", "source_line"), carry=("source_file", "source_line"))
    assert _rows(ingested_sales(spark, out)) == _rows(expected)
    rejected = spark.read.parquet(f"{out}/rejected").select("file_name", "line_no", "reason")
    assert _rows(rejected) == [("crm/sales_details_0001.csv", 4, "bad_value:sls_order_dt"),
                               ("crm/sales_details_0002.csv", 2, "field_count")]
    # The rows are in the table that the star schema is built from, also those of the replayed batch once.
    silver = Warehouse(spark, warehouse.root).read("silver", "crm_sales_details")
    assert _rows(silver) == _rows(stored.unionByName(expected.drop("source_file", "source_line")))


def test_a_header_that_comes_again_releases_no_line_twice(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Order lines are made up for the test.
    name = "crm/sales_details_0001.csv"
    parts = [[(name, T0, 2, "SO1,P1,11000,20250901,20250906,20250913,30,3,10")], [(name, T0, 1, HEADER)], [(name, T0, 1, HEADER)]]
    for i, rows in enumerate(parts):
        _drop(spark, landing, f"part{i}", rows, SOURCE_LINES)
        stream = stream_parquet(spark, landing, SOURCE_LINES, files_per_batch=1)
        start_sales_ingest(stream, out, ckpt).awaitTermination()
        assert ingested_sales(spark, out).count() == min(i, 1)


def test_lines_that_arrive_before_their_header_are_kept(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Order lines are made up for the test.
    name = "crm/sales_details_0001.csv"
    data = [(name, T0, n, f"SO{n},P1,11000,20250901,20250906,20250913,30,3,10") for n in (2, 3)]

    def run(part, rows):
        _drop(spark, landing, part, rows, SOURCE_LINES)
        start_sales_ingest(stream_parquet(spark, landing, SOURCE_LINES, files_per_batch=1), out, ckpt).awaitTermination()
        return ingested_sales(spark, out).count()

    assert run("a", data[:1]) == 0
    assert run("b", [(name, T0, 1, HEADER)]) == 1
    _uncommit_last_batch(ckpt)
    assert run("c", data[1:]) == 2
