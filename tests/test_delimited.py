"""Parsing delivered text lines: field binding, type rules and reject reasons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from strata.schemas import CRM_SALES_DETAILS, SOURCE_LINES
from strata.sources.delimited import HeaderMismatch, delivery_report, parse_delivery, rejected_delivery_lines, typed_value

T0 = dt.datetime(2026, 1, 2, 1, 0, 0)


def _lines(spark, files):
    rows = [(name, T0, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SOURCE_LINES)


CUST_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def test_lines_are_typed_or_rejected_with_leftmost_reason(spark):
    # Names and ids are made up for the test.
    lines = _lines(spark, {"crm/cust_info_0001.csv": [
        CUST_HEADER,
        "11000,CU0000011000, Ann ,Lee,S,F,2025-10-06",
        "11001,CU0000011001,,Lee,,,",
        "11002,CU0000011002,Bo,\"Smith, Jr\",M,M,2025-10-06",
        "x11003,CU1,Al,Li,S,F,2025/10/06",
        "11004,CU1,Al,Li,S,F,2025-02-30",
        "",
        "9223372036854775807,CU2,Big,Id,S,F,2025-01-01",
        "9223372036854775808,CU3,Too,Big,S,F,2025-01-01",
        "+5,CU4,Plus,Sign,S,F,2025-01-01",
    ]})
    parsed = parse_delivery(lines)["crm_cust_info"]
    accepted = {r.line_no: r for r in parsed.accepted.collect()}
    assert set(accepted) == {2, 3, 8}
    assert accepted[2].cst_firstname == " Ann " and accepted[2].cst_create_date == dt.date(2025, 10, 6)
    assert (accepted[3].cst_firstname, accepted[3].cst_gndr, accepted[3].cst_create_date) == (None, None, None)
    assert accepted[8].cst_id == 9223372036854775807
    reasons = {r.line_no: r.reason for r in parsed.rejected.collect()}
    assert reasons == {4: "field_count", 5: "bad_value:cst_id", 6: "bad_value:cst_create_date",
                       7: "field_count", 9: "bad_value:cst_id", 10: "bad_value:cst_id"}


def test_header_binds_fields_by_name_and_timestamps_parse(spark):
    lines = _lines(spark, {"crm/prd_info_0002.csv": [
        "prd_key,prd_id,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "CY-RD-X1,7,Road Bike,12,R,2025-12-16 00:00:00,",
        "CY-RD-X2,8,Road Bike,12,R,2025-12-16,",
        "CY-RD-X3,9,Road Bike,2147483648,R,2025-12-16 00:00:00,",
    ]})
    parsed = parse_delivery(lines)["crm_prd_info"]
    row = parsed.rows().collect()
    assert [(r.prd_id, r.prd_key, r.prd_start_dt, r.prd_end_dt) for r in row] == [
        (7, "CY-RD-X1", dt.datetime(2025, 12, 16), None)]
    assert sorted(r.reason for r in parsed.rejected.collect()) == ["bad_value:prd_cost", "bad_value:prd_start_dt"]


def test_blank_and_short_lines_are_field_count_rejects(spark):
    lines = _lines(spark, {"erp/loc_a101_0001.csv": ["cid,cntry", "CU-1,DE", "", "CU-2"]})
    assert sorted(r.reason for r in rejected_delivery_lines(lines).collect()) == ["field_count", "field_count"]


def test_header_mismatch_fails_the_load(spark):
    lines = _lines(spark, {"erp/loc_a101_0001.csv": ["cid,country", "CU-1,DE"]})
    with pytest.raises(HeaderMismatch):
        parse_delivery(lines)


def test_a_file_without_its_first_line_fails_the_load(spark):
    # Order lines are made up for the test.
    whole = [("crm/sales_details_1.csv", i, line) for i, line in enumerate([",".join(CRM_SALES_DETAILS.fieldNames()), "SO1,P,1,,,,1,1,1"], 1)]
    lines = spark.createDataFrame([*whole, ("crm/sales_details_2.csv", 2, "SO2,P,1,,,,1,1,1")], "file_name string, line_no long, line string")
    for load in (delivery_report, rejected_delivery_lines, parse_delivery):
        with pytest.raises(HeaderMismatch, match="sales_details_2"):
            load(lines)
    assert delivery_report(lines.where("file_name LIKE '%_1.csv'")).first().rows_loaded == 1


def test_report_counts_lines_per_file(spark):
    lines = _lines(spark, {
        "erp/loc_a101_0001.csv": ["cid,cntry", "CU-1,DE", "CU-2,US,extra", "CU-1,DE"],
        "erp/px_cat_g1v2_0001.csv": ["id,cat,subcat,maintenance"],
    })
    report = {r.file_name: (r.target_table, r.lines_read, r.rows_loaded, r.rows_rejected)
              for r in delivery_report(lines).collect()}
    assert report == {"erp/loc_a101_0001.csv": ("erp_loc_a101", 3, 2, 1),
                      "erp/px_cat_g1v2_0001.csv": ("erp_px_cat_g1v2", 0, 0, 0)}


def test_one_pass_load_equals_per_table_parse(spark, data_dir, scratch):
    from strata.plans.loads import load_delivery
    from strata.sources.tables import read_source_lines
    from strata.sources.warehouse import Warehouse

    lines = read_source_lines(spark, f"{data_dir}/odd")
    wh = Warehouse(spark, scratch)
    report = {r.file_name: r.rows_loaded for r in load_delivery(wh, lines, "r1").collect()}
    per_table = parse_delivery(lines)
    for table, parsed in per_table.items():
        stored = wh.read("bronze", table)
        assert stored.exceptAll(parsed.rows()).count() == 0 and parsed.rows().exceptAll(stored).count() == 0
    assert sum(report.values()) == sum(p.rows().count() for p in per_table.values())
    quarantine = wh.read("bronze", "rejected_lines")
    assert quarantine.exceptAll(rejected_delivery_lines(lines)).count() == 0


def test_bad_header_fails_the_load_before_anything_is_published(spark, scratch):
    from strata.plans.loads import load_delivery
    from strata.sources.warehouse import Warehouse

    lines = _lines(spark, {"erp/loc_a101_0001.csv": ["cid,cntry", "CU-1,DE"],
                           "erp/cust_az12_0001.csv": ["cid,birthdate,gen", "CU-1,1980-01-01,F"]})
    wh = Warehouse(spark, scratch)
    with pytest.raises(HeaderMismatch):
        load_delivery(wh, lines, "r1")
    assert wh.committed() == {}


def test_reloading_a_delivery_with_the_same_run_gives_the_same_tables(spark, data_dir, scratch):
    from strata.plans.loads import load_delivery
    from strata.sources.tables import read_source_lines
    from strata.sources.warehouse import Warehouse

    lines = read_source_lines(spark, f"{data_dir}/sf0.001")
    first = Warehouse(spark, f"{scratch}/a")
    report_a = sorted(tuple(r) for r in load_delivery(first, lines, "r1").collect())
    again = Warehouse(spark, f"{scratch}/a")
    report_b = sorted(tuple(r) for r in load_delivery(again, lines, "r1").collect())
    assert report_a == report_b
    assert again.read("bronze", "crm_sales_details").count() == first.read("bronze", "crm_sales_details").count()


def test_seconds_and_line_ends_are_strict(spark):
    values = ["2025-01-01 00:00:59", "2025-01-01 00:00:60", "2025-01-01 00:00:00\r"]
    rows = spark.createDataFrame([(v,) for v in values], "t string")
    assert [r[0] for r in rows.select(typed_value(F.col("t"), TimestampNTZType())[1]).collect()] == [True, False, False]
    rows = spark.createDataFrame([("-12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(typed_value(F.col("t"), IntegerType())[1]).collect()] == [True, False, False]
