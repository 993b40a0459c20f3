"""Delivered files read as numbered lines, also when a file is split over many scan tasks."""

from __future__ import annotations

import os

from strata.sources.delimited import parse_delivery
from strata.sources.delivery_files import read_delivery_files


def _write(root, name, lines, newline="\n"):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(newline.join(lines) + newline)


def test_lines_are_numbered_per_file_across_splits(spark, scratch):
    # Customer rows are made up for the test.
    cust = ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"] + [
        f"{11000 + i},CU{11000 + i:010d},Name{i},Family{i},S,F,2025-01-{1 + i % 28:02d}" for i in range(300)
    ]
    loc = ["cid,cntry", "CU-1,DE", "", "CU-2,USA,extra"]
    _write(scratch, "crm/cust_info_0001.csv", cust)
    _write(scratch, "erp/loc_a101_0001.csv", loc, newline="\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = read_delivery_files(spark, scratch)
        assert lines.rdd.getNumPartitions() > 4
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = sorted([("crm/cust_info_0001.csv", i + 1, t) for i, t in enumerate(cust)]
                      + [("erp/loc_a101_0001.csv", i + 1, t) for i, t in enumerate(loc)])
    assert got == expected
    parsed = parse_delivery(read_delivery_files(spark, scratch))
    assert parsed["crm_cust_info"].rows().count() == 300
    assert sorted(r.reason for r in parsed["erp_loc_a101"].rejected.collect()) == ["field_count", "field_count"]
