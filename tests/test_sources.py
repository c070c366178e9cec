"""Text scans (byte-order marks, line order, first lines), key-set and index reads, and
the change-log runner's fail-fast and report modes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.plans.change_log import run_change_log
from tablecourier.sources.tables import index_scan, keyed_table_scan, multi_table_scan
from tablecourier.sources.text import skip_first_line, text_scan


def _write(root, name, data: bytes):
    path = os.path.join(root[5:] if root.startswith("file:") else root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_bom_and_line_order(spark):
    root = session.scratch_path(spark, "t-text")
    # Made-up files: a BOM at file start and on line 2, U+FEFE, CRLF and CR endings.
    _write(root, "a.txt", "﻿one\r\n﻿two\rthree\n﻿four\n".encode("utf-8"))
    _write(root, "b.txt", b"first\nsecond\n")
    _write(root, "c.txt", "\ufefeX\n".encode("utf-8"))
    lines = text_scan(spark, root + "/*.txt")
    got = [r.line for r in lines.orderBy("file_path", "_block", "_row").collect()]
    assert got == ["one", "﻿two", "three", "﻿four", "first", "second", "\ufefeX"]
    rest = [r.line for r in skip_first_line(lines).orderBy("file_path", "_block", "_row").collect()]
    assert rest == ["﻿two", "three", "﻿four", "second"]


def test_key_sets_and_index(spark):
    df = spark.createDataFrame([("0000100-A", 1, 10), ("0000199", 2, None), ("0000200", 3, 10), (None, 4, 20),
                                ("0000007-A12-004", 5, 30)], "k string, v int, u int")
    got = {r.k for r in keyed_table_scan(df, "k", ["k", "v"], [("0000100", "0000200")], ["0000007-A12-004"]).collect()}
    assert got == {"0000100-A", "0000199", "0000007-A12-004"}
    keys = spark.createDataFrame([(None,), ("0000200",)], "k string")
    assert {r.v for r in keyed_table_scan(df, "k", ["v"], key_frame=keys).collect()} == {3}
    idx = spark.createDataFrame([(10,), (None,)], "u int")
    assert sorted(r.v for r in index_scan(df, ["u"], idx, ["v"]).collect()) == [1, 3]
    both = multi_table_scan({"a": df.select("k", "v"), "b": df.select("v", "u")})
    assert both.count() == 10 and set(both.columns) == {"table_name", "k", "v", "u"}


def test_change_log_runner_modes(spark, sf0001):
    base = spark.read.parquet(f"{sf0001}/shelf_slots.parquet")
    log = spark.read.parquet(f"{sf0001}/slot_changes.parquet")
    out = session.scratch_path(spark, "t-runner")
    info = run_change_log(spark, base, log, out, fail_fast=False)
    assert info["rounds"] >= 1
    assert spark.read.parquet(f"{out}/table").count() > 0
    m = spark.read.json(f"{out}/metrics").first()
    assert m.transactions_failed == spark.read.parquet(f"{out}/rejected").count()
    if m.transactions_failed:
        with pytest.raises(RuntimeError, match="failed at change"):
            run_change_log(spark, base, log, session.scratch_path(spark, "t-runner"))


def test_line_order_across_file_splits(spark):
    root = session.scratch_path(spark, "t-splits")
    lines = [f"line-{i:05d}," + "x" * (i % 37) for i in range(3000)]
    _write(root, "big.txt", ("\n".join(lines) + "\n").encode("utf-8"))
    _write(root, "small.txt", b"head\nbody\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = text_scan(spark, root + "/*.txt")
        big = [r.line for r in scanned.where(F.col("file_path").endswith("big.txt"))
               .orderBy("_block", "_row").collect()]
        assert big == lines
        assert scanned.select("_block").distinct().count() > 10
        rest = skip_first_line(scanned)
        assert rest.count() == len(lines) - 1 + 1
        assert rest.where(F.col("line").isin("line-00000,", "head")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_one_shot_load_fails_fast_or_reports(spark):
    import datetime as dt

    from tablecourier.plans.feed_jobs import load_files_to_table
    from tablecourier.shelf import SHELF_SCHEMA

    root = session.scratch_path(spark, "t-load")
    # Made-up feed files: line 1 is always skipped; a short line and a repeated key fail.
    _write(root, "a.csv", b"HEADER\n1,2,3,4,d,5,6,7,L,8,K1\n1,2,3\n1,2,3,4,e,5,6,7,L,8,K1\n")
    shelf = spark.createDataFrame([], SHELF_SCHEMA)
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    with pytest.raises(RuntimeError, match="too_few_fields"):
        load_files_to_table(spark, root + "/*.csv", shelf, when)
    inserted, failed = load_files_to_table(spark, root + "/*.csv", shelf, when, fail_fast=False)
    assert [(r.ail_loc_cd, r.cas_dsc_tx) for r in inserted.collect()] == [("K1", "d")]
    assert sorted(r.reason for r in failed.collect()) == ["key_inserted_earlier", "too_few_fields"]
