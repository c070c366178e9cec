"""Cells, feature records, entities, write batches and bulk compression."""

from __future__ import annotations

import gzip
import struct

import pytest
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.functions.records import example, frame, parse_example, unframe
from tablecourier.operators.batching import BatchCaps, batched_write, change_costs
from tablecourier.operators.files import bulk_compress, bulk_decompress
from tablecourier.plans import record_jobs as RJ

from .helpers import rows


def test_cell_values(spark, sf0001):
    got = {(r.row_key, r.qualifier): (r.chunk, bytes(r.value)) for r in RJ.rows_to_cells_job(spark, sf0001).collect()}
    order = ["ail_orn_cd", "category", "length_m", "has_cooler"]
    for r in rows(sf0001, "aisles"):
        key = f"{r['store_no']}#{r['ail_no']}"
        for pos, q in enumerate(order):
            v = r[q]
            want = b"" if v is None else v.encode() if isinstance(v, str) else \
                (b"\xff" if v else b"\x00") if isinstance(v, bool) else struct.pack(">d", v)
            assert got[(key, q)] == (pos // 2, want)


def test_nest_and_unnest(spark, sf0001):
    nested = RJ.nest_cells_job(spark, sf0001).collect()
    assert len(nested) == len({(r["store_no"], r["ail_no"]) for r in rows(sf0001, "aisles")})
    for r in nested:
        quals = [bytes(c.qualifier) for c in r.cells]
        assert quals == sorted(quals)
    chunks = RJ.unnest_cells_job(spark, sf0001).collect()
    assert all(1 <= len(c.cells) <= 2 for c in chunks)
    assert sum(len(c.cells) for c in chunks) == sum(len(r.cells) for r in nested)


def test_example_encoding_round_trip():
    rec = example([("a", "int64_list", -5), ("b", "float_list", 1.5), ("c", "bytes_list", b"x")])
    assert parse_example(rec) == [("a", "int64_list", [-5]), ("b", "float_list", [1.5]), ("c", "bytes_list", [b"x"])]
    assert unframe(frame(rec) + frame(b"")) == [rec, b""]


def test_training_examples_leave_out_nulls(spark, sf0001):
    got = RJ.export_training_examples_job(spark, sf0001).collect()
    want = 0
    for r in rows(sf0001, "aisles"):
        want += sum(v is not None for v in r.values())
    assert len(got) == want
    for r in got:
        if r.kind == "float_list":
            assert r.float_value is not None and r.int_value is None


def test_entities_round_trip(spark, sf0001):
    back = {r.ail_loc_cd: r for r in RJ.entities_round_trip(spark, sf0001).collect()}
    src = [r for r in rows(sf0001, "shelf_slots") if r["ail_loc_cd"]]
    assert len(back) == len(src)
    for r in src:
        for c in ("store_no", "cas_dsc_tx", "shf_alc_qy", "ail_no"):
            assert back[r["ail_loc_cd"]][c] == r[c]
    causes = [r.cause for r in RJ.rows_to_entities_job(spark, sf0001).collect() if r.cause]
    assert len(causes) == sum(1 for r in rows(sf0001, "shelf_slots") if not r["ail_loc_cd"])


@pytest.mark.parametrize("caps", [BatchCaps(), BatchCaps(2000, 40, 10), BatchCaps(1, 1, 1)])
def test_batches_respect_caps_and_hold_every_change(spark, sf001, caps):
    changes = spark.read.parquet(f"{sf001}/slot_changes.parquet")
    written = []

    def writer(batch):
        written.append(len(batch))

    res = batched_write(changes, writer, caps).collect()
    assert sum(r.rows for r in res) == changes.count()
    per_txn = {r.txn_id: (r.n, r.c, r.b) for r in change_costs(changes).groupBy("txn_id").agg(
        F.count("*").alias("n"), F.sum("_cells").alias("c"), F.sum("_bytes").alias("b")).collect()}
    assert sum(r.transactions for r in res) == len(per_txn)
    for r in res:
        if caps.batching_off:
            assert r.transactions == 1
        elif r.transactions > 1:
            assert r.rows <= caps.rows and r.cells <= caps.cells and r.bytes <= caps.bytes


def test_bulk_compress_and_decompress(spark):
    root = session.scratch_path(spark, "t-bulk")
    # Made-up input files; one damaged gzip-named file and one without an extension.
    files = {"a.txt": b"one\ntwo\n", "b.csv": "é,ü\n".encode() * 1000}
    for n, data in files.items():
        session.write_bytes(spark, f"{root}/in/{n}", data)
    res = {r.output_file: r.original_bytes for r in bulk_compress(spark, f"{root}/in/*", f"{root}/gz").collect()}
    assert res == {"a.txt.gz": len(files["a.txt"]), "b.csv.gz": len(files["b.csv"])}
    session.write_bytes(spark, f"{root}/gz/c.bz2", gzip.compress(b"x"))
    session.write_bytes(spark, f"{root}/gz/d", b"plain")
    out = {r.input_file.rsplit("/", 1)[1]: (r.ok, r.output_file) for r in
           bulk_decompress(spark, f"{root}/gz/*", f"{root}/plain").collect()}
    assert out == {"a.txt.gz": (True, "a.txt"), "b.csv.gz": (True, "b.csv"), "c.bz2": (False, None),
                   "d": (False, None)}
    for n, data in files.items():
        assert session.read_head(spark, f"{root}/plain/{n}", 1 << 20) == data
