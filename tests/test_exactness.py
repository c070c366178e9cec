"""Cases that lose or change data if handled carelessly; all rows are made up for the tests."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip

from pyspark.sql import functions as F

import pytest

from tablecourier import session
from tablecourier.functions.csv_dialect import split_csv, unquote
from tablecourier.functions.timestamps import utc_text
from tablecourier.operators.changes import snapshot
from tablecourier.operators.entities import entities_to_rows, rows_to_entities
from tablecourier.operators.examples import read_examples, write_examples
from tablecourier.operators.files import bulk_decompress
from tablecourier.operators.udf import failsafe_udf, script_flat_map, text_udf
from tablecourier.operators.watermark import bounded_delay_trace
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.export import export_database, export_table_csv
from tablecourier.plans.imports import import_database, upsert_rows
from tablecourier.shelf import SHELF_SLOTS
from tablecourier.sinks.keyed_append import ParquetTable
from tablecourier.sinks.windowed import read_windowed, stream_windowed, write_windowed
from tablecourier.spec import ColumnSpec, TableSpec
from tablecourier.streaming.log_collector import stream_messages_to_log_collector
from tablecourier.streaming.message_inserts import PERSON_SCHEMA, stream_text_to_table


def test_late_message_is_delivered_once(spark):
    root = session.scratch_path(spark, "late")
    schema = "message_id string, publish_time timestamp, payload string, attributes map<string,string>"
    at = lambda hour: dt.datetime(2026, 2, 1, hour)

    def deliver(*messages):
        spark.createDataFrame([(i, at(h), '{"event_id": 1}', {}) for i, h in messages], schema).write.mode(
            "append").parquet(f"{root}/in")
        stream_messages_to_log_collector(spark, f"{root}/in", f"{root}/out", f"{root}/dead", f"{root}/state",
                                         available_now=True).awaitTermination()
        return sorted(r.message_id for r in spark.read.parquet(f"{root}/out").select("message_id").collect())

    assert deliver(("1", 9), ("2", 12)) == ["1", "2"]
    assert deliver(("3", 12)) == ["1", "2", "3"]
    assert deliver(("4", 7), ("1", 9)) == ["1", "2", "3", "4"]


def test_all_members_are_decompressed_and_clashes_refused(spark, tmp_path):
    (tmp_path / "two.gz").write_bytes(gzip.compress(b"one,") + gzip.compress(b"two"))
    (tmp_path / "bz.bz2").write_bytes(bz2.compress(b"one,") + bz2.compress(b"two"))
    (tmp_path / "same.gz").write_bytes(gzip.compress(b"x"))
    (tmp_path / "same.bz2").write_bytes(bz2.compress(b"y"))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(b"one") + gzip.compress(b"two" * 99)[:-9])
    for chunk in (3, 1 << 20):
        out = tmp_path / f"out{chunk}"
        done = {r.input_file.rsplit("/", 1)[-1]: r.ok for r in
                bulk_decompress(spark, f"{tmp_path}/*.*z*", str(out), chunk).collect()}
        assert done == {"two.gz": True, "bz.bz2": True, "same.gz": False, "same.bz2": False, "cut.gz": False}
        assert (out / "two").read_bytes() == (out / "bz").read_bytes() == b"one,two"


def test_quoted_cells_keep_every_character(spark):
    cells = ["a\rb", "c\u0085d", "e f", 'say ""hi""']
    line = spark.createDataFrame([(",".join(f'"{c}"' for c in cells),)], "line string")
    got = line.select(F.transform(split_csv(F.col("line"), trailing_delimiter=False)[0], lambda c: unquote(c))).first()[0]
    assert got == [c.replace('""', '"') for c in cells]


def test_utc_text_ignores_clock_changes(spark):
    rows = spark.createDataFrame([(1772937000000000,), (-1,)], "us long").select(F.timestamp_micros("us").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in rows.select(utc_text(F.col("t"))).collect()] == [
            "2026-03-08T02:30:00.000000", "1969-12-31T23:59:59.999999"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_snapshot_needs_a_whole_instant(spark):
    for instant in ("2026", "2026-02-01", "2026-02-01T00:00:00"):
        with pytest.raises(ValueError, match="malformed"):
            snapshot(None, None, instant)


def test_message_without_a_time_moves_no_watermark(spark):
    messages = spark.createDataFrame(
        [("1", dt.datetime(2026, 2, 1, 12), '{"timestamp": "2026-02-01T09:00:00Z"}'), ("2", dt.datetime(2026, 2, 1, 13), "{}")],
        "message_id string, publish_time timestamp, payload string")
    assert {r.watermark for r in bounded_delay_trace(messages).collect()} == {dt.datetime(2026, 2, 1, 8, 59)}


def test_upsert_keeps_one_row_per_key_in_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "k long, v string")
    assert sorted(tuple(r) for r in upsert_rows(rows.limit(0), rows, ["k"]).collect()) == [(1, "b"), (2, None)]


def test_later_batches_add_to_a_window(spark):
    root = session.scratch_path(spark, "batches")
    sink = dict(time_col="at", duration="5m", base_dir=f"{root}/out", prefix="m", suffix=".txt")
    for text in ("one", "two"):
        spark.createDataFrame([(dt.datetime(2026, 2, 1, 9, 1), text)], "at timestamp, value string").write.mode(
            "append").parquet(f"{root}/in")
        stream = spark.readStream.schema("at timestamp, value string").parquet(f"{root}/in")
        stream_windowed(stream, f"{root}/state", available_now=True, **sink).awaitTermination()
    assert [r.value for r in spark.read.text(f"{root}/out/2026/02/01/09-05").orderBy("value").collect()] == ["one", "two"]

    rows = spark.createDataFrame([(dt.datetime(2026, 2, 1, 9, 1), "\ufeffthree")], "at timestamp, value string")
    written = write_windowed(rows, batch=7, **sink)
    assert write_windowed(rows, batch=7, **sink).collect() == written.collect()
    assert written.collect() == [("2026/02/01/09-05", "m-7-00000-of-00001.txt")]
    assert sorted(r.value for r in read_windowed(spark, f"{root}/out", "text").collect()) == ["one", "two", "\ufeffthree"]


def test_null_text_is_an_empty_line_and_a_missing_time_an_error(spark):
    root = session.scratch_path(spark, "null-lines")
    rows = spark.createDataFrame([(dt.datetime(2026, 2, 1, 23, 59), None), (None, "lost")], "at timestamp, value string")
    write_windowed(rows.where("at is not null"), "at", "5m", f"{root}/out")
    assert read_windowed(spark, f"{root}/out", "text").collect() == [("2026/02/02/00-00", "output-00000-of-00001", "")]
    with pytest.raises(Exception, match="no at"):
        write_windowed(rows, "at", "5m", f"{root}/out")


def test_feature_records_keep_large_integers_beside_nulls(spark):
    out = session.scratch_path(spark, "records")
    rows = spark.createDataFrame([(9007199254740993, True), (None, None)], "n long, ok boolean").coalesce(1)
    got = read_examples(spark, out, write_examples(rows, out)).where("feature = 'n'").collect()
    assert [r.int_value for r in got] == [9007199254740993]


def test_half_a_character_pair_ends_no_job(spark, tmp_path):
    script = tmp_path / "half_pair.py"
    script.write_text("import json\ndef same(x):\n    return json.dumps(json.loads(x), ensure_ascii=False)\n")
    rows = spark.createDataFrame([(r'{"a": "\ud83d"}',), ("no JSON",)], "payload string")
    done = failsafe_udf(rows, "payload", str(script), "same").collect()
    assert [(r.outcome, r.result) for r in done] == [("ok", r'{"a": "\ud83d"}'), ("failed", None)]
    assert text_udf(rows.where("payload <> 'no JSON'"), "payload", str(script), "same").first().payload == r'{"a": "\ud83d"}'


def test_unsupported_values_fail_their_row_only(spark):
    rows = spark.createDataFrame([("a", dt.date(2026, 2, 1), [1]), ("b", None, None)], "k string, day date, l array<int>")
    made = {r.key: r for r in rows_to_entities(rows, "K", "k").collect()}
    assert made["a"].entity is None and "unsupported type" in made["a"].cause
    assert made["b"].cause is None and '"l":{"nullValue":null}' in made["b"].entity
    days = rows.select("k", "day")
    assert entities_to_rows(rows_to_entities(days, "K", "k"), days.schema, "k").collect() == days.collect()


def test_csv_export_as_of_an_instant(spark, sf0001):
    base, log = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("shelf_slots", "slot_changes"))
    at = "2026-02-01T00:00:00Z"
    lines = export_table_csv(spark, base, SHELF_SLOTS, session.scratch_path(spark, "then") + "/t-", at, log)
    assert lines.count() == snapshot(base, log, at).count()
    with pytest.raises(ValueError, match="change log"):
        export_table_csv(spark, base, SHELF_SLOTS, session.scratch_path(spark, "x"), at)


def test_files_clash_only_with_files_that_decode(spark, tmp_path):
    for name, data in {"a.gz": gzip.compress(b"a"), "a": b"plain", "b.gz": gzip.compress(b"b"), "b.bz2": b"broken"}.items():
        (tmp_path / name).write_bytes(data)
    done = {r.input_file.rsplit("/", 1)[-1]: r.ok for r in bulk_decompress(spark, f"{tmp_path}/*", str(tmp_path / "out")).collect()}
    assert done == {"a.gz": True, "a": False, "b.gz": True, "b.bz2": False}
    assert sorted(f.name for f in (tmp_path / "out").iterdir() if not f.name.startswith(".")) == ["a", "b"]


def test_functions_run_once_per_row(spark, tmp_path):
    (tmp_path / "count_calls.py").write_text(
        f"def g(x):\n    with open({str(tmp_path / 'calls')!r}, 'a') as f:\n        f.write('x')\n    return x\n")
    rows = spark.createDataFrame([(str(i),) for i in range(10)], "v string")
    script = str(tmp_path / "count_calls.py")
    assert failsafe_udf(rows, "v", script, "g").where("outcome = 'ok' and result <> '3'").count() == 9
    assert text_udf(rows, "v", script, "g").where("v > '4'").count() == 5
    assert (tmp_path / "calls").read_text() == "x" * 20


def test_printed_line_separators_stay_in_their_line(spark, tmp_path):
    (tmp_path / "echo.py").write_text(
        "import json, sys\nsys.stdout.reconfigure(encoding='utf-8')\nfor line in sys.stdin:\n    r = json.loads(line)\n"
        "    print(json.dumps({'id': r['id'], 'out': r['line']}, ensure_ascii=False))\n")
    rows = spark.createDataFrame([("1", "a\u2028b\u0085c")], "id string, v string")
    assert [r.line for r in script_flat_map(rows, "v", str(tmp_path / "echo.py"), "id").collect()] == ["a\u2028b\u0085c"]


def test_instants_in_a_repeated_hour_survive_export_and_import(spark):
    root = session.scratch_path(spark, "autumn")
    spec = TableSpec("t", (ColumnSpec("k", "INT64"), ColumnSpec("at", "TIMESTAMP")), (("k", False),))
    rows = spark.range(4).selectExpr("id AS k", "timestamp_seconds(1762057800 + id * 1800) AS at")  # clocks go back at 06:00 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for mode in ("string", "micros"):
            export_database(spark, {"t": rows}, {"t": spec}, f"{root}/{mode}", timestamp_mode=mode)
            target = FolderDatabase(spark, f"{root}/db-{mode}")
            import_database(spark, f"{root}/{mode}", target)
            got = {r.k: r.s for r in target.read("t").selectExpr("k", "unix_seconds(at) AS s").collect()}
            assert got == {i: 1762057800 + i * 1800 for i in range(4)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_replayed_inserts_are_not_rejected(spark):
    root = session.scratch_path(spark, "replay")
    target = ParquetTable(spark, f"{root}/t", PERSON_SCHEMA)
    at = dt.datetime(2026, 2, 1)
    spark.createDataFrame([("1", at, "7,Ann"), ("2", at, "7,Bob"), ("3", at, "x")], "message_id string, publish_time timestamp, payload string"
                          ).write.parquet(f"{root}/in")
    for state in ("first", "replay"):  # a new checkpoint delivers the same batch again
        stream_text_to_table(spark, f"{root}/in", target, f"{root}/dead", f"{root}/{state}", available_now=True).awaitTermination()
        assert [tuple(r) for r in target.read().collect()] == [(7, "Ann")]
        assert sorted((r.message_id, r.error) for r in spark.read.parquet(f"{root}/dead").collect()) == [
            ("2", "id already inserted"), ("3", "fewer than two fields")]
