"""Files of other producers: CSV with escapes and line breaks in cells, Avro with fields of other types."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tablecourier import session
from tablecourier.functions.csv_dialect import quote_csv, split_csv, unquote
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.imports import AVRO, import_avro, import_csv
from tablecourier.sources.text import quoted_records
from tablecourier.spec import ColumnSpec, TableSpec
from pyspark.sql import functions as F

ITEMS = TableSpec("items", (ColumnSpec("id", "INT64"), ColumnSpec("name", "STRING(MAX)"), ColumnSpec("at", "TIMESTAMP"),
                            ColumnSpec("seen", "INT64"), ColumnSpec("twice", "INT64", generated="seen * 2")), (("id", False),))
# made up to hold every character that the dialect treats in a special way
TEXTS = ["a|b", 'say "hi"', "back\\slash", "\\", "\\\\n", "end\\", '"', "", " blank ", "two\nlines", "cr\r\nlf", "\\N?", '|"\\\n"|', "\\n", "é|\\|"]


def test_texts_survive_quoting(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    line = F.concat_ws("|", F.lit(""), quote_csv(F.col("text"), escape="\\"), F.lit("plain\\|x"), F.lit("\\N"))
    cells, fine = split_csv(line, "|", trailing_delimiter=False, escape="\\")
    got = rows.select("i", line.alias("line"), fine.alias("fine"), F.transform(cells, lambda c: unquote(c, escape="\\", delimiter="|")).alias("cells"))
    for r in got.collect():
        assert r.fine and "\n" not in r.line and r.cells == ["", TEXTS[r.i], "plain|x", "\\N"], r


def database(spark, name, spec, rows):
    target = FolderDatabase(spark, session.scratch_path(spark, name))
    target.create(spec)
    target.write(spec.name, spark.createDataFrame(rows, spec.schema()))
    return target


def load(spark, target, text, columns=("name", "id", "at"), **dialect):
    root = session.scratch_path(spark, "partner")
    session.write_text(spark, f"{root}/in/a.csv", text)
    session.write_text(spark, f"{root}/m.json", json.dumps({"tables": [
        {"tableName": "ITEMS", "filePatterns": [f"{root}/in/*.csv"], "columns": [{"columnName": c, "typeName": "X"} for c in columns]}]}))
    import_csv(spark, f"{root}/m.json", target, **{"delimiter": "|", "escape": "\\", "null_string": "\\N", "trailing_delimiter": False} | dialect)
    return {r.id: tuple(r)[1:] for r in target.read("items").collect()}


def test_listed_columns_are_updated_and_others_kept(spark):
    target = database(spark, "partial", ITEMS, [(1, "old", None, 5, 10), (2, "kept", None, 6, 12), (None, "none", None, 7, 14)])
    at = dt.datetime(2026, 2, 1, 10, 0, 0, 250000)
    got = load(spark, target, '\\N|1|01.02.2026 12:00:00.250000+02\n"new\\nrow"|3|\\N\n""||\n', timestamp_pattern="dd.MM.yyyy HH:mm:ss.SSSSSSX")
    assert got == {1: (None, at, 5, 10), 2: ("kept", None, 6, 12), 3: ("new\nrow", None, None, None), None: ("", None, 7, 14)}


def test_quoted_cells_may_hold_line_breaks(spark):
    target = database(spark, "multiline", ITEMS, [])
    got = load(spark, target, '"two\nlines ""x"" \\"\n\nend"|1|\\N\r\n"b\r\n"|2|\\N\r\nc|3|\\N\n', multiline=True)
    assert {k: v[0] for k, v in got.items()} == {1: 'two\nlines "x" "\n\nend', 2: "b\r\n", 3: "c"}


def test_records_across_splits_of_a_file(spark):
    root = session.scratch_path(spark, "splits")
    records = [f'"{"x" * (i % 50)}\n{i}"|{i}' if i % 3 else f"{i}|{i}" for i in range(400)]
    session.write_text(spark, f"{root}/a.csv", "\n".join(records) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = [r.value for r in quoted_records(spark, root, escape="\\").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(records)


@pytest.mark.parametrize("text,columns", [("a|x|\\N\n", ("name", "id", "at")), ("a|1|\\N|4\n", ("name", "id", "at")),
                                          ("a|1\n", ("name", "colour")), ("a\n", ("name",)), ('"a|1|\\N\n', ("name", "id", "at"))])
def test_bad_files_fail_the_load(spark, text, columns):
    target = database(spark, "bad", ITEMS, [(1, "old", None, 5, 10)])
    with pytest.raises(Exception):
        load(spark, target, text, columns)
    assert target.read("items").count() == 1


LISTS = TableSpec("lists", (ColumnSpec("id", "INT64"), ColumnSpec("nums", "ARRAY<INT64>"), ColumnSpec("words", "ARRAY<STRING(MAX)>"),
                            ColumnSpec("times", "ARRAY<TIMESTAMP>"), ColumnSpec("note", "STRING(MAX)")), (("id", False),))


def test_avro_arrays_keep_order_repeats_and_nulls(spark):
    root = session.scratch_path(spark, "lists")
    spark.createDataFrame([("1", ["3", "3", None, "-1"], [7, None], ["2026-01-02T03:04:05Z"]), ("2", [], None, [None])],
                          "ID string, Nums array<string>, WORDS array<long>, times array<string>").write.format(AVRO).save(f"{root}/good")
    target = database(spark, "avro", LISTS, [(1, None, None, None, "stays"), (9, None, None, None, "alone")])
    import_avro(spark, f"{root}/good", target, "lists")
    assert {r.id: tuple(r)[1:] for r in target.read("lists").collect()} == {
        1: ([3, 3, None, -1], ["7", None], [dt.datetime(2026, 1, 2, 3, 4, 5)], "stays"), 2: ([], None, [None], None),
        9: (None, None, None, "alone")}
    assert target.spec("lists") == LISTS
    for name, schema, row in [("item", "id long, nums array<string>", (1, ["1", "x"])), ("scalar", "id long, nums long", (1, 1)),
                              ("unknown", "id long, colour string", (1, "red")), ("keyless", "note string", ("n",)),
                              ("date", "id long, times array<string>", (1, ["2026-02-30T00:00:00Z"]))]:
        spark.createDataFrame([row], schema).write.format(AVRO).save(f"{root}/{name}")
        with pytest.raises(Exception):
            import_avro(spark, f"{root}/{name}", target, "lists")
