"""Database export and import: round trips, definitions, checksums, CSV, generated columns."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.validate import count_mismatches
from tablecourier.plans import database_jobs as DJ
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.export import export_database, export_table_csv
from tablecourier.plans.imports import embedded_schema, import_csv, import_database, spec_from_avro, verify_checksums
from tablecourier.shelf import SHELF_DATABASE, load_database
from tablecourier.spec import related_closure

from .helpers import rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_copy_round_trip_is_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.table_name: r.mismatches for r in DJ.copy_database_round_trip_job(spark, path).collect()}
    assert got == {n: 0 for n in SHELF_DATABASE}


def test_export_manifests_and_embedded_definitions(spark, sf0001):
    out = session.scratch_path(spark, "t-export")
    res = export_database(spark, load_database(spark, sf0001), SHELF_DATABASE, out)
    counts = {r.table_name: r.row_count for r in res.collect()}
    assert counts == {n: len(rows(sf0001, n)) for n in SHELF_DATABASE}
    top = session.read_json(spark, f"{out}/export.json")
    assert {t["name"] for t in top["tables"]} == set(SHELF_DATABASE)
    for name, spec in SHELF_DATABASE.items():
        files = session.read_json(spark, f"{out}/{name}-manifest.json")["files"]
        assert files and all(f["md5"] for f in files)
        assert spec_from_avro(embedded_schema(spark, f"{out}/{files[0]['name']}")) == spec
    assert {r.status for r in verify_checksums(spark, out).collect()} == {"ok"}


def test_related_closure_and_subset_errors(spark, sf0001):
    assert related_closure(SHELF_DATABASE, ["aisles"]) == ["aisles", "stores"]
    assert related_closure(SHELF_DATABASE, ["shelf_slots"]) == sorted(SHELF_DATABASE)
    got = {r.table_name: r.mode for r in DJ.export_table_subset_job(spark, sf0001).collect()}
    assert got == {"aisles": "data", "stores": "data", "products": "schema_only", "shelf_slots": "schema_only"}
    db = load_database(spark, sf0001)
    with pytest.raises(KeyError):
        export_database(spark, db, SHELF_DATABASE, session.scratch_path(spark, "x"), table_names=["nope"])
    with pytest.raises(ValueError):
        export_database(spark, db, SHELF_DATABASE, session.scratch_path(spark, "x"), export_related=True)


def test_not_null_violation_fails_export(spark, sf0001):
    db = load_database(spark, sf0001)
    db["stores"] = db["stores"].withColumn("store_name", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="NOT NULL"):
        export_database(spark, db, SHELF_DATABASE, session.scratch_path(spark, "nn"))


def test_damaged_export_is_refused(spark, sf0001):
    out = session.scratch_path(spark, "t-damage")
    export_database(spark, load_database(spark, sf0001), SHELF_DATABASE, out)
    slot = session.read_json(spark, f"{out}/shelf_slots-manifest.json")["files"][0]["name"]
    data = bytearray(session.read_head(spark, f"{out}/{slot}", 1 << 30))
    data[len(data) // 2] ^= 0xFF
    session.write_bytes(spark, f"{out}/{slot}", bytes(data))
    status = {r.table_name: r.status for r in verify_checksums(spark, out).collect()}
    assert status["shelf_slots"] == "mismatch" and status["stores"] == "ok"
    with pytest.raises(RuntimeError, match="mismatch"):
        import_database(spark, out, FolderDatabase(spark, session.scratch_path(spark, "t-target")))


def test_import_reports_constraint_violations(spark, sf001):
    out = session.scratch_path(spark, "t-export")
    export_database(spark, load_database(spark, sf001), SHELF_DATABASE, out)
    report = import_database(spark, out, FolderDatabase(spark, session.scratch_path(spark, "t-target")))
    assert {r.table_name: r.row_count for r in report.counts.collect()} == \
        {n: len(rows(sf001, n)) for n in SHELF_DATABASE}
    rules = {r.rule for r in report.references.collect()}
    assert rules <= {"parent_store", "fk_slot_aisle", "fk_slot_product"} and rules


def test_csv_round_trip(spark, sf0001):
    root = session.scratch_path(spark, "t-csv")
    db = load_database(spark, sf0001, ["stores", "aisles", "shelf_slots"])
    entries = []
    for n in db:
        export_table_csv(spark, db[n], SHELF_DATABASE[n], f"{root}/{n}-")
        entries.append({"table_name": n, "file_patterns": [f"{root}/{n}-csv/part-*"]})
        schema = json.loads(session.read_text(spark, f"{root}/{n}-schema"))
        assert list(schema) == SHELF_DATABASE[n].column_names
    session.write_text(spark, f"{root}/m.json", "﻿" + json.dumps({"tables": entries}))
    target = FolderDatabase(spark, f"{root}/target")
    for n in db:
        target.create(SHELF_DATABASE[n])
    counts = {r.table_name: r.row_count for r in import_csv(spark, f"{root}/m.json", target).collect()}
    assert counts == {n: len(rows(sf0001, n)) for n in db}
    for n, spec in ((n, SHELF_DATABASE[n]) for n in db):
        texts = [c.name for c in spec.columns if c.base_type == "STRING"]
        src = db[n].select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c)
                             for c in spec.column_names])
        assert count_mismatches(src, target.read(n), spec.key_columns, n).first().mismatches == 0


def test_csv_rendering_rules(spark):
    from tablecourier.plans.export import render_csv
    from tablecourier.spec import ColumnSpec, TableSpec

    spec = TableSpec("t", (ColumnSpec("b", "BOOL"), ColumnSpec("i", "INT64"), ColumnSpec("s", "STRING(MAX)"),
                           ColumnSpec("y", "BYTES(MAX)"), ColumnSpec("d", "DATE"), ColumnSpec("ts", "TIMESTAMP"),
                           ColumnSpec("a", "ARRAY<STRING(MAX)>")), (("i", False),))
    df = spark.sql("""SELECT true AS b, 1L AS i, '" ,;' AS s, cast('test' AS binary) AS y, DATE'2018-03-26' AS d,
                      TIMESTAMP'1970-01-01 00:00:00' AS ts, array('test', NULL, '') AS a
                      UNION ALL SELECT NULL, 2L, NULL, NULL, NULL, TIMESTAMP'2026-01-14 01:29:37.652104', NULL""")
    got = sorted(r.line for r in render_csv(spark, df, spec).collect())
    assert got == ['"true","1",""" ,;","dGVzdA==","2018-03-26","1970-01-01T00:00:00Z","[""test"",null,""""]"',
                   ',"2",,,,"2026-01-14T01:29:37.652104Z",']


def test_generated_columns_recomputed(spark, sf0001):
    got = {r.ail_loc_cd: r.aisle_ref for r in DJ.generated_columns_job(spark, sf0001).collect()}
    for r in rows(sf0001, "shelf_slots"):
        want = None if r["store_no"] is None or r["ail_no"] is None else r["store_no"] * 100 + r["ail_no"]
        assert got[r["ail_loc_cd"]] == want
    spec = replace(DJ.SHELF_WITH_AISLE_REF, foreign_keys=())
    root = session.scratch_path(spark, "t-gen")
    target = FolderDatabase(spark, root)
    target.create(spec)
    session.write_text(spark, f"{root}/m.json", json.dumps({"tables": [{
        "table_name": "shelf_slots", "file_patterns": [f"{root}/none*"],
        "columns": [{"column_name": "aisle_ref", "type_name": "INT64"}]}]}))
    with pytest.raises(ValueError, match="generated"):
        import_csv(spark, f"{root}/m.json", target)


def test_bad_cell_fails_csv_import(spark):
    from tablecourier.spec import ColumnSpec, TableSpec

    root = session.scratch_path(spark, "t-badcsv")
    spec = TableSpec("t", (ColumnSpec("id", "INT64", True), ColumnSpec("name", "STRING(MAX)")), (("id", False),))
    target = FolderDatabase(spark, f"{root}/db")
    target.create(spec)
    # Made-up CSV lines: the second has a non-numeric id.
    session.write_text(spark, f"{root}/in/a.csv", '"1","a"\n"x","b"\n')
    session.write_text(spark, f"{root}/m.json", json.dumps({"tables": [
        {"table_name": "t", "file_patterns": [f"{root}/in/*.csv"]}]}))
    with pytest.raises(Exception, match="cannot import a line"):
        import_csv(spark, f"{root}/m.json", target)
    # With the trailing delimiter on, '"3",' holds one field, so name is absent (null);
    # '"4",,' holds an empty second field, which is empty text.
    session.write_text(spark, f"{root}/in/a.csv", '"1","a"\n"2",""\n"3",\n"4",,\n')
    import_csv(spark, f"{root}/m.json", target)
    assert sorted((r.id, r.name) for r in target.read("t").collect()) == [
        (1, "a"), (2, ""), (3, None), (4, "")]


def test_empty_table_round_trip(spark, sf0001):
    db = load_database(spark, sf0001)
    db["products"] = db["products"].limit(0)
    out = session.scratch_path(spark, "t-empty")
    export_database(spark, db, SHELF_DATABASE, out)
    files = session.read_json(spark, f"{out}/products-manifest.json")["files"]
    assert len(files) >= 1
    assert spec_from_avro(embedded_schema(spark, f"{out}/{files[0]['name']}")) == SHELF_DATABASE["products"]
    report = import_database(spark, out, FolderDatabase(spark, session.scratch_path(spark, "t-empty-db")))
    counts = {r.table_name: r.row_count for r in report.counts.collect()}
    assert counts["products"] == 0 and counts["stores"] == len(rows(sf0001, "stores"))
