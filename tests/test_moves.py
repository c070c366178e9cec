"""Deletes by key range, views that move with their database, and lists and maps as cells."""

from __future__ import annotations

import random

import pytest

from tablecourier import session
from tablecourier.operators.cells import rows_to_cells
from tablecourier.operators.delete import delete_key_ranges
from tablecourier.plans import database_jobs as DJ
from tablecourier.plans import record_jobs as RJ
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.export import export_database
from tablecourier.plans.imports import import_database
from tablecourier.spec import ColumnSpec, TableSpec

from .compare import assert_same
from .helpers import rows

FOLDERS = pytest.mark.parametrize("folder", ["odd"])


@FOLDERS
def test_remove_aisles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result = DJ.remove_aisles_job(spark, folder)
    assert_same(result, folder, DJ.REMOVE_AISLES_SQL)


def test_key_ranges(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choice("ab-é\U0001F600") for _ in range(rng.randrange(5))) for _ in range(300)]
    ends = {tuple("".join(rng.choice("ab-é") for _ in range(rng.randrange(4))) for _ in "se") for _ in range(40)} | {("", "b"), ("a", "a")}
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys)] + [(None, -1)], "k string, i int")
    left, counted = delete_key_ranges(table, spark.createDataFrame([*ends, (None, "b"), ("a", None)], "start string, end string"), "k")
    held = {e: [k for k in keys if e[0].encode() <= k.encode() < e[1].encode()] for e in ends}
    assert {(r.start, r.end): r.deleted for r in counted.collect()} == {e: len(h) for e, h in held.items()} | {(None, "b"): 0, ("a", None): 0}
    gone = set().union(*held.values())
    assert sorted(r.i for r in left.collect()) == [-1] + [i for i, k in enumerate(keys) if k not in gone]
    assert "NestedLoop" not in left._jdf.queryExecution().toString() and "Cartesian" not in left._jdf.queryExecution().toString()


@FOLDERS
def test_migrate_views(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(DJ.migrate_views_job(spark, folder), folder, DJ.MIGRATE_VIEWS_SQL)


def test_views_load_in_any_order_and_keep_their_text(spark):
    root = session.scratch_path(spark, "view-test")
    spec = TableSpec("nums", (ColumnSpec("n", "INT64"),), (("n", False),))
    views = {"c": "SELECT  n + 1 AS n\nFROM b -- 'last'", "b": "SELECT n * 10 AS n FROM a", "a": "SELECT n FROM NUMS WHERE n > 1"}
    export_database(spark, {"nums": spark.createDataFrame([(1,), (2,)], "n long")}, {"nums": spec}, f"{root}/out", views=views)
    manifest = session.read_json(spark, f"{root}/out/export.json")
    assert [v["name"] for v in manifest["views"]] == list(views) and [t["name"] for t in manifest["tables"]] == ["nums"]
    target = FolderDatabase(spark, f"{root}/db")
    target.create(spec)
    target.create_views({"B": "SELECT n * 100 AS n FROM nums"})
    import_database(spark, f"{root}/out", target)
    assert target.views() == {"B": "SELECT n * 100 AS n FROM nums", "a": views["a"], "c": views["c"]}
    assert sorted(r.n for r in target.query("SELECT * FROM c").collect()) == [101, 201]
    assert not spark.catalog.tableExists("nums")
    for bad in ({"x": "SELECT * FROM y", "y": "SELECT * FROM x"}, {"x": "SELECT * FROM nowhere"}, {"nums": "SELECT 1"}):
        with pytest.raises(ValueError):
            target.create_views(bad)


@FOLDERS
def test_catalogue_to_wide_rows(spark, request, folder):
    folder, want = request.getfixturevalue(folder), {}
    slots = {}
    for r in rows(folder, "shelf_slots"):
        if r["ail_loc_cd"] is not None:
            slots.setdefault(r["con_upc_no_y"], {})[r["ail_loc_cd"]] = r["shf_alc_qy"]
    for p in rows(folder, "products"):
        cells = [("cas_dsc_tx", p["cas_dsc_tx"])]
        cells += [("tags", None)] if p["tags"] is None else [(f"tags[{i}]", t) for i, t in enumerate(p["tags"])]
        for i, (k, v) in enumerate(sorted(slots.get(p["upc"], {}).items())):
            cells += [(f"slots[{i}].key", k), (f"slots[{i}].value", v)]
        want |= {(str(p["upc"]), q): (i // 4, "default", (v or "").encode()) for i, (q, v) in enumerate(cells)}
    got = RJ.catalogue_to_wide_rows_job(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.row_key, r.qualifier): (r.chunk, r.family, bytes(r.value)) for r in got} == want


def test_null_and_empty_collections_as_cells(spark):
    table = spark.createDataFrame([(1, None, None), (2, [], {}), (3, [7, None], {"b": True, "a": None})], "id int, l array<long>, m map<string,boolean>")
    got = {(r.row_key, r.qualifier): bytes(r.value) for r in rows_to_cells(table, ["id"]).collect()}
    assert got == {("1", "l"): b"", ("1", "m"): b"", ("3", "l[0]"): bytes(7) + b"\x07", ("3", "l[1]"): b"", ("3", "m[0].key"): b"a",
                   ("3", "m[0].value"): b"", ("3", "m[1].key"): b"b", ("3", "m[1].value"): b"\xff"}
