"""Constraint checks and cascade deletes on small made-up tables with null edge cases."""

from __future__ import annotations

from tablecourier.operators.delete import delete_with_cascade
from tablecourier.operators.validate import RowRule, check_references, check_rows, check_unique, diff_details
from tablecourier.spec import CheckSpec, ColumnSpec, ForeignKeySpec, IndexSpec, TableSpec

PARENT = TableSpec("parents", (ColumnSpec("p", "INT64"),), (("p", False),))
CHILD = TableSpec("kids", (ColumnSpec("p", "INT64"), ColumnSpec("k", "INT64"), ColumnSpec("ref", "INT64"),
                           ColumnSpec("u", "INT64"), ColumnSpec("n", "INT64")),
                  (("p", False), ("k", False)), parent="parents", on_delete_cascade=True,
                  indexes=(IndexSpec("uniq_u", ("u",), unique=True, null_filtered=True),),
                  foreign_keys=(ForeignKeySpec("fk_ref", ("ref",), "others", ("o",)),),
                  checks=(CheckSpec("chk_n", "n > 0"),))
OTHER = TableSpec("others", (ColumnSpec("o", "INT64"), ColumnSpec("kp", "INT64"), ColumnSpec("kk", "INT64")),
                  (("o", False),), foreign_keys=(ForeignKeySpec("fk_kid", ("kp", "kk"), "kids", ("p", "k")),))
SPECS = {"parents": PARENT, "kids": CHILD, "others": OTHER}


def _db(spark):
    return {
        "parents": spark.createDataFrame([(1,), (None,)], "p bigint"),
        # Made-up rows: a null parent key (matches the null parent), a missing parent,
        # a null foreign key (exempt), repeated and null unique values, a null CHECK input.
        "kids": spark.createDataFrame([(1, 1, 10, 5, 1), (None, 2, None, 5, None), (3, 3, 99, None, -1),
                                       (1, 4, 10, None, 2)], "p bigint, k bigint, ref bigint, u bigint, n bigint"),
        "others": spark.createDataFrame([(10, 1, 4), (11, None, 1)], "o bigint, kp bigint, kk bigint"),
    }


def test_references_unique_and_rows(spark):
    db = _db(spark)
    refs = {(r.table_name, r.rule, r.row_key) for r in check_references(db, SPECS).collect()}
    assert refs == {("kids", "parent_parent", "3,3"), ("kids", "fk_ref", "3,3")}
    uniq = {(r.table_name, r.index_name, r.key_text, r.copies) for r in check_unique(db, SPECS).collect()}
    assert uniq == {("kids", "uniq_u", "5", 2)}
    rules = [RowRule("chk_n", "kids", "n > 0")]
    bad = {(r.row_key, tuple(r.broken)) for r in check_rows(db, {"kids": CHILD}, rules).collect()}
    assert bad == {("3,3", ("chk_n",))}


def test_cascade_is_blocked_by_a_reference(spark):
    db = _db(spark)
    keys = spark.createDataFrame([(1,)], "p bigint")
    new_db, blocked = delete_with_cascade(db, SPECS, "parents", keys)
    assert [r.p for r in blocked.collect()] == [1]
    assert new_db["kids"].count() == 4
    db["others"] = db["others"].where("o = 11")
    new_db, blocked = delete_with_cascade(db, SPECS, "parents", keys)
    assert blocked.count() == 0
    assert sorted((r.p, r.k) for r in new_db["kids"].collect() if r.p is not None) == [(3, 3)]
    assert [r.p for r in new_db["parents"].collect()] == [None]


def test_diff_details_kinds(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3), ("z", 3), (None, 4)], "k string, v bigint")
    b = spark.createDataFrame([("x", 1), ("y", 5), ("w", 6), ("z", 3), (None, 4)], "k string, v bigint")
    got = {(r.k, r.kind, tuple(r.columns)) for r in diff_details(a, b, ["k"]).collect()}
    assert got == {("y", "differs", ("v",)), ("w", "missing_in_one", ()), ("z", "repeated", ())}
