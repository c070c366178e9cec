"""Transactional change-log apply, upsert and insert against a one-by-one Python apply."""

from __future__ import annotations

import datetime as dt
from unittest.mock import MagicMock

import pytest

from tablecourier.operators import changes as C
from tablecourier.plans import change_log as CL
from tablecourier.shelf import SHELF_COLUMNS

from .brute import DATA, apply_log
from .helpers import naive_utc, rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_apply_matches_sequential_apply(spark, request, folder):
    path = request.getfixturevalue(folder)
    base = spark.read.parquet(f"{path}/shelf_slots.parquet")
    log = spark.read.parquet(f"{path}/slot_changes.parquet")
    out = C.decide(base, log)
    table, decided, reasons = apply_log(rows(path, "shelf_slots"), rows(path, "slot_changes"))
    got_dec = {r.txn_id: r.accepted for r in C.transaction_decisions(out).collect()}
    assert got_dec == decided
    got_rej = {r.txn_id: (r.change_id, r.reason) for r in C.rejected_transactions(out).collect()}
    assert got_rej == reasons
    got = {r.ail_loc_cd: r for r in C.apply_change_log(base, log, outcome=out).collect()}
    assert set(got) == set(table)
    for k, v in table.items():
        for c in DATA + ["t"]:
            assert naive_utc(got[k][c]) == naive_utc(v[c]), (k, c)
    m = C.write_metrics(out).first()
    assert m.transactions_received == len(decided)
    assert m.transactions_written == sum(decided.values())
    assert m.changes_received == len(rows(path, "slot_changes"))


T0 = dt.datetime(2026, 1, 1)

CHANGE_SCHEMA = ("change_id bigint, commit_ts timestamp, txn_id bigint, op string, ail_loc_cd string, "
                 "set_cols array<string>, store_no bigint, com_cd_y bigint, con_upc_no_y bigint, "
                 "cas_upc_no bigint, cas_dsc_tx string, shf_alc_qy string, shf_no bigint, shf_min_qy bigint, "
                 "ail_orn_cd string, ail_no bigint")
SHELF = ("ail_loc_cd string, store_no bigint, com_cd_y bigint, con_upc_no_y bigint, cas_upc_no bigint, "
         "cas_dsc_tx string, shf_alc_qy string, shf_no bigint, shf_min_qy bigint, ail_orn_cd string, "
         "ail_no bigint, t timestamp")


def _change(cid, minute, txn, op, key, sets=None, **vals):
    row = [cid, T0 + dt.timedelta(minutes=minute), txn, op, key, sets]
    for c in DATA:
        row.append(vals.get(c))
    return tuple(row)


def test_rejection_cascades_and_null_key(spark):
    base = spark.createDataFrame([("a", 1, None, None, None, "x", "1", 1, 1, "L", 1, T0),
                                  (None, 2, None, None, None, "n", "1", 1, 1, "L", 1, T0)], SHELF)
    log = spark.createDataFrame([
        # txn 1 fails (insert of an existing key), so its insert of b never happens ...
        _change(1, 1, 1, "insert", "a", ["store_no"], store_no=9),
        _change(2, 1, 1, "insert", "b", ["store_no"], store_no=5),
        # ... and txn 2's update of b then fails too.
        _change(3, 2, 2, "update", "b", ["shf_no"], shf_no=3),
        # txn 3 updates the null key, setting an explicit null.
        _change(4, 3, 3, "update", None, ["cas_dsc_tx"]),
        # txn 4 names an unknown column.
        _change(5, 4, 4, "insert_or_update", "c", ["shf_color"]),
        # txn 5 deletes a and re-inserts it within one transaction.
        _change(6, 5, 5, "delete", "a"),
        _change(7, 5, 5, "insert", "a", ["shf_no"], shf_no=7),
    ], CHANGE_SCHEMA)
    out = C.decide(base, log)
    dec = {r.txn_id: r.accepted for r in C.transaction_decisions(out).collect()}
    assert dec == {1: False, 2: False, 3: True, 4: False, 5: True}
    rej = {r.txn_id: (r.change_id, r.reason) for r in C.rejected_transactions(out).collect()}
    assert rej == {1: (1, "key_exists"), 2: (3, "key_missing"), 4: (5, "unknown_column")}
    table = {r.ail_loc_cd: r for r in C.apply_change_log(base, log, outcome=out).collect()}
    assert set(table) == {"a", None}
    assert table[None].cas_dsc_tx is None and table[None].store_no == 2
    assert table["a"].shf_no == 7 and table["a"].store_no is None
    assert table["a"].t == T0 + dt.timedelta(minutes=5)


def test_long_chains_of_flipped_decisions_settle(spark, monkeypatch):
    frame = MagicMock()  # stands for every table, so that many rounds take no time
    for name in ("select", "distinct", "limit", "join", "unionByName"):
        getattr(frame, name).return_value = frame
    frame.isEmpty.side_effect = [False] * 600 + [True]
    monkeypatch.setattr(C, "prepare_changes", lambda *_: frame)
    monkeypatch.setattr(C, "_failures", lambda *_: frame)
    monkeypatch.setattr(C.session, "materialize", lambda *_: frame)
    assert C.decide(frame, frame).rounds == 601


def test_upsert_keeps_unset_and_writes_explicit_nulls(spark):
    base = spark.createDataFrame([("a", 1, 2, None, None, "x", "1", 1, 1, "L", 1, T0)], SHELF)
    log = spark.createDataFrame([
        _change(1, 1, 1, "update", "a", ["com_cd_y"]),
        _change(2, 2, 2, "insert", "b", ["shf_no"], shf_no=4),
        _change(3, 3, 3, "delete", "a"),
        _change(4, 4, 4, "replace", "b", ["shf_no", "shf_color"], shf_no=6),
    ], CHANGE_SCHEMA)
    got = {r.ail_loc_cd: r for r in C.upsert(base, log).collect()}
    assert got["a"].com_cd_y is None and got["a"].store_no == 1
    assert got["a"].t == T0 + dt.timedelta(minutes=1)
    assert got["b"].shf_no == 6 and got["b"].store_no is None


def test_insert_first_wins_and_failures_are_reported(spark):
    base = spark.createDataFrame([("a", 1, None, None, None, "x", "1", 1, 1, "L", 1, T0)], SHELF)
    log = spark.createDataFrame([
        _change(1, 1, 1, "insert", "a", ["shf_no"], shf_no=1),
        _change(2, 2, 2, "insert", None, ["shf_no"], shf_no=2),
        _change(3, 3, 3, "insert", None, ["shf_no"], shf_no=3),
        _change(4, 4, 4, "insert", "c", ["shf_color"]),
    ], CHANGE_SCHEMA)
    inserted, failed = C.insert(base, log)
    assert [(r.ail_loc_cd, r.shf_no) for r in inserted.collect()] == [(None, 2)]
    assert {r.change_id: r.reason for r in failed.collect()} == {
        1: "key_exists", 3: "duplicate_key", 4: "unknown_column"}


def test_snapshot_rejects_bad_instants(spark, sf0001):
    with pytest.raises(ValueError):
        CL.snapshot_scan_job(spark, sf0001, "not a time")
    with pytest.raises(ValueError):
        CL.snapshot_scan_job(spark, sf0001, "2099-01-01T00:00:00Z")
    assert CL.snapshot_scan_job(spark, sf0001).columns == SHELF_COLUMNS
