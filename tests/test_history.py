"""Row versions and incremental backups against a one-by-one apply of the change log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators import history
from tablecourier.plans import backup
from tablecourier.shelf import SHELF_COLUMNS

from .brute import apply_log
from .helpers import naive_utc, rows
from .test_change_log import _change

INSTANT = dt.datetime(2026, 2, 1)


def whole_rows(table):
    return {k: (k, *(naive_utc(r[c]) for c in SHELF_COLUMNS[1:])) for k, r in table.items()}


def table_at(base, log, instant):
    """The table after all transactions committed by ``instant``, as a dict of rows by key."""
    table = apply_log(base, [c for c in log if instant is None or naive_utc(c["commit_ts"]) <= instant])[0]
    return whole_rows(table)


def versions(base, log):
    """Versions found by comparing the writes of every commit time with the state after it."""
    open_, out = {k: (None, r) for k, r in table_at(base, [], None).items()}, []
    for at in sorted({naive_utc(c["commit_ts"]) for c in log}):
        written = apply_log(base, [c for c in log if naive_utc(c["commit_ts"]) <= at])
        table = whole_rows(written[0])
        for key in {c["ail_loc_cd"] for c in log if naive_utc(c["commit_ts"]) == at}:
            now = table.get(key)
            if key in open_ and (now is None or now[-1] == at):
                start, row = open_.pop(key)
                out.append((key, start, at, *row[1:]))
            if now is not None and now[-1] == at:
                open_[key] = at, now
    return out + [(k, start, None, *row[1:]) for k, (start, row) in open_.items()]


@pytest.fixture(scope="module")
def tables(sf0001):
    return rows(sf0001, "shelf_slots"), rows(sf0001, "slot_changes")


def test_history_has_every_version(spark, sf0001, tables):
    got = [tuple(naive_utc(v) for v in r) for r in backup.slot_history_job(spark, sf0001).collect()]
    assert sorted(got, key=repr) == sorted(versions(*tables), key=repr)


@pytest.mark.parametrize("folder", ["odd"])
def test_history_gives_the_table_at_any_instant(spark, request, folder):
    folder = request.getfixturevalue(folder)
    base, log = rows(folder, "shelf_slots"), rows(folder, "slot_changes")
    versions_ = backup.slot_history_job(spark, folder)
    times = sorted({naive_utc(c["commit_ts"]) for c in log})
    for instant in (times[0], times[len(times) // 3], INSTANT, times[-1]):
        got = history.valid_at(versions_, F.lit(instant.isoformat() + "Z").cast("timestamp")).select(*SHELF_COLUMNS).collect()
        assert {r[0]: tuple(naive_utc(v) for v in r) for r in got} == table_at(base, log, instant)


def test_equal_times_are_one_step_and_deleted_keys_have_no_version(spark, sf0001):
    base = spark.read.parquet(f"{sf0001}/shelf_slots.parquet").limit(0)
    log = spark.createDataFrame([
        _change(1, 1, 1, "insert", "k", ["shf_no"], shf_no=1), _change(2, 1, 2, "update", "k", ["shf_no"], shf_no=2),
        _change(3, 2, 3, "delete", "k"), _change(4, 300, 4, "insert", "k", ["ail_no"], ail_no=5),
        _change(5, 300, 5, "delete", "k"), _change(6, 400, 6, "insert", None, ["shf_no"], shf_no=None),
        _change(7, 900, 7, "update", None, ["ail_no"], ail_no=7),
    ], spark.read.parquet(f"{sf0001}/slot_changes.parquet").schema)
    got = history.row_history(base, log).select("ail_loc_cd", "valid_from", "valid_to", "shf_no", "ail_no").collect()
    at = {r.change_id: r.commit_ts for r in log.collect()}
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("k", at[2], at[3], 2, None), (None, at[6], at[7], None, None), (None, at[7], None, None, 7)], key=repr)


@pytest.mark.parametrize("folder", ["odd"])
def test_increment_holds_what_differs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    base, log = rows(folder, "shelf_slots"), rows(folder, "slot_changes")
    was, now = table_at(base, log, INSTANT), table_at(base, log, None)
    want = {k: ("removed" if k not in now else "changed" if k in was else "added", *now.get(k, [None] * 12)[1:])
            for k in was.keys() | now.keys() if was.get(k) != now.get(k)}
    got = backup.incremental_backup_job(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(naive_utc(v) for v in r[1:]) for r in got} == want


def test_backup_restores_both_states(spark, sf0001, tables):
    out = session.scratch_path(spark, "test-backup")
    base, log = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("shelf_slots", "slot_changes"))
    later = dt.datetime(2026, 2, 5)
    backup.back_up(spark, base, log, out, "2026-02-01T00:00:00Z", "2026-02-05T00:00:00Z")
    for instant, whole in ((INSTANT, False), (later, True)):
        got = backup.restore(spark, out, with_increment=whole).select(*SHELF_COLUMNS).collect()
        assert {r[0]: tuple(naive_utc(v) for v in r) for r in got} == table_at(*tables, instant)
    for bad in (("2026-02-01", None), ("2026-02-05T00:00:00Z", "2026-02-01T00:00:00Z"), ("2030-01-01T00:00:00Z", None)):
        with pytest.raises(ValueError):
            backup.back_up(spark, base, log, out + "-bad", *bad)
    with pytest.raises(RuntimeError):
        backup.restore(spark, out + "-bad")
