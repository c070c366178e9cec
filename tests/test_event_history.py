"""Typed event rows, events checked against the shelf table of their moment, and store activity kept by a stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.history import rows_as_of
from tablecourier.plans import backup, event_jobs
from tablecourier.streaming import store_activity

from .brute import timed_events
from .helpers import naive_utc, rows
from .test_history import versions

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd"])


@FOLDERS
def test_typed_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = Counter(map(tuple, event_jobs.json_messages_to_rows_job(spark, folder).collect()))
    assert got == Counter(tuple(row.values()) for _, row, _ in timed_events(rows(folder, "json_messages")))


@FOLDERS
def test_events_meet_the_row_of_their_moment(spark, request, folder):
    folder = request.getfixturevalue(folder)
    held = defaultdict(list)
    for key, start, end, *row in versions(rows(folder, "shelf_slots"), rows(folder, "slot_changes")):
        held[key].append((start, end, row[2]))
    want = {}
    for m, row, at in timed_events(rows(folder, "json_messages")):
        place, upc = row["ail_loc_cd"], row["upc"]
        found = [u for start, end, u in held[place] if (start is None or start <= at) and (end is None or at < end)] if place is not None else []
        status = "no_slot" if not found else "match" if upc is not None and upc == found[0] else "other_item"
        want[m["message_id"]] = (at, place, upc, found[0] if found else None, status)
    got = backup.check_event_places_job(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(naive_utc(v) for v in r[1:]) for r in got} == want


def test_rows_as_of_at_the_edges_of_versions(spark):
    day = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    at = [None, *(day + dt.timedelta(seconds=s) for s in (0, 1, 5000, 5001, 9000))]
    history = spark.createDataFrame([("a", None, at[2], 1), ("a", at[2], at[3], 2), ("a", at[5], None, None), (None, None, None, 9)],
                                    "k string, valid_from timestamp, valid_to timestamp, v int")
    events = spark.createDataFrame([(k, t, i) for k in ("a", "b", None) for i, t in enumerate(at)] + [("a", at[1], 1)], "k string, at timestamp, i int")
    got = rows_as_of(events, history, "k", "at", ["v"]).collect()
    assert Counter((r.k, r.i, r.row and tuple(r.row)) for r in got) == Counter(
        [("a", 0, None), ("a", 1, (1,)), ("a", 1, (1,)), ("a", 2, (2,)), ("a", 3, None), ("a", 4, None), ("a", 5, (None,))]
        + [(k, i, None) for k in ("b", None) for i in range(6)])


def activity(messages):
    found = defaultdict(lambda: [0, set(), 0])
    for m, row, at in timed_events(messages):
        one = found[row["store_no"], at.date()]
        one[0] += 1
        one[1] |= {row["ail_loc_cd"]} - {None}
        one[2] += m["publish_time"].date() > at.date()
    return {k: (n, len(places), late) for k, (n, places, late) in found.items()}


def read_activity(spark, table):
    got = store_activity.read_store_activity(spark, table).collect()
    assert len({r[:2] for r in got}) == len(got)
    return {r[:2]: r[2:] for r in got}


@FOLDERS
def test_store_activity(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = store_activity.daily_store_activity_job(spark, folder).collect()
    assert len(got) == len({r[:2] for r in got}) and {r[:2]: r[2:] for r in got} == activity(rows(folder, "json_messages"))


def test_store_activity_in_any_order_and_after_restarts(spark, sf0001):
    root = session.scratch_path(spark, "activity-test")
    messages = spark.read.parquet(f"{sf0001}/json_messages.parquet")
    parts = messages.withColumn("part", F.pmod(F.xxhash64("payload", "publish_time"), F.lit(3)))
    for part in (2, 0, 1):  # the last delivery repeats all messages
        (parts.where(F.col("part") == part) if part != 1 else parts).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/in")
        store_activity.stream_store_activity(spark, f"{root}/in", f"{root}/table", f"{root}/state", available_now=True).awaitTermination()
    want = activity(rows(sf0001, "json_messages"))
    assert read_activity(spark, f"{root}/table") == want
    # without its checkpoint the stream sends known batches again
    store_activity.stream_store_activity(spark, f"{root}/in", f"{root}/table", f"{root}/other", available_now=True).awaitTermination()
    assert read_activity(spark, f"{root}/table") == want
