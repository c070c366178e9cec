"""Row versions of a keyed table, and the difference between two of its states.

A history table has one row per key and version with the time it was valid. It comes from
the accepted changes of a log. The values after a change are found with one ordered scan
per key and time bucket, plus what earlier buckets carry in, so a key with very many
changes spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.changes import (
    SHELF_CHANGES, ChangeLogOutcome, ChangeLogSpec, changes_until, column_candidates, decide, fold_accepted, split_by_touched,
)

ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def row_history(base: DataFrame, changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES,
                outcome: ChangeLogOutcome | None = None) -> DataFrame:
    """One row per key and version: the key, ``valid_from``, ``valid_to`` and the row as it then was.

    A version is valid from ``valid_from`` until just before ``valid_to``; null means since
    before the log, or still. Every accepted write starts a version. Transactions with
    equal commit times are one step, of which only the last state counts. A deleted key has
    no version until it is inserted again. A null key is a key.
    """
    accepted = (outcome or decide(base, changes, spec)).accepted_changes()
    touched, untouched = split_by_touched(base, accepted, spec.key)
    columns = [*spec.data_columns, spec.time_column]
    first = touched.select(
        spec.key, F.lit(None).cast("bigint").alias("_bucket"), F.lit(None).cast(accepted.schema["_seq"].dataType).alias("_seq"),
        F.lit(None).cast("timestamp").alias("_at"), F.lit(True).alias("_post"), *[F.struct(F.col(c).alias("v")).alias(c) for c in columns])
    writes = accepted.select(
        spec.key, "_bucket", "_seq", F.col(spec.commit_ts).alias("_at"), "_post", *column_candidates(spec),
        F.struct(F.col(spec.commit_ts).alias("v")).alias(spec.time_column))
    steps = session.materialize(first.unionByName(writes), "row-writes")

    in_order = Window.partitionBy(spec.key, "_bucket").orderBy("_seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select(spec.key, "_bucket", "_at", "_post", F.lead("_at").over(in_order).alias("_next"),
                          *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns])
    states = states.where(F.col("_next").isNull() | (F.col("_next") != F.col("_at")))

    buckets = steps.groupBy(spec.key, "_bucket").agg(
        F.min("_at").alias("_first"), *[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("_seq"))).alias(c) for c in columns])
    by_bucket = Window.partitionBy(spec.key).orderBy(F.col("_bucket").asc_nulls_first())
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(F.col(spec.key).alias("_key"), F.col("_bucket").alias("_in"), F.lead("_first").over(by_bucket).alias("_later"),
                             *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in columns])
    same = F.col(spec.key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_in"))
    versions = states.join(carried, same).where("_post").select(
        spec.key, F.col("_at").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"),
        *[F.coalesce(c, f"_{c}")["v"].alias(c) for c in columns])
    never = F.lit(None).cast("timestamp")
    return versions.union(untouched.select(spec.key, never, never, *columns))


def valid_at(history: DataFrame, instant: Column) -> DataFrame:
    """The table at ``instant``: the versions valid then, without their times."""
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= instant)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > instant))
    return history.where(valid).drop("valid_from", "valid_to")


def rows_as_of(events: DataFrame, history: DataFrame, key: str, at: str, columns: list[str], bucket_seconds: int = 600) -> DataFrame:
    """``events`` with ``row``, the named ``columns`` of the row that ``key`` had at the event's time ``at``.

    ``row`` is null where the key had no row then, and where the key or the time is null.
    Events and versions are never paired by key: one ordered scan per key and time bucket
    finds the latest version before each event, and a version per bucket is carried on. So a
    key with very many events and versions costs no more than others.
    """
    keyed = F.col(key).isNotNull() & F.col(at).isNotNull()
    version = F.struct("valid_to", F.struct(*columns).alias("row"))
    versions = history.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col("valid_from").alias("_at"), F.lit(None).alias("_event"), version.alias("_version"))
    asked = events.where(keyed).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"), F.lit(None).alias("_version"))
    steps = session.materialize(versions.unionByName(asked).withColumn(
        "_bucket", F.floor(F.unix_seconds("_at") / bucket_seconds)), "versions-and-events")

    in_order = Window.partitionBy("_key", "_bucket").orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull())
    found = steps.select("_key", "_bucket", "_at", "_event", F.last("_version", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_version")).where("_event is not null")
    latest = steps.groupBy("_key", "_bucket").agg(
        F.max_by("_version", F.when(F.col("_version").isNotNull(), F.struct("_at"))).alias("_version"))
    carried = latest.select("_key", "_bucket", F.last("_version", ignorenulls=True).over(
        Window.partitionBy("_key").orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    found = found.join(carried.where("_carried is not null"), ["_key", "_bucket"], "left").select(
        "_event.*", "_at", F.coalesce("_version", "_carried").alias("_found"))
    row = F.when(F.col("_found.valid_to").isNull() | (F.col("_found.valid_to") > F.col("_at")), F.col("_found.row"))
    found = found.select(*events.columns, row.alias("row"))
    return found.union(events.where(~keyed).withColumn("row", F.lit(None).cast(found.schema["row"].dataType)))


def two_states(base: DataFrame, changes: DataFrame, earlier: str, later: str | None, spec: ChangeLogSpec = SHELF_CHANGES
               ) -> tuple[DataFrame, DataFrame]:
    """The table as of ``earlier``, and its difference to the state as of ``later`` (no instant: the latest).

    Transactions are decided once, as later ones have no say in earlier ones. Only keys
    written between the two instants are compared.
    """
    until, before = changes_until(changes, later, spec), changes_until(changes, earlier, spec)
    if later and before.join(until, spec.change_id, "left_anti").limit(1).count():
        raise ValueError(f"the later instant {later!r} is before the earlier one {earlier!r}")
    accepted = session.materialize(decide(base, until, spec).accepted_changes(), "accepted-changes")
    old = changes_until(accepted, earlier, spec, checked=True)
    new = accepted.join(old.select(spec.change_id), spec.change_id, "left_anti")
    keys = new.select(spec.key)
    was = fold_accepted(split_by_touched(base, keys, spec.key)[0], split_by_touched(old, keys, spec.key)[0], spec)
    now = fold_accepted(was, new, spec)
    return fold_accepted(base, old, spec), differences(was, now, spec.key)


def differences(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """One row per key whose row differs: the key, ``change`` and the later row (null if removed).

    Both states hold one row per key. Nulls equal nulls, and a null key is a key.
    """
    others = [c for c in earlier.columns if c != key]
    row = F.struct(*others)
    both = earlier.select(key, row.alias("was"), F.lit(None).cast(earlier.select(row.alias("r")).schema["r"].dataType).alias("now")).union(
        later.select(key, F.lit(None).cast(earlier.select(row.alias("r")).schema["r"].dataType), row))
    met = both.groupBy(key).agg(F.max("was").alias("was"), F.max("now").alias("now")).where(~F.col("was").eqNullSafe(F.col("now")))
    change = F.when(F.col("was").isNull(), ADDED).when(F.col("now").isNull(), REMOVED).otherwise(CHANGED)
    return met.select(key, change.alias("change"), *[F.col("now")[c].alias(c) for c in others])


def apply_differences(earlier: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The later state: ``earlier`` with the rows of ``changed`` in place of its own."""
    kept = split_by_touched(earlier, changed, key)[1]
    return kept.unionByName(changed.where(F.col("change") != REMOVED).drop("change"))
