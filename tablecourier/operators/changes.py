"""Keyed writes from a change log: upsert, insert, and transactional apply.

A change row names a target key, an operation (insert, update, insert_or_update,
replace, delete), the columns it sets (``set_cols``) and their new values. Changes
are ordered by (commit_ts, txn_id, change_id); a transaction is all changes sharing a
txn_id.

Transactional apply must give exactly the result of applying transactions one by one,
where a transaction with any failing change has no effect. A transaction's outcome
depends only on the outcomes of earlier transactions touching the same keys, so the
decisions are computed by iterating until no decision changes: each round re-derives
change outcomes from the previous round's decisions with one per-key ordered scan,
and only for the keys of transactions whose decision just flipped. Any fixed point is
the sequential answer, and a round can only change a decision whose predecessors
changed in the round before, so the loop stops after as many rounds as the longest
chain of flipped decisions.

The per-key scan is split into time buckets so one very hot key does not land in a
single task: a scan inside each (key, bucket) plus a carry-in from earlier buckets.

Final rows are folded with one aggregation per touched key: every accepted change
offers, per column, a candidate (order, value); a change that sets the column offers
its value, an insert, replace or delete offers null, and the base row offers its value
at the lowest order. The latest candidate wins, so no join back is needed. Base rows
of untouched keys pass through an anti-join and are never aggregated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.shelf import SHELF_DATA_COLUMNS, SHELF_KEY

OPS = ("insert", "update", "insert_or_update", "replace", "delete")


@dataclass(frozen=True)
class ChangeLogSpec:
    """Column names of a change log and its target table."""

    key: str = SHELF_KEY
    data_columns: tuple[str, ...] = tuple(SHELF_DATA_COLUMNS)
    time_column: str = "t"
    txn: str = "txn_id"
    change_id: str = "change_id"
    commit_ts: str = "commit_ts"
    op: str = "op"
    set_cols: str = "set_cols"
    bucket_seconds: int = 3600


SHELF_CHANGES = ChangeLogSpec()


def _sets(spec: ChangeLogSpec, col: str) -> Column:
    return F.coalesce(F.array_contains(F.col(spec.set_cols), F.lit(col)), F.lit(False))


def _unknown(spec: ChangeLogSpec) -> Column:
    known = F.array(*[F.lit(c) for c in spec.data_columns])
    return F.coalesce(
        F.exists(F.col(spec.set_cols), lambda x: ~F.array_contains(known, x)), F.lit(False)
    )


def _seq(spec: ChangeLogSpec) -> Column:
    return F.struct(
        F.col(spec.commit_ts).alias("ts"), F.col(spec.txn).alias("txn"),
        F.col(spec.change_id).alias("cid"))


# ---------------------------------------------------------------------------------
# upsert and insert (no transactions)
# ---------------------------------------------------------------------------------

def upsert(base: DataFrame, changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES) -> DataFrame:
    """Insert-or-update every non-delete change; unset columns keep their old value.

    Per key and column the latest change (commit_ts, change_id) listing the column
    wins, explicit nulls included; ``t`` is the latest commit_ts on the key. Unknown
    column names are ignored and nothing fails. One aggregation, no join.
    """
    live = changes.where(F.col(spec.op) != "delete")
    touched, untouched = split_by_touched(base, live, spec.key)
    order_base = F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("ts"),
                          F.lit(None).cast("bigint").alias("cid"))
    b = touched.select(
        spec.key, *spec.data_columns, F.col(spec.time_column).alias("_tv"),
        *[F.lit(True).alias(f"_s_{c}") for c in spec.data_columns], order_base.alias("_o"))
    ch = live.select(
        spec.key, *spec.data_columns, F.col(spec.commit_ts).alias("_tv"),
        *[_sets(spec, c).alias(f"_s_{c}") for c in spec.data_columns],
        F.struct(F.lit(1).alias("src"), F.col(spec.commit_ts).alias("ts"),
                 F.col(spec.change_id).alias("cid")).alias("_o"))
    u = b.unionByName(ch)
    aggs = [F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(f"_s_{c}"), F.col("_o"))).alias(c)
            for c in spec.data_columns]
    out = u.groupBy(spec.key).agg(*aggs, F.max_by("_tv", "_o").alias(spec.time_column))
    folded = out.select(spec.key, *[F.col(f"{c}.v").alias(c) for c in spec.data_columns],
                        spec.time_column)
    return untouched.select(*folded.columns).unionByName(folded)


def _base_keys(base: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    return base.select(F.col(spec.key).alias("_bk")).distinct().withColumn("_present", F.lit(True))


def _with_base_presence(changes: DataFrame, base: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    """Add ``_exists0``: whether the key is in ``base`` (null keys match null keys)."""
    joined = changes.join(_base_keys(base, spec), F.col(spec.key).eqNullSafe(F.col("_bk")), "left")
    return joined.withColumn("_exists0", F.coalesce(F.col("_present"), F.lit(False))).drop(
        "_bk", "_present")


def _new_row(spec: ChangeLogSpec) -> list[Column]:
    """Columns of a row created by a change: set columns' values, others null."""
    return [F.when(_sets(spec, c), F.col(c)).alias(c) for c in spec.data_columns]


def insert(base: DataFrame, changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES
           ) -> tuple[DataFrame, DataFrame]:
    """Apply only plain inserts; returns (inserted rows, failed inserts).

    An insert fails when it names an unknown column (``unknown_column``), its key is
    in ``base`` (``key_exists``), or an earlier insert in (commit_ts, change_id) order
    already inserted the key (``duplicate_key``). Keys match null-safely.
    """
    ins = _with_base_presence(
        changes.where(F.col(spec.op) == "insert").withColumn("_unknown", _unknown(spec)),
        base, spec)
    ok = ins.where(~F.col("_unknown") & ~F.col("_exists0"))
    order = F.struct(F.col(spec.commit_ts), F.col(spec.change_id))
    row = F.struct(F.col(spec.change_id).alias("_cid"), *_new_row(spec),
                   F.col(spec.commit_ts).alias(spec.time_column))
    won = ok.groupBy(spec.key).agg(F.min_by(row, order).alias("_w"))
    inserted = won.select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in spec.data_columns],
                          F.col(f"_w.{spec.time_column}").alias(spec.time_column),
                          F.col("_w._cid").alias("_cid"))
    failed = ins.join(inserted.select(F.col("_cid").alias(spec.change_id)), spec.change_id,
                      "left_anti").select(
        spec.change_id, spec.txn, spec.key,
        F.when(F.col("_unknown"), "unknown_column").when(F.col("_exists0"), "key_exists")
        .otherwise("duplicate_key").alias("reason"))
    return inserted.drop("_cid"), failed


# ---------------------------------------------------------------------------------
# transactional apply
# ---------------------------------------------------------------------------------

def prepare_changes(base: DataFrame, changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES
                    ) -> DataFrame:
    """Per change: order, time bucket, unknown-column flag and presence in ``base``."""
    ch = changes.select(
        spec.key, spec.txn, spec.change_id, spec.commit_ts, spec.op, spec.set_cols,
        *spec.data_columns,
        _seq(spec).alias("_seq"),
        _unknown(spec).alias("_unknown"),
        (F.col(spec.op) != "delete").alias("_post"),
        F.floor(F.unix_micros(F.col(spec.commit_ts)) / F.lit(spec.bucket_seconds * 1_000_000))
        .cast("bigint").alias("_bucket"),
    )
    return _with_base_presence(ch, base, spec)


def _scan(rows: DataFrame, rejected: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    """Key state before each change, and its failure reason, given the rejected transactions.

    ``rows`` must hold every change of each key it contains. The state is the outcome
    of the closest earlier change of the same transaction on the key, else of the last
    accepted earlier change (inside the time bucket, then carried in from earlier
    buckets), else presence in the base table.
    """
    rej = rejected.select(F.col(spec.txn).alias("_rt")).withColumn("_rej", F.lit(True))
    x = rows.join(rej, F.col(spec.txn) == F.col("_rt"), "left") \
        .withColumn("_acc", F.col("_rej").isNull()).drop("_rt", "_rej")
    w = Window.partitionBy(spec.key, "_bucket").orderBy("_seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    x = x.select(
        "*",
        F.when(F.lag(spec.txn).over(w) == F.col(spec.txn), F.lag("_post").over(w)).alias("_own"),
        F.last(F.when(F.col("_acc"), F.col("_post")), ignorenulls=True).over(before).alias("_local"),
    )
    summary = x.groupBy(spec.key, "_bucket").agg(
        F.max_by("_post", F.when(F.col("_acc"), F.col("_seq"))).alias("_blast"))
    wk = Window.partitionBy(spec.key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        F.col(spec.key).alias("_ck"), F.col("_bucket").alias("_cb"),
        F.last("_blast", ignorenulls=True).over(wk).alias("_carry"))
    x = x.join(carry, F.col(spec.key).eqNullSafe(F.col("_ck")) & (F.col("_bucket") == F.col("_cb")),
               "left").drop("_ck", "_cb")
    state = F.coalesce(F.col("_own"), F.col("_local"), F.col("_carry"), F.col("_exists0"))
    op = F.col(spec.op)
    reason = (F.when(F.col("_unknown"), "unknown_column")
              .when((op == "insert") & state, "key_exists")
              .when((op == "update") & ~state, "key_missing"))
    return x.withColumn("_state", state).withColumn("_reason", reason)


def _failures(rows: DataFrame, rejected: DataFrame, spec: ChangeLogSpec) -> DataFrame:
    """Changes of ``rows`` that fail under ``rejected``: change id, transaction, reason."""
    return _scan(rows, rejected, spec).where(F.col("_reason").isNotNull()).select(
        spec.change_id, spec.txn, F.col("_reason").alias("reason"))


@dataclass
class ChangeLogOutcome:
    """Decisions of one transactional apply: the failing changes and rejected transactions."""

    prepared: DataFrame
    failures: DataFrame  # change_id, txn_id, reason (every failing change under the final decisions)
    rejected: DataFrame  # txn_id of every rejected transaction
    rounds: int
    spec: ChangeLogSpec

    @property
    def decisions(self) -> DataFrame:
        """txn_id, _acc for every transaction."""
        rej = self.rejected.withColumn("_rej", F.lit(True))
        return self.prepared.select(self.spec.txn).distinct().join(rej, self.spec.txn, "left") \
            .select(self.spec.txn, F.col("_rej").isNull().alias("_acc"))

    def accepted_changes(self) -> DataFrame:
        return self.prepared.join(self.rejected, self.spec.txn, "left_anti")


def decide(base: DataFrame, changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES) -> ChangeLogOutcome:
    """Accept or reject every transaction exactly as a one-by-one apply would.

    Round one scans every key assuming all transactions are accepted. After that, only
    the keys touched by transactions whose decision flipped are scanned again: a
    change's outcome depends only on decisions of transactions on its own key, so all
    other outcomes stay valid. The failing changes (a small set) are written to the
    checkpoint folder each round, which cuts lineage. The loop ends when no
    decision flips. It always does: each round settles at least the earliest open
    transaction, as that depends on earlier ones only.
    """
    prep = session.materialize(prepare_changes(base, changes, spec), "changes")
    none = prep.select(spec.txn).limit(0)
    failures = session.materialize(_failures(prep, none, spec), "failures")
    rejected = session.materialize(failures.select(spec.txn).distinct(), "rejected")
    flipped = rejected
    rounds = 1
    while not flipped.isEmpty():
        rounds += 1
        keys = prep.join(flipped, spec.txn, "left_semi").select(F.col(spec.key).alias("_fk")).distinct()
        part = prep.join(keys, F.col(spec.key).eqNullSafe(F.col("_fk")), "left_semi")
        failures = session.materialize(
            failures.join(part.select(spec.change_id), spec.change_id, "left_anti")
            .unionByName(_failures(part, rejected, spec)), "failures")
        now = session.materialize(failures.select(spec.txn).distinct(), "rejected")
        flipped = now.join(rejected, spec.txn, "left_anti").unionByName(
            rejected.join(now, spec.txn, "left_anti"))
        rejected = now
    return ChangeLogOutcome(prep, failures, rejected, rounds, spec)


def column_candidates(spec: ChangeLogSpec) -> list[Column]:
    """Per data column ``struct(v)`` with the value a change gives it, or null where it leaves the column alone."""
    op = F.col(spec.op)
    reset = op.isin("insert", "replace", "delete")
    out = []
    for c in spec.data_columns:
        sets = _sets(spec, c) & (op != "delete")
        out.append(F.when(sets | reset, F.struct(F.when(sets, F.col(c)).alias("v"))).alias(c))
    return out


def fold_accepted(base: DataFrame, accepted: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES
                  ) -> DataFrame:
    """The table after applying ``accepted`` changes (already in order) over ``base``."""
    touched, untouched = split_by_touched(base, accepted, spec.key)
    zero = F.struct(F.lit(0).alias("src"), F.lit(None).cast(accepted.schema["_seq"].dataType)
                    .alias("seq"))
    b = touched.select(
        spec.key, *spec.data_columns, F.col(spec.time_column).alias("_tv"), F.lit(True).alias("_post"),
        F.lit(True).alias("_reset"), *[F.lit(True).alias(f"_s_{c}") for c in spec.data_columns],
        zero.alias("_o"))
    op = F.col(spec.op)
    a = accepted.select(
        spec.key, *spec.data_columns, F.col(spec.commit_ts).alias("_tv"), F.col("_post"),
        op.isin("insert", "replace", "delete").alias("_reset"),
        *[(_sets(spec, c) & (op != "delete")).alias(f"_s_{c}") for c in spec.data_columns],
        F.struct(F.lit(1).alias("src"), F.col("_seq").alias("seq")).alias("_o"))
    u = b.unionByName(a)
    aggs = []
    for c in spec.data_columns:
        cand = F.col(f"_s_{c}") | F.col("_reset")
        aggs.append(F.max_by(F.struct(F.when(F.col(f"_s_{c}"), F.col(c)).alias("v")),
                             F.when(cand, F.col("_o"))).alias(c))
    out = u.groupBy(spec.key).agg(*aggs, F.max_by("_post", "_o").alias("_alive"),
                                  F.max_by("_tv", "_o").alias(spec.time_column))
    folded = out.where("_alive").select(
        spec.key, *[F.col(f"{c}.v").alias(c) for c in spec.data_columns], spec.time_column)
    return untouched.select(*folded.columns).unionByName(folded)


def apply_change_log(base: DataFrame, changes: DataFrame, spec: ChangeLogSpec = SHELF_CHANGES,
                     outcome: ChangeLogOutcome | None = None) -> DataFrame:
    """The table after applying every transaction all-or-nothing, in order."""
    outcome = outcome or decide(base, changes, spec)
    return fold_accepted(base, outcome.accepted_changes(), spec)


def transaction_decisions(outcome: ChangeLogOutcome) -> DataFrame:
    """One row per transaction: accepted flag and number of changes."""
    spec = outcome.spec
    counts = outcome.prepared.groupBy(spec.txn).agg(F.count("*").alias("changes"))
    return outcome.decisions.join(counts, spec.txn).select(
        spec.txn, F.col("_acc").alias("accepted"), "changes")


def rejected_transactions(outcome: ChangeLogOutcome) -> DataFrame:
    """One row per rejected transaction with its first failing change and reason."""
    spec = outcome.spec
    first = outcome.failures.groupBy(spec.txn).agg(
        F.min_by(F.struct(F.col(spec.change_id).alias("c"), F.col("reason").alias("r")),
                 F.col(spec.change_id)).alias("_f"))
    return first.select(spec.txn, F.col("_f.c").alias(spec.change_id), F.col("_f.r").alias("reason"))


def write_metrics(outcome: ChangeLogOutcome) -> DataFrame:
    """Counts of transactions and changes received, written and failed."""
    spec = outcome.spec
    per_txn = transaction_decisions(outcome)
    return per_txn.agg(
        F.count("*").alias("transactions_received"),
        F.count_if(F.col("accepted")).alias("transactions_written"),
        F.count_if(~F.col("accepted")).alias("transactions_failed"),
        F.sum("changes").alias("changes_received"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("changes"))), F.lit(0)).cast("bigint")
        .alias("changes_written"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in (
        "transactions_received", "transactions_written", "transactions_failed",
        "changes_received", "changes_written")])


def changes_until(changes: DataFrame, instant: str | None, spec: ChangeLogSpec = SHELF_CHANGES, checked: bool = False
                  ) -> DataFrame:
    """The changes committed at or before ``instant``; all without one.

    A malformed instant, or one after the last commit time, is an error, unless it was
    ``checked`` before.
    """
    if not instant:
        return changes
    if not checked:
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)", instant):
            raise ValueError(f"malformed snapshot instant {instant!r}: it needs a date, a time and a zone")
        spark = changes.sparkSession
        ts = spark.range(1).select(F.try_to_timestamp(F.lit(instant)).alias("ts")).first().ts
        if ts is None:
            raise ValueError(f"malformed snapshot instant {instant!r}")
        last = changes.agg(F.max(spec.commit_ts).alias("m")).first().m
        if last is None or ts > last:
            raise ValueError(f"snapshot instant {instant!r} is after the last commit {last}")
    return changes.where(F.col(spec.commit_ts) <= F.lit(instant).cast("timestamp"))


def snapshot(base: DataFrame, changes: DataFrame, instant: str | None,
             spec: ChangeLogSpec = SHELF_CHANGES) -> DataFrame:
    """The table as of ``instant``: transactions committed at or before it, applied in order.

    For bad instants see ``changes_until``.
    """
    return apply_change_log(base, changes_until(changes, instant, spec), spec)


def split_by_touched(base: DataFrame, touched_keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(base rows whose key is touched, base rows whose key is not), null keys included.

    Only touched rows need to be folded with changes; the rest pass through. The
    touched-key side is usually far smaller than the base, so adaptive execution can
    broadcast it at run time instead of shuffling the base.
    """
    keys = touched_keys.select(F.col(key).alias("_tk")).distinct()
    cond = F.col(key).eqNullSafe(F.col("_tk"))
    return base.join(keys, cond, "left_semi"), base.join(keys, cond, "left_anti")
