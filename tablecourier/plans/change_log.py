"""Jobs over the shelf table and its change log.

Each ``*_job`` takes a session and the folder holding ``shelf_slots.parquet`` and
``slot_changes.parquet`` and returns a lazy DataFrame; ``run_change_log`` is the
production entry point that also writes the new table, the rejected transactions
and the write metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecourier.operators import changes as C
from tablecourier.shelf import SHELF_COLUMNS


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    base = spark.read.parquet(f"{folder}/shelf_slots.parquet")
    log = spark.read.parquet(f"{folder}/slot_changes.parquet")
    return base, log


def run_change_log(spark: SparkSession, base: DataFrame, log: DataFrame, output_dir: str,
                   fail_fast: bool = True) -> dict:
    """Apply ``log`` to ``base``; write ``table``, ``rejected`` and ``metrics`` under output_dir.

    In fail-fast mode, the default, the first rejected transaction (in commit order) raises instead.
    """
    outcome = C.decide(base, log)
    rejected = C.rejected_transactions(outcome)
    if fail_fast:
        first = rejected.join(outcome.prepared.select("txn_id", "commit_ts").distinct(), "txn_id") \
            .orderBy("commit_ts", "txn_id").limit(1).collect()
        if first:
            r = first[0]
            raise RuntimeError(f"transaction {r.txn_id} failed at change {r.change_id}: {r.reason}")
    C.fold_accepted(base, outcome.accepted_changes()).write.mode("overwrite").parquet(
        f"{output_dir}/table")
    rejected.write.mode("overwrite").parquet(f"{output_dir}/rejected")
    C.write_metrics(outcome).write.mode("overwrite").json(f"{output_dir}/metrics")
    return {"rounds": outcome.rounds, "output": output_dir}


def apply_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shelf table after applying every transaction of the change log, all or nothing."""
    base, log = _inputs(spark, folder)
    return C.apply_change_log(base, log).select(*SHELF_COLUMNS)


def atomic_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: accepted or rejected in full, and its number of changes."""
    base, log = _inputs(spark, folder)
    return C.transaction_decisions(C.decide(base, log))


def write_with_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report mode: each rejected transaction with its first failing change and reason."""
    base, log = _inputs(spark, folder)
    return C.rejected_transactions(C.decide(base, log))


def write_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and changes received, written and failed by one apply."""
    base, log = _inputs(spark, folder)
    return C.write_metrics(C.decide(base, log))


SNAPSHOT_INSTANT = "2026-02-01T00:00:00Z"


def snapshot_scan_job(spark: SparkSession, folder: str, instant: str = SNAPSHOT_INSTANT
                      ) -> DataFrame:
    """The shelf table as of ``instant``, folding the change log over the base table."""
    base, log = _inputs(spark, folder)
    return C.snapshot(base, log, instant).select(*SHELF_COLUMNS)


def upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-or-update by key from every non-delete change; explicit nulls overwrite."""
    base, log = _inputs(spark, folder)
    return C.upsert(base, log).select(*SHELF_COLUMNS)


def insert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows created by the plain inserts of the change log that succeed."""
    base, log = _inputs(spark, folder)
    inserted, _failed = C.insert(base, log)
    return inserted.select(*SHELF_COLUMNS)


def failed_inserts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The plain inserts that fail, with change id and reason."""
    base, log = _inputs(spark, folder)
    return C.insert(base, log)[1]


# Reference SQL for upsert: per key and column the latest setter wins, else the base value.
UPSERT_SQL = """
WITH ch AS (
  SELECT * FROM slot_changes WHERE op <> 'delete'
), keys AS (
  SELECT ail_loc_cd FROM shelf_slots UNION SELECT ail_loc_cd FROM ch
)
SELECT k.ail_loc_cd,
  {cols},
  COALESCE((SELECT max(commit_ts) FROM ch WHERE ch.ail_loc_cd IS NOT DISTINCT FROM k.ail_loc_cd),
           (SELECT s.t FROM shelf_slots s WHERE s.ail_loc_cd IS NOT DISTINCT FROM k.ail_loc_cd)) AS t
FROM keys k
"""


def _upsert_sql() -> str:
    from tablecourier.shelf import SHELF_DATA_COLUMNS

    parts = []
    for c in SHELF_DATA_COLUMNS:
        parts.append(
            f"CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.ail_loc_cd IS NOT DISTINCT FROM k.ail_loc_cd "
            f"AND list_contains(ch.set_cols, '{c}')) THEN (SELECT ch.{c} FROM ch WHERE "
            f"ch.ail_loc_cd IS NOT DISTINCT FROM k.ail_loc_cd AND list_contains(ch.set_cols, '{c}') "
            f"ORDER BY ch.commit_ts DESC, ch.change_id DESC LIMIT 1) ELSE (SELECT s.{c} FROM shelf_slots s "
            f"WHERE s.ail_loc_cd IS NOT DISTINCT FROM k.ail_loc_cd) END AS {c}")
    return UPSERT_SQL.format(cols=",\n  ".join(parts))


UPSERT_ORACLE_SQL = _upsert_sql()

# Reference SQL for insert: the first insert per key not in the base and naming known columns.
INSERT_SQL = """
WITH ins AS (
  SELECT *, row_number() OVER (PARTITION BY ail_loc_cd ORDER BY commit_ts, change_id) AS rn
  FROM slot_changes c
  WHERE op = 'insert'
    AND NOT EXISTS (SELECT 1 FROM shelf_slots s WHERE s.ail_loc_cd IS NOT DISTINCT FROM c.ail_loc_cd)
    AND NOT EXISTS (SELECT 1 FROM unnest(coalesce(c.set_cols, [])) u(x)
                    WHERE x NOT IN ('store_no','com_cd_y','con_upc_no_y','cas_upc_no','cas_dsc_tx',
                                    'shf_alc_qy','shf_no','shf_min_qy','ail_orn_cd','ail_no'))
)
SELECT ail_loc_cd,
  CASE WHEN list_contains(set_cols, 'store_no') THEN store_no END AS store_no,
  CASE WHEN list_contains(set_cols, 'com_cd_y') THEN com_cd_y END AS com_cd_y,
  CASE WHEN list_contains(set_cols, 'con_upc_no_y') THEN con_upc_no_y END AS con_upc_no_y,
  CASE WHEN list_contains(set_cols, 'cas_upc_no') THEN cas_upc_no END AS cas_upc_no,
  CASE WHEN list_contains(set_cols, 'cas_dsc_tx') THEN cas_dsc_tx END AS cas_dsc_tx,
  CASE WHEN list_contains(set_cols, 'shf_alc_qy') THEN shf_alc_qy END AS shf_alc_qy,
  CASE WHEN list_contains(set_cols, 'shf_no') THEN shf_no END AS shf_no,
  CASE WHEN list_contains(set_cols, 'shf_min_qy') THEN shf_min_qy END AS shf_min_qy,
  CASE WHEN list_contains(set_cols, 'ail_orn_cd') THEN ail_orn_cd END AS ail_orn_cd,
  CASE WHEN list_contains(set_cols, 'ail_no') THEN ail_no END AS ail_no,
  commit_ts AS t
FROM ins WHERE rn = 1
"""
