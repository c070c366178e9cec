"""History and backup jobs of the shelf table: versions of every row, events checked against them, and full and incremental backups."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.history import apply_differences, row_history, rows_as_of, two_states
from tablecourier.operators.events import timed_rows
from tablecourier.plans.change_log import SNAPSHOT_INSTANT
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.export import export_database
from tablecourier.plans.imports import import_database
from tablecourier.shelf import SHELF_COLUMNS, SHELF_KEY, SHELF_SLOTS
from tablecourier.spec import ColumnSpec

FULL = replace(SHELF_SLOTS, foreign_keys=())
INCREMENT = replace(
    FULL, name="shelf_slots_increment", indexes=(), checks=(),
    columns=(SHELF_SLOTS.column(SHELF_KEY), ColumnSpec("change", "STRING(MAX)", True),
             *(replace(c, not_null=False) for c in SHELF_SLOTS.columns if c.name != SHELF_KEY)))


def slot_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table of the shelf table: every version of every row with the time it was valid."""
    history = row_history(spark.read.parquet(f"{folder}/shelf_slots.parquet"), spark.read.parquet(f"{folder}/slot_changes.parquet"))
    return session.materialize(history.select(SHELF_KEY, "valid_from", "valid_to", *SHELF_COLUMNS[1:]), "slot-history")


def event_places(events: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each event's item with the one that its location held when the event happened.

    ``events`` has ``message_id``, ``seen_at``, ``ail_loc_cd`` and ``upc``; ``history`` is that
    of the shelf table. ``status`` is ``no_slot`` without a shelf row, ``match`` if both items
    are known and equal, else ``other_item``.
    """
    asked = events.select("message_id", "seen_at", SHELF_KEY, "upc")
    placed = rows_as_of(asked, history, SHELF_KEY, "seen_at", ["con_upc_no_y"]).withColumn("placed_upc", F.col("row.con_upc_no_y"))
    status = F.when(F.col("row").isNull(), "no_slot").when(F.col("upc") == F.col("placed_upc"), "match").otherwise("other_item")
    return placed.select(*asked.columns, "placed_upc", status.alias("status"))


def check_event_places_job(spark: SparkSession, folder: str) -> DataFrame:
    """Was each event's item placed where the event happened, by the shelf table of that moment?"""
    history = row_history(spark.read.parquet(f"{folder}/shelf_slots.parquet"), spark.read.parquet(f"{folder}/slot_changes.parquet"))
    return event_places(timed_rows(spark.read.parquet(f"{folder}/json_messages.parquet")), history)


def back_up(spark: SparkSession, table: DataFrame, log: DataFrame, output_dir: str, full_at: str, until: str | None = None) -> None:
    """Write ``full``, the table as of ``full_at``, and ``increment``, what differs as of ``until`` (default: the latest state).

    Both are export folders with checksums. ``backup.json`` names the instants and is written last.
    """
    full, increment = two_states(table, log, full_at, until)
    export_database(spark, {FULL.name: full.select(*SHELF_COLUMNS)}, {FULL.name: FULL}, f"{output_dir}/full")
    export_database(spark, {INCREMENT.name: increment}, {INCREMENT.name: INCREMENT}, f"{output_dir}/increment")
    session.write_text(spark, f"{output_dir}/backup.json", json.dumps({"full": full_at, "increment": until}))


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """One table of an export folder, loaded through a scratch database after its checksums are verified."""
    target = FolderDatabase(spark, session.scratch_path(spark, "restored"))
    import_database(spark, export_dir, target)
    return target.read(name)


def restore(spark: SparkSession, backup_dir: str, with_increment: bool = True) -> DataFrame:
    """The table that ``back_up`` saved: its later state, or the earlier one without the increment."""
    if not session.exists(spark, f"{backup_dir}/backup.json"):
        raise RuntimeError(f"{backup_dir} holds no complete backup")
    full = read_export(spark, f"{backup_dir}/full", FULL.name)
    return apply_differences(full, read_export(spark, f"{backup_dir}/increment", INCREMENT.name), SHELF_KEY) if with_increment else full


def incremental_backup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the shelf table as of one instant, then what differs in its latest state; the increment's rows."""
    out = session.scratch_path(spark, "backup")
    back_up(spark, spark.read.parquet(f"{folder}/shelf_slots.parquet"), spark.read.parquet(f"{folder}/slot_changes.parquet"),
            out, SNAPSHOT_INSTANT)
    return read_export(spark, f"{out}/increment", INCREMENT.name)
