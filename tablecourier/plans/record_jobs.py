"""Jobs that reshape shelf and aisle rows into other record forms: wide-column cells,
feature records, keyed entities, write batches, and log-collector delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.batching import BatchCaps, batched_write
from tablecourier.operators.cells import nest_cells, rows_to_cells, rows_to_mutations, unnest_cells
from tablecourier.operators.entities import entities_to_rows, rows_to_entities
from tablecourier.operators.examples import read_examples, write_examples
from tablecourier.streaming.log_collector import stream_messages_to_log_collector

AISLE_KEY = ["store_no", "ail_no"]


def _aisles(spark, folder):
    return spark.read.parquet(f"{folder}/aisles.parquet")


def rows_to_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aisle rows as wide-column cells keyed 'store_no#ail_no', two cells per mutation."""
    return rows_to_cells(_aisles(spark, folder), AISLE_KEY, "default", cells_per_mutation=2)


def _stored_cells(spark, folder) -> DataFrame:
    cells = rows_to_cells(_aisles(spark, folder), AISLE_KEY, "default")
    return cells.select(F.encode("row_key", "UTF-8").alias("key"), "family",
                        F.encode("qualifier", "UTF-8").alias("qualifier"),
                        F.lit(0).cast("bigint").alias("timestamp"), "value")


def nest_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """One record per row key with all its cells, written as Parquet and read back."""
    out = session.scratch_path(spark, "nested-cells")
    nest_cells(_stored_cells(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unnest_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested cell records cut back into writes of at most two cells."""
    return unnest_cells(nest_cells(_stored_cells(spark, folder)), max_cells=2)


def catalogue_to_wide_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each product as one wide row with its tags and all its shelf locations, written four cells at a time."""
    products, slots = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("products", "shelf_slots"))
    places = slots.where("con_upc_no_y is not null and ail_loc_cd is not null").groupBy("con_upc_no_y").agg(
        F.map_from_entries(F.collect_list(F.struct("ail_loc_cd", "shf_alc_qy"))).alias("slots"))
    rows = products.join(places, F.col("upc") == F.col("con_upc_no_y"), "left").select(
        "upc", "cas_dsc_tx", "tags", F.coalesce("slots", F.create_map().cast("map<string,string>")).alias("slots"))
    written = session.materialize(rows_to_mutations(rows, ["upc"], 4), "product-rows")
    return written.select("row_key", "chunk", F.lit("default").alias("family"), F.inline("cells"))


def export_training_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aisle rows as feature records in record files, decoded back per row and feature."""
    out = session.scratch_path(spark, "examples")
    files = write_examples(_aisles(spark, folder), out)
    d = read_examples(spark, out, files)
    keys = d.groupBy("file", "record").agg(
        F.max(F.when(F.col("feature") == "store_no", F.col("int_value"))).alias("store_no"),
        F.max(F.when(F.col("feature") == "ail_no", F.col("int_value"))).alias("ail_no"))
    return d.join(keys, ["file", "record"]).select(
        "store_no", "ail_no", "feature", "kind", "int_value", "float_value", "bytes_value")


def batched_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf changes packed into write batches under 1 MiB, 5,000 cells and 500 rows."""
    changes = spark.read.parquet(f"{folder}/slot_changes.parquet")
    return batched_write(changes, caps=BatchCaps(1 << 20, 5000, 500)).select(
        "batch_id", "transactions", "rows", "cells", "bytes")


def rows_to_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf rows as keyed entities; rows without a usable key carry a cause instead."""
    return rows_to_entities(spark.read.parquet(f"{folder}/shelf_slots.parquet"), "ShelfSlot",
                            "ail_loc_cd")


def entities_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf rows converted to entities and back."""
    rows = spark.read.parquet(f"{folder}/shelf_slots.parquet")
    return entities_to_rows(rows_to_entities(rows, "ShelfSlot", "ail_loc_cd"), rows.schema, "ail_loc_cd")


def messages_to_log_collector_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event messages streamed into log-collector events delivered in batches of 10."""
    root = session.scratch_path(spark, "log-collector")
    q = stream_messages_to_log_collector(spark, f"{folder}/json_messages*.parquet", f"{root}/received",
                                         f"{root}/dead", f"{root}/ckpt", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/received").drop("batch")
