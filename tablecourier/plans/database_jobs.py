"""Export, import and copy jobs over the shelf database folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.delete import delete_key_ranges
from tablecourier.operators.validate import count_mismatches
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.export import export_database, export_table_csv
from tablecourier.plans.imports import import_database
from tablecourier.shelf import SHELF_DATABASE, SHELF_SLOTS, load_database
from tablecourier.spec import ColumnSpec


def export_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four shelf tables; one row per table with the rows written."""
    out = session.scratch_path(spark, "export")
    res = export_database(spark, load_database(spark, folder), SHELF_DATABASE, out)
    return res.select("table_name", "row_count")


def export_table_subset_job(spark: SparkSession, folder: str, names=("aisles",)) -> DataFrame:
    """Export chosen tables with ancestors and referenced tables; others schema-only."""
    out = session.scratch_path(spark, "export-subset")
    return export_database(spark, load_database(spark, folder), SHELF_DATABASE, out,
                           table_names=list(names), export_related=True)


def copy_database(spark: SparkSession, tables: dict, specs: dict, work_dir: str) -> DataFrame:
    """Export, import into an empty database, compare definitions and rows table by table.

    Raises when a definition comes back different; returns (table_name, mismatches).
    """
    export_dir, target_dir = f"{work_dir}/export", f"{work_dir}/target"
    export_database(spark, tables, specs, export_dir)
    target = FolderDatabase(spark, target_dir)
    import_database(spark, export_dir, target)
    parts = []
    for name, spec in sorted(specs.items()):
        back = target.spec(name)
        if back != spec:
            raise RuntimeError(f"definition of {name} changed in the copy: {back} != {spec}")
        src = tables[name].select(*spec.column_names)
        parts.append(count_mismatches(src, target.read(name).select(*spec.column_names),
                                      spec.key_columns, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def copy_database_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the shelf database through an export and count mismatched keys per table."""
    return copy_database(spark, load_database(spark, folder), SHELF_DATABASE,
                         session.scratch_path(spark, "copy"))


# Views over the shelf database: aisles of active stores, and how full each of them is.
SHELF_VIEWS = {
    "aisle_fill": "SELECT o.store_no, o.ail_no, COUNT(p.t) AS slots, MAX(p.t) AS last_change FROM open_aisles o "
                  "LEFT JOIN shelf_slots p ON p.store_no = o.store_no AND p.ail_no = o.ail_no GROUP BY o.store_no, o.ail_no",
    "open_aisles": "SELECT a.store_no, a.ail_no FROM aisles a JOIN stores s ON a.store_no = s.store_no WHERE s.is_active",
}


def migrate_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Move stores, aisles, shelf rows and the views over them to another database, and query a view there."""
    work, names = session.scratch_path(spark, "views"), ["stores", "aisles", "shelf_slots"]
    specs = {n: replace(SHELF_DATABASE[n], foreign_keys=tuple(k for k in SHELF_DATABASE[n].foreign_keys if k.ref_table in names))
             for n in names}
    export_database(spark, load_database(spark, folder, names), specs, f"{work}/export", views=SHELF_VIEWS)
    target = FolderDatabase(spark, f"{work}/target")
    import_database(spark, f"{work}/export", target)
    return target.query("SELECT * FROM aisle_fill")


MIGRATE_VIEWS_SQL = """
SELECT a.store_no, a.ail_no, count(p.t) AS slots, max(p.t) AS last_change
FROM (SELECT a.store_no, a.ail_no FROM aisles a JOIN stores s USING (store_no) WHERE s.is_active) a
LEFT JOIN shelf_slots p ON p.store_no = a.store_no AND p.ail_no = a.ail_no
GROUP BY ALL
"""


def remove_aisles_job(spark: SparkSession, folder: str, kind: str = "EC") -> DataFrame:
    """Delete the shelf rows of all aisles of one kind, then each of these aisles that nothing references any more.

    The new tables are written to a database folder of their own. Returns each aisle with the
    shelf rows deleted and whether the aisle itself is gone.
    """
    db = load_database(spark, folder, ["aisles", "shelf_slots"])

    def digits(column: str, width: int):
        text = F.col(column).cast("string")
        return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)

    place = F.concat(digits("store_no", 7), F.lit("-A"), digits("ail_no", 2))
    ranges = db["aisles"].where(F.col("ail_orn_cd") == kind).select(
        "store_no", "ail_no", F.concat(place, F.lit("-")).alias("start"), F.concat(place, F.lit(".")).alias("end")).distinct()
    slots, counted = delete_key_ranges(db["shelf_slots"], ranges, "ail_loc_cd")
    target = FolderDatabase(spark, session.scratch_path(spark, "without-aisles"))
    target.create(SHELF_SLOTS)
    target.write("shelf_slots", slots)
    aisle = ["store_no", "ail_no"]
    used = target.read("shelf_slots").select(*aisle).distinct().withColumn("used", F.lit(True))
    done = session.materialize(counted.join(used, aisle, "left").select(
        *aisle, F.col("deleted").alias("slots_deleted"), F.col("used").isNull().alias("aisle_deleted")), "removed-aisles")
    target.create(SHELF_DATABASE["aisles"])
    target.write("aisles", db["aisles"].join(done.where("aisle_deleted"), aisle, "left_anti"))
    return done


REMOVE_AISLES_SQL = """
WITH gone AS (SELECT DISTINCT store_no, ail_no, concat(
    CASE WHEN store_no > 9999999 THEN store_no::text ELSE lpad(store_no::text, 7, '0') END, '-A',
    CASE WHEN ail_no > 99 THEN ail_no::text ELSE lpad(ail_no::text, 2, '0') END) AS p FROM aisles WHERE ail_orn_cd = 'EC'),
hit AS (SELECT g.store_no, g.ail_no, s.ail_loc_cd FROM gone g JOIN shelf_slots s ON s.ail_loc_cd >= p || '-' AND s.ail_loc_cd < p || '.'),
rest AS (SELECT store_no, ail_no FROM shelf_slots WHERE ail_loc_cd IS NULL OR ail_loc_cd NOT IN (SELECT ail_loc_cd FROM hit))
SELECT store_no, ail_no, (SELECT count(*) FROM hit h WHERE h.store_no = g.store_no AND h.ail_no = g.ail_no) AS slots_deleted,
       NOT EXISTS (SELECT 1 FROM rest r WHERE r.store_no = g.store_no AND r.ail_no = g.ail_no) AS aisle_deleted
FROM gone g
"""


# The shelf table with a stored generated column.
SHELF_WITH_AISLE_REF = replace(SHELF_SLOTS, columns=SHELF_SLOTS.columns + (
    ColumnSpec("aisle_ref", "INT64", generated="store_no * 100 + ail_no", stored=True),))


def generated_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the shelf table with a generated column and recompute it on import."""
    work = session.scratch_path(spark, "generated")
    rows = spark.read.parquet(f"{folder}/shelf_slots.parquet").withColumn(
        "aisle_ref", F.lit(None).cast("bigint"))
    specs = {"shelf_slots": replace(SHELF_WITH_AISLE_REF, foreign_keys=())}
    export_database(spark, {"shelf_slots": rows}, specs, f"{work}/export")
    target = FolderDatabase(spark, f"{work}/target")
    import_database(spark, f"{work}/export", target)
    return target.read("shelf_slots").select("ail_loc_cd", "aisle_ref")


def export_table_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shelf table as quoted CSV lines, with its schema file."""
    prefix = session.scratch_path(spark, "csv-export") + "/shelf_slots-"
    return export_table_csv(spark, spark.read.parquet(f"{folder}/shelf_slots.parquet"), SHELF_SLOTS, prefix)


GENERATED_COLUMNS_SQL = "SELECT ail_loc_cd, store_no * 100 + ail_no AS aisle_ref FROM shelf_slots"


# Reference SQL: rows exported per table.
EXPORT_DATABASE_SQL = """
SELECT 'stores' AS table_name, count(*) AS row_count FROM stores
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shelf_slots', count(*) FROM shelf_slots
"""

# Reference SQL: choosing aisles exports aisles and its parent stores; the rest schema-only.
EXPORT_TABLE_SUBSET_SQL = """
SELECT 'stores' AS table_name, 'data' AS mode, count(*) AS row_count FROM stores
UNION ALL SELECT 'aisles', 'data', count(*) FROM aisles
UNION ALL SELECT 'products', 'schema_only', 0::BIGINT
UNION ALL SELECT 'shelf_slots', 'schema_only', 0::BIGINT
"""
