"""Split the shelf database into one self-contained database per region."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.plans.export import AVRO, export_database
from tablecourier.shelf import SHELF_DATABASE, load_database

REST = 0  # number of the database for rows without a region


def place_rows(tables: dict[str, DataFrame], regions: DataFrame) -> dict[str, DataFrame]:
    """The tables with ``database``, the number of the database that each row goes to.

    ``regions`` holds ``region_cd`` and its ``database``. Aisles and shelf rows follow their
    store. A product is copied to every database with a shelf row for it; one without shelf
    rows, and all that has no known store or region, goes to the rest.
    """
    placed = F.coalesce("database", F.lit(REST)).alias("database")
    stores = tables["stores"].join(regions, "region_cd", "left").select(*tables["stores"].columns, placed)
    homes = stores.select("store_no", "database").where("store_no is not null").distinct()
    aisles, slots = (tables[n].join(homes, "store_no", "left").select(*tables[n].columns, placed) for n in ("aisles", "shelf_slots"))
    shelved = slots.select(F.col("con_upc_no_y").alias("upc"), "database").where("upc is not null").distinct()
    products = tables["products"].join(shelved, "upc", "left").select(*tables["products"].columns, placed)
    return {"stores": stores, "aisles": aisles, "products": products, "shelf_slots": slots}


def split_by_region(spark: SparkSession, tables: dict[str, DataFrame], output_dir: str) -> dict[str, str | None]:
    """Export one database per region of the stores, and one for the rest; returns each export folder's region.

    Each folder has manifests of its own and a schema-only file for a table without rows.
    Rows are placed once, in a table partitioned by database, so each export reads only its own.
    """
    names = [r.region_cd for r in tables["stores"].select("region_cd").where("region_cd is not null").distinct().orderBy("region_cd").collect()]
    numbers = dict(enumerate(names, REST + 1))
    regions = spark.createDataFrame([(name, n) for n, name in numbers.items()], "region_cd string, database int")
    work, placed = session.scratch_path(spark, "placed-rows"), {}
    for name, rows in place_rows(tables, regions).items():
        rows.write.partitionBy("database").parquet(f"{work}/{name}")
        placed[name] = spark.read.schema(rows.schema).parquet(f"{work}/{name}")
    folders = {}
    for number, region in {REST: None, **numbers}.items():
        folder = f"{output_dir}/database-{number}"
        own = {name: rows.where(F.col("database") == number).drop("database") for name, rows in placed.items()}
        export_database(spark, own, SHELF_DATABASE, folder)
        folders[folder] = region
    return folders


def exported_keys(spark: SparkSession, folders: dict[str, str | None]) -> DataFrame:
    """``region_cd``, ``table_name`` and ``row_key`` of every row in the exported databases."""
    parts = []
    for name, spec in SHELF_DATABASE.items():
        key = [F.col(c).cast("string") for c in spec.key_columns]
        for folder, region in folders.items():
            parts.append(spark.read.format(AVRO).load(f"{folder}/{name}").select(
                F.lit(region).cast("string").alias("region_cd"), F.lit(name).alias("table_name"),
                (F.concat_ws(",", *key) if len(key) > 1 else key[0]).alias("row_key")))
    return reduce(DataFrame.union, parts)


def split_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the shelf database by region and list the rows of the written databases."""
    return exported_keys(spark, split_by_region(spark, load_database(spark, folder), session.scratch_path(spark, "regions")))


# Reference SQL: each row's key in the database of its region.
SPLIT_BY_REGION_SQL = """
WITH slots AS (SELECT s.region_cd, p.* FROM shelf_slots p LEFT JOIN stores s USING (store_no))
SELECT region_cd, 'stores' AS table_name, store_no::text AS row_key FROM stores
UNION ALL SELECT s.region_cd, 'aisles', concat(a.store_no, ',', a.ail_no) FROM aisles a LEFT JOIN stores s USING (store_no)
UNION ALL SELECT region_cd, 'shelf_slots', ail_loc_cd FROM slots
UNION ALL SELECT u.region_cd, 'products', p.upc::text
FROM products p LEFT JOIN (SELECT DISTINCT region_cd, con_upc_no_y FROM slots) u ON u.con_upc_no_y = p.upc
"""
