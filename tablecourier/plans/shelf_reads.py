"""Read, check, compare and delete jobs over the shelf database folder.

Each ``*_job`` takes a session and a folder with one ``<table>.parquet`` per table.
The ``*_SQL`` constants state the same results in plain SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier.operators.delete import delete_with_cascade
from tablecourier.operators.validate import (
    RowRule, check_references, check_rows, check_unique, count_mismatches,
)
from tablecourier.shelf import SHELF_DATABASE, SHELF_KEY, load_database
from tablecourier.sources.tables import index_scan, keyed_table_scan, multi_table_scan, sql_query_scan


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Key set of the keyed read: a key range plus one single key.
KEY_RANGES = [("0000100", "0000200")]
SINGLE_KEYS = ["0000007-A12-004"]
KEYED_COLUMNS = ["ail_loc_cd", "store_no", "shf_no", "t"]


def keyed_table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen shelf columns for keys in a range plus a single key."""
    return keyed_table_scan(_t(spark, folder, "shelf_slots"), SHELF_KEY, KEYED_COLUMNS,
                            KEY_RANGES, SINGLE_KEYS)


KEYED_TABLE_SCAN_SQL = """
SELECT ail_loc_cd, store_no, shf_no, t FROM shelf_slots
WHERE (ail_loc_cd >= '0000100' AND ail_loc_cd < '0000200') OR ail_loc_cd = '0000007-A12-004'
"""


def index_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf rows found through the null-filtered item-UPC index for discontinued products."""
    keys = _t(spark, folder, "products").where("discontinued").select("upc")
    return index_scan(_t(spark, folder, "shelf_slots"), ["con_upc_no_y"], keys,
                      ["con_upc_no_y", "ail_loc_cd"])


INDEX_SCAN_SQL = """
SELECT con_upc_no_y, ail_loc_cd FROM shelf_slots
WHERE con_upc_no_y IN (SELECT upc FROM products WHERE discontinued)
"""

SLOTS_PER_STORE_SQL = "SELECT store_no, COUNT(*) AS slots FROM shelf_slots GROUP BY store_no"


def sql_query_scan_job(spark: SparkSession, folder: str, statement: str = SLOTS_PER_STORE_SQL
                       ) -> DataFrame:
    """Run a SQL statement, unparsed, over the registered shelf tables."""
    tables = {n: _t(spark, folder, n) for n in ("shelf_slots",)}
    return sql_query_scan(spark, tables, statement)


def multi_table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of stores and aisles in one result, tagged by table name."""
    return multi_table_scan({"stores": _t(spark, folder, "stores"),
                             "aisles": _t(spark, folder, "aisles")})


MULTI_TABLE_SCAN_SQL = """
SELECT 'stores' AS table_name, store_no, store_name, banner, region_cd, city, open_date, sq_ft,
       is_active, tz, updated_at, NULL::BIGINT AS ail_no, NULL::VARCHAR AS ail_orn_cd,
       NULL::VARCHAR AS category, NULL::DOUBLE AS length_m, NULL::BOOLEAN AS has_cooler
FROM stores
UNION ALL
SELECT 'aisles', store_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, ail_no,
       ail_orn_cd, category, length_m, has_cooler
FROM aisles
"""


def diff_databases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatched keys between the shelf table and its restored replica."""
    return count_mismatches(_t(spark, folder, "shelf_slots"), _t(spark, folder, "slot_replica"),
                            [SHELF_KEY], "shelf_slots")


DIFF_DATABASES_SQL = """
WITH a AS (SELECT ail_loc_cd, count(*) AS n, min(s) AS r FROM
           (SELECT ail_loc_cd, row(store_no, com_cd_y, con_upc_no_y, cas_upc_no, cas_dsc_tx, shf_alc_qy,
                   shf_no, shf_min_qy, ail_orn_cd, ail_no, t) AS s FROM shelf_slots) GROUP BY 1),
     b AS (SELECT ail_loc_cd, count(*) AS n, min(s) AS r FROM
           (SELECT ail_loc_cd, row(store_no, com_cd_y, con_upc_no_y, cas_upc_no, cas_dsc_tx, shf_alc_qy,
                   shf_no, shf_min_qy, ail_orn_cd, ail_no, t) AS s FROM slot_replica) GROUP BY 1)
SELECT 'shelf_slots' AS table_name,
       count(*) FILTER (WHERE NOT (coalesce(a.n, 0) = 1 AND coalesce(b.n, 0) = 1
                                   AND a.r IS NOT DISTINCT FROM b.r))::BIGINT AS mismatches
FROM a FULL OUTER JOIN b ON a.ail_loc_cd IS NOT DISTINCT FROM b.ail_loc_cd
"""


def check_references_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose parent row or foreign-key target is missing."""
    return check_references(load_database(spark, folder), SHELF_DATABASE)


CHECK_REFERENCES_SQL = """
SELECT 'aisles' AS table_name, 'parent_store' AS rule,
       CAST(store_no AS VARCHAR) || ',' || CAST(ail_no AS VARCHAR) AS row_key
FROM aisles a WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_no IS NOT DISTINCT FROM a.store_no)
UNION ALL
SELECT 'shelf_slots', 'fk_slot_aisle', ail_loc_cd FROM shelf_slots s
WHERE store_no IS NOT NULL AND ail_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM aisles a WHERE a.store_no = s.store_no AND a.ail_no = s.ail_no)
UNION ALL
SELECT 'shelf_slots', 'fk_slot_product', ail_loc_cd FROM shelf_slots s
WHERE con_upc_no_y IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.upc = s.con_upc_no_y)
"""


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary keys and repeated unique-index keys."""
    return check_unique(load_database(spark, folder), SHELF_DATABASE)


CHECK_UNIQUE_SQL = """
SELECT 'stores' AS table_name, 'primary_key' AS index_name, CAST(store_no AS VARCHAR) AS key_text,
       count(*)::BIGINT AS copies FROM stores GROUP BY store_no HAVING count(*) > 1
UNION ALL
SELECT 'aisles', 'primary_key', CAST(store_no AS VARCHAR) || ',' || CAST(ail_no AS VARCHAR), count(*)
FROM aisles GROUP BY store_no, ail_no HAVING count(*) > 1
UNION ALL
SELECT 'products', 'primary_key', CAST(upc AS VARCHAR), count(*) FROM products GROUP BY upc HAVING count(*) > 1
UNION ALL
SELECT 'products', 'cas_upc_no', CAST(cas_upc_no AS VARCHAR), count(*) FROM products
WHERE cas_upc_no IS NOT NULL GROUP BY cas_upc_no HAVING count(*) > 1
UNION ALL
SELECT 'shelf_slots', 'primary_key', ail_loc_cd, count(*) FROM shelf_slots GROUP BY ail_loc_cd HAVING count(*) > 1
"""

# Row rules of the shelf database, by name.
SHELF_ROW_RULES = [
    RowRule("nn_shelf_t", "shelf_slots", "t IS NOT NULL"),
    RowRule("nn_store_name", "stores", "store_name IS NOT NULL"),
    RowRule("size_desc", "products", "char_length(cas_dsc_tx) <= 256"),
    RowRule("chk_pack", "products", "pack_qty > 0"),
    RowRule("chk_min", "shelf_slots", "shf_min_qy >= 0"),
]


def check_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking NOT NULL, size or CHECK rules, with the sorted rule names."""
    db = load_database(spark, folder, ["stores", "products", "shelf_slots"])
    specs = {n: SHELF_DATABASE[n] for n in db}
    return check_rows(db, specs, SHELF_ROW_RULES)


CHECK_ROWS_SQL = """
SELECT table_name, row_key, list_sort(list_filter(broken, lambda x: x IS NOT NULL)) AS broken FROM (
  SELECT 'shelf_slots' AS table_name, ail_loc_cd AS row_key,
         [CASE WHEN t IS NULL THEN 'nn_shelf_t' END,
          CASE WHEN shf_min_qy < 0 THEN 'chk_min' END] AS broken FROM shelf_slots
  UNION ALL
  SELECT 'stores', CAST(store_no AS VARCHAR), [CASE WHEN store_name IS NULL THEN 'nn_store_name' END]
  FROM stores
  UNION ALL
  SELECT 'products', CAST(upc AS VARCHAR),
         [CASE WHEN length(cas_dsc_tx) > 256 THEN 'size_desc' END,
          CASE WHEN pack_qty <= 0 THEN 'chk_pack' END] FROM products
) WHERE len(list_filter(broken, lambda x: x IS NOT NULL)) > 0
"""


def delete_with_cascade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete inactive stores with their aisles unless a shelf row still uses an aisle."""
    db = load_database(spark, folder, ["stores", "aisles", "shelf_slots"])
    specs = {n: SHELF_DATABASE[n] for n in db}
    keys = db["stores"].where(~F.col("is_active")).select("store_no")
    new_db, _blocked = delete_with_cascade(db, specs, "stores", keys)
    return new_db["stores"].select(F.lit("stores").alias("table_name"), "store_no",
                                   F.lit(None).cast("bigint").alias("ail_no")).unionByName(
        new_db["aisles"].select(F.lit("aisles").alias("table_name"), "store_no", "ail_no"))


DELETE_WITH_CASCADE_SQL = """
WITH doomed AS (
  SELECT store_no FROM stores s WHERE NOT is_active AND NOT EXISTS (
    SELECT 1 FROM aisles a JOIN shelf_slots x ON x.store_no = a.store_no AND x.ail_no = a.ail_no
    WHERE a.store_no = s.store_no)
)
SELECT 'stores' AS table_name, store_no, NULL::BIGINT AS ail_no FROM stores
WHERE store_no NOT IN (SELECT store_no FROM doomed)
UNION ALL
SELECT 'aisles', store_no, ail_no FROM aisles WHERE store_no NOT IN (SELECT store_no FROM doomed)
"""


def diff_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Why each key of the shelf table and its replica mismatches: missing, repeated or
    which columns differ."""
    from tablecourier.operators.validate import diff_details

    return diff_details(_t(spark, folder, "shelf_slots"), _t(spark, folder, "slot_replica"), [SHELF_KEY])


_DIFF_COLS = ["store_no", "com_cd_y", "con_upc_no_y", "cas_upc_no", "cas_dsc_tx", "shf_alc_qy", "shf_no",
              "shf_min_qy", "ail_orn_cd", "ail_no", "t"]

# Reference SQL: per mismatched key, how it mismatches and which columns differ.
DIFF_DETAILS_SQL = """
WITH a AS (SELECT ail_loc_cd, count(*) AS n, any_value(row({cols})) AS r FROM shelf_slots GROUP BY 1),
b AS (SELECT ail_loc_cd, count(*) AS n, any_value(row({cols})) AS r FROM slot_replica GROUP BY 1),
j AS (SELECT coalesce(a.ail_loc_cd, b.ail_loc_cd) AS ail_loc_cd, coalesce(a.n, 0) AS n1, coalesce(b.n, 0) AS n2,
             a.r AS ra, b.r AS rb
      FROM a FULL OUTER JOIN b ON a.ail_loc_cd IS NOT DISTINCT FROM b.ail_loc_cd),
k AS (SELECT ail_loc_cd, CASE WHEN n2 = 0 THEN 'missing_in_two' WHEN n1 = 0 THEN 'missing_in_one'
                              WHEN n1 > 1 OR n2 > 1 THEN 'repeated'
                              WHEN ra IS DISTINCT FROM rb THEN 'differs' END AS kind,
             list_sort(list_filter([{diffs}], lambda x: x IS NOT NULL)) AS changed
      FROM j)
SELECT ail_loc_cd, kind, CASE WHEN kind = 'differs' THEN changed ELSE []::VARCHAR[] END AS columns
FROM k WHERE kind IS NOT NULL
""".format(cols=", ".join(_DIFF_COLS),
           diffs=", ".join(f"CASE WHEN struct_extract(ra, {i + 1}) IS DISTINCT FROM struct_extract(rb, {i + 1}) "
                           f"THEN '{c}' END" for i, c in enumerate(_DIFF_COLS)))
