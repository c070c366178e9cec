"""The shelf-location database: its tables, keys and rules, and the 11-field feed record.

Feed lines and shelf messages carry eleven comma-separated fields that map, in
order, to the columns of ``FEED_FIELDS``. The keyed shelf table adds the commit
time ``t``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tablecourier.spec import CheckSpec, ColumnSpec, ForeignKeySpec, IndexSpec, TableSpec

# The eleven feed fields in line order, with their column types.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("store_no", T.LongType()),
    ("com_cd_y", T.LongType()),
    ("con_upc_no_y", T.LongType()),
    ("cas_upc_no", T.LongType()),
    ("cas_dsc_tx", T.StringType()),
    ("shf_alc_qy", T.StringType()),
    ("shf_no", T.LongType()),
    ("shf_min_qy", T.LongType()),
    ("ail_orn_cd", T.StringType()),
    ("ail_no", T.LongType()),
    ("ail_loc_cd", T.StringType()),
]
FEED_COLUMNS = [n for n, _ in FEED_FIELDS]
SHELF_KEY = "ail_loc_cd"
# Data columns of the shelf table (everything but the key and the commit time).
SHELF_DATA_COLUMNS = [n for n in FEED_COLUMNS if n != SHELF_KEY]
SHELF_COLUMNS = [SHELF_KEY] + SHELF_DATA_COLUMNS + ["t"]

SHELF_SCHEMA = T.StructType(
    [T.StructField(SHELF_KEY, T.StringType())]
    + [T.StructField(n, t) for n, t in FEED_FIELDS if n != SHELF_KEY]
    + [T.StructField("t", T.TimestampType())]
)


def _c(name, sql_type, not_null=False, generated=None, stored=False):
    return ColumnSpec(name, sql_type, not_null, generated, stored)


STORES = TableSpec(
    name="stores",
    columns=(
        _c("store_no", "INT64", True),
        _c("store_name", "STRING(MAX)", True),
        _c("banner", "STRING(MAX)"),
        _c("region_cd", "STRING(MAX)"),
        _c("city", "STRING(MAX)"),
        _c("open_date", "DATE"),
        _c("sq_ft", "INT64"),
        _c("is_active", "BOOL"),
        _c("tz", "STRING(MAX)"),
        _c("updated_at", "TIMESTAMP"),
    ),
    primary_key=(("store_no", False),),
)

AISLES = TableSpec(
    name="aisles",
    columns=(
        _c("store_no", "INT64", True),
        _c("ail_no", "INT64", True),
        _c("ail_orn_cd", "STRING(MAX)"),
        _c("category", "STRING(MAX)"),
        _c("length_m", "FLOAT64"),
        _c("has_cooler", "BOOL"),
    ),
    primary_key=(("store_no", False), ("ail_no", False)),
    parent="stores",
    on_delete_cascade=True,
)

PRODUCTS = TableSpec(
    name="products",
    columns=(
        _c("upc", "INT64", True),
        _c("com_cd", "INT64"),
        _c("cas_upc_no", "INT64"),
        _c("cas_dsc_tx", "STRING(256)"),
        _c("pack_qty", "INT64"),
        _c("unit_cost", "NUMERIC"),
        _c("launch_date", "DATE"),
        _c("tags", "ARRAY<STRING(MAX)>"),
        _c("attrs_json", "JSON"),
        _c("thumbnail", "BYTES(MAX)"),
        _c("discontinued", "BOOL"),
        _c("updated_at", "TIMESTAMP"),
    ),
    primary_key=(("upc", False),),
    indexes=(IndexSpec("cas_upc_no", ("cas_upc_no",), unique=True, null_filtered=True),),
    checks=(CheckSpec("chk_pack", "pack_qty > 0"),),
)

SHELF_SLOTS = TableSpec(
    name="shelf_slots",
    columns=(
        _c("ail_loc_cd", "STRING(MAX)"),
        _c("store_no", "INT64"),
        _c("com_cd_y", "INT64"),
        _c("con_upc_no_y", "INT64"),
        _c("cas_upc_no", "INT64"),
        _c("cas_dsc_tx", "STRING(MAX)"),
        _c("shf_alc_qy", "STRING(MAX)"),
        _c("shf_no", "INT64"),
        _c("shf_min_qy", "INT64"),
        _c("ail_orn_cd", "STRING(MAX)"),
        _c("ail_no", "INT64"),
        _c("t", "TIMESTAMP", True),
    ),
    primary_key=(("ail_loc_cd", False),),
    indexes=(IndexSpec("idx_con_upc", ("con_upc_no_y",), unique=False, null_filtered=True),),
    foreign_keys=(
        ForeignKeySpec("fk_slot_aisle", ("store_no", "ail_no"), "aisles", ("store_no", "ail_no")),
        ForeignKeySpec("fk_slot_product", ("con_upc_no_y",), "products", ("upc",)),
    ),
    checks=(CheckSpec("chk_min", "shf_min_qy >= 0"),),
)

SHELF_DATABASE: dict[str, TableSpec] = {
    s.name: s for s in (STORES, AISLES, PRODUCTS, SHELF_SLOTS)
}


def load_database(spark, folder: str, names=None) -> dict:
    """Read the shelf tables from ``folder`` (one ``<name>.parquet`` each)."""
    names = names or list(SHELF_DATABASE)
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}
