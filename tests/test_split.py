"""The shelf database split into one database per region."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.plans import split
from tablecourier.plans.database import FolderDatabase
from tablecourier.plans.imports import import_database
from tablecourier.shelf import SHELF_DATABASE, load_database

from .compare import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rows_go_to_their_region(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(split.split_by_region_job(spark, folder), folder, split.SPLIT_BY_REGION_SQL)


def test_merged_databases_equal_the_source(spark, sf0001):
    tables = load_database(spark, sf0001)
    # a region whose name differs only by a blank, an empty name, and a store without a region
    names = F.when(F.col("store_no") % 4 == 0, "NE ").when(F.col("store_no") % 4 == 1, "").when(F.col("store_no") % 4 == 2, "NE")
    tables["stores"] = session.materialize(tables["stores"].withColumn("region_cd", names), "renamed")
    folders = split.split_by_region(spark, tables, session.scratch_path(spark, "split-test"))
    regions = {r[0] for r in tables["stores"].select("region_cd").distinct().collect()}
    assert set(folders.values()) == regions | {None} and len(folders) == len(regions | {None})
    copies = []
    for folder in folders:
        copies.append(FolderDatabase(spark, session.scratch_path(spark, "region")))
        import_database(spark, folder, copies[-1])
    for name, spec in SHELF_DATABASE.items():
        merged = reduce(DataFrame.union, [c.read(name).select(*spec.column_names) for c in copies])
        got, want = spark_rows(merged), spark_rows(tables[name].select(*spec.column_names))
        assert set(got) == set(want) and (name == "products" or got == want)
