"""Deletes by key with cascading children and blocking references.

Each root key is one delete. Deleting a row also deletes, recursively, the rows of
child tables declared with ``on_delete_cascade`` (children share the parent's key as
their key prefix). A delete is blocked as a whole when any row of another table
still references one of the rows it would remove through a foreign key (no action),
or when a child table without cascade still has rows under it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecourier.spec import TableSpec, find_table


def _and(conds):
    return reduce(lambda a, b: a & b, conds)


def _affected(db, specs, table: str, roots: DataFrame, root_cols: list[str]):
    """Per table, the rows a delete of ``roots`` reaches, tagged with root key columns."""
    spec = find_table(specs, table)
    pk = spec.key_columns
    tagged = db[spec.name].join(
        roots.select(*[F.col(c).alias(f"_root_{i}") for i, c in enumerate(root_cols)]),
        _and([F.col(c).eqNullSafe(F.col(f"_root_{i}")) for i, c in enumerate(pk)]), "inner")
    reached = {spec.name: tagged}
    blocking_children = []
    frontier = [spec]
    while frontier:
        parent = frontier.pop()
        for child in specs.values():
            if not child.parent or child.parent.lower() != parent.name.lower():
                continue
            ppk = parent.key_columns
            prows = reached[parent.name].select(*ppk, *[c for c in reached[parent.name].columns
                                                        if c.startswith("_root_")])
            prows = prows.select(*[F.col(c).alias(f"_p_{c}") for c in ppk],
                                 *[c for c in prows.columns if c.startswith("_root_")])
            crow = db[child.name].join(prows, _and([F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in ppk]),
                                       "inner").drop(*[f"_p_{c}" for c in ppk])
            if child.on_delete_cascade:
                reached[child.name] = crow
                frontier.append(child)
            else:
                blocking_children.append(crow.select(*[c for c in crow.columns if c.startswith("_root_")]))
    return reached, blocking_children


def delete_with_cascade(db: dict[str, DataFrame], specs: dict[str, TableSpec], table: str,
                        keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``keys`` (columns = the table's key) from ``table``.

    Returns the new database (only reached tables change) and the blocked root keys.
    """
    spec = find_table(specs, table)
    root_cols = spec.key_columns
    roots = keys.select(*root_cols).distinct()
    reached, blockers = _affected(db, specs, table, roots, root_cols)
    rk = [f"_root_{i}" for i in range(len(root_cols))]
    for tname, rows in reached.items():
        for other in specs.values():
            for fk in other.foreign_keys:
                if fk.ref_table.lower() != tname.lower():
                    continue
                refs = db[other.name].where(_and([F.col(c).isNotNull() for c in fk.columns])) \
                    .select(*[F.col(c).alias(f"_fk_{i}") for i, c in enumerate(fk.columns)]).distinct()
                hit = rows.join(refs, _and([F.col(rc) == F.col(f"_fk_{i}")
                                            for i, rc in enumerate(fk.ref_columns)]), "left_semi")
                blockers.append(hit.select(*rk))
    if blockers:
        blocked = reduce(lambda a, b: a.unionByName(b), blockers).distinct()
    else:
        blocked = roots.select(*[F.col(c).alias(r) for c, r in zip(root_cols, rk)]).limit(0)
    go = roots.select(*[F.col(c).alias(r) for c, r in zip(root_cols, rk)]).join(
        blocked, rk, "left_anti")
    new_db = dict(db)
    for tname, rows in reached.items():
        tspec = find_table(specs, tname)
        pk = tspec.key_columns
        gone = rows.join(go, rk, "left_semi").select(*[F.col(c).alias(f"_d_{c}") for c in pk])
        new_db[tname] = db[tname].join(gone, _and([F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in pk]),
                                       "left_anti")
    blocked_keys = blocked.select(*[F.col(r).alias(c) for c, r in zip(root_cols, rk)])
    return new_db, blocked_keys


def in_key_ranges(rows: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Each pair of a text key of ``rows`` and a range that holds it: the key and the columns of ``ranges``.

    A range holds the keys from ``start`` up to but not including ``end``, by code point. All
    of them begin as both ends do, so keys and ranges meet by equal beginnings instead of
    being compared each with each. A null key, and a range with a null end, match nothing.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length("start"), F.lit(1)))
    alike = F.when(F.col("start") < F.col("end"), F.size(F.filter(
        places, lambda i: F.col("start").substr(F.lit(1), i) == F.col("end").substr(F.lit(1), i))))
    ranges = ranges.withColumn("_alike", alike).where("_alike is not null")
    ranges = ranges.withColumn("_begins", F.col("start").substr(F.lit(1), F.col("_alike")))
    lengths = sorted(r[0] for r in ranges.select("_alike").distinct().collect())  # at most one per character of a key
    if not lengths:
        return rows.select(key).limit(0).join(ranges.drop("_alike", "_begins"), F.lit(False))
    begins = F.array(*[F.struct(F.lit(n).alias("n"), F.substring(key, 1, n).alias("b")) for n in lengths])
    keys = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.explode(begins).alias("_at"))
    met = keys.join(ranges, (F.col("_at.n") == F.col("_alike")) & (F.col("_at.b") == F.col("_begins")))
    held = met.where((F.col("_key") >= F.col("start")) & (F.col("_key") < F.col("end")))
    return held.select(F.col("_key").alias(key), *[c for c in ranges.columns if c not in ("_alike", "_begins")])


def delete_key_ranges(rows: DataFrame, ranges: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` without those in any range, and ``ranges`` with ``deleted``, the number of rows each one holds."""
    held = in_key_ranges(rows, ranges, key)
    counts = held.groupBy("start", "end").agg(F.count("*").alias("deleted"))
    counted = ranges.join(counts, ["start", "end"], "left").select(*ranges.columns, F.coalesce("deleted", F.lit(0)).alias("deleted"))
    return rows.join(held.select(key).distinct(), key, "left_anti").select(*rows.columns), counted
