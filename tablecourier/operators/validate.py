"""Constraint checks and copy comparison over a database of DataFrames.

All checks run after every table is loaded, so load order and reference cycles do
not matter. Each is a join or aggregation on the constraint's columns; nothing is
collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecourier.spec import TableSpec, find_table


def key_text(cols: list[str]) -> Column:
    """A key as text: one part as its decimal text (null stays null), parts joined by ','."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _null_safe_on(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)])


def _plain_on(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(left, right)])


def check_references(db: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Rows whose parent row or foreign-key target is missing.

    Parent keys match null-safely; a foreign key with any null part is exempt. Rule
    names are ``parent_<parent table singular>`` style names given by the spec:
    ``parent_<parent>`` for parents and the foreign key's own name otherwise.
    """
    out = []
    for name, spec in specs.items():
        rows = db[name]
        pk = spec.key_columns
        if spec.parent:
            parent = find_table(specs, spec.parent)
            pcols = parent.key_columns
            ref = db[parent.name].select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(pcols)])
            bad = rows.join(ref, _null_safe_on(pcols, [f"_r{i}" for i in range(len(pcols))]),
                            "left_anti")
            out.append(bad.select(F.lit(name).alias("table_name"),
                                  F.lit(parent_rule_name(parent.name)).alias("rule"),
                                  key_text(pk).alias("row_key")))
        for fk in spec.foreign_keys:
            target = find_table(specs, fk.ref_table)
            ref = db[target.name].select(
                *[F.col(c).alias(f"_r{i}") for i, c in enumerate(fk.ref_columns)])
            live = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns]))
            bad = live.join(ref, _plain_on(list(fk.columns), [f"_r{i}" for i in range(len(fk.columns))]),
                            "left_anti")
            out.append(bad.select(F.lit(name).alias("table_name"), F.lit(fk.name).alias("rule"),
                                  key_text(pk).alias("row_key")))
    return _union(out, "table_name string, rule string, row_key string", db)


def parent_rule_name(parent_table: str) -> str:
    """Rule name for a missing parent row: ``parent_`` plus the parent in the singular."""
    singular = parent_table[:-1] if parent_table.endswith("s") else parent_table
    return f"parent_{singular}"


def check_unique(db: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Repeated primary keys (nulls equal) and repeated unique-index keys.

    Rows with a null part are skipped for null-filtered indexes.
    """
    out = []
    for name, spec in specs.items():
        checks = [("primary_key", spec.key_columns, False)]
        checks += [(ix.name, list(ix.columns), ix.null_filtered) for ix in spec.indexes if ix.unique]
        for index_name, cols, null_filtered in checks:
            rows = db[name]
            if null_filtered:
                rows = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            rep = rows.groupBy(*cols).agg(F.count("*").alias("copies")).where("copies > 1")
            out.append(rep.select(F.lit(name).alias("table_name"), F.lit(index_name).alias("index_name"),
                                  key_text(cols).alias("key_text"), "copies"))
    return _union(out, "table_name string, index_name string, key_text string, copies bigint", db)


@dataclass(frozen=True)
class RowRule:
    """A per-row rule: ``holds`` is SQL that must not be false (null passes)."""

    name: str
    table: str
    holds: str


def rules_from_spec(specs: dict[str, TableSpec]) -> list[RowRule]:
    """NOT NULL, size and CHECK rules a spec declares, with generated names."""
    rules = []
    for name, spec in specs.items():
        for c in spec.columns:
            if c.not_null:
                rules.append(RowRule(f"nn_{name}_{c.name}", name, f"`{c.name}` IS NOT NULL"))
            if c.size is not None and c.base_type in ("STRING", "BYTES"):
                fn = "char_length" if c.base_type == "STRING" else "octet_length"
                rules.append(RowRule(f"size_{name}_{c.name}", name, f"{fn}(`{c.name}`) <= {c.size}"))
        for chk in spec.checks:
            rules.append(RowRule(chk.name, name, chk.expression))
    return rules


def check_rows(db: dict[str, DataFrame], specs: dict[str, TableSpec], rules: list[RowRule]
               ) -> DataFrame:
    """Rows breaking at least one rule, with the sorted names of the rules they break."""
    out = []
    for table in sorted({r.table for r in rules}):
        spec = find_table(specs, table)
        mine = [r for r in rules if r.table == table]
        broken = F.array_sort(F.array_compact(F.array(*[
            F.when(F.coalesce(~F.expr(r.holds), F.lit(False)), F.lit(r.name)) for r in mine])))
        rows = db[spec.name].select(F.lit(spec.name).alias("table_name"),
                                    key_text(spec.key_columns).alias("row_key"),
                                    broken.alias("broken"))
        out.append(rows.where(F.size("broken") > 0))
    return _union(out, "table_name string, row_key string, broken array<string>", db)


def diff_tables(one: DataFrame, two: DataFrame, key: list[str]) -> DataFrame:
    """Per key, whether the copies mismatch: unless each side has exactly one row and the
    rows are equal (nulls equal, text exact). One aggregation over both sides."""
    cols = [c for c in one.columns]
    both = one.select(*cols, F.lit(1).alias("_side")).unionByName(
        two.select(*cols, F.lit(2).alias("_side")))
    row = F.struct(*[F.col(c) for c in cols if c not in key])
    g = both.groupBy(*key).agg(
        F.count_if(F.col("_side") == 1).alias("_n1"), F.count_if(F.col("_side") == 2).alias("_n2"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = (F.col("_n1") == 1) & (F.col("_n2") == 1) & (F.col("_lo") == F.col("_hi"))
    return g.select(*key, (~same).alias("mismatch"))


def count_mismatches(one: DataFrame, two: DataFrame, key: list[str], table_name: str) -> DataFrame:
    d = diff_tables(one, two, key)
    return d.agg(F.count_if("mismatch").alias("mismatches")).select(
        F.lit(table_name).alias("table_name"), F.col("mismatches").cast("bigint"))


def _union(parts: list[DataFrame], schema: str, db: dict[str, DataFrame]) -> DataFrame:
    if not parts:
        spark = next(iter(db.values())).sparkSession
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def diff_details(one: DataFrame, two: DataFrame, key: list[str]) -> DataFrame:
    """Per mismatched key: ``kind`` (missing_in_two, missing_in_one, repeated, differs) and,
    for ``differs``, the sorted names of the columns whose values differ. One aggregation
    over both copies; nulls equal nulls."""
    cols = [c for c in one.columns if c not in key]
    both = one.select(*key, *cols, F.lit(1).alias("_side")).unionByName(
        two.select(*key, *cols, F.lit(2).alias("_side")))
    row = F.struct(*[F.col(c) for c in cols])
    g = both.groupBy(*key).agg(
        F.count_if(F.col("_side") == 1).alias("_n1"), F.count_if(F.col("_side") == 2).alias("_n2"),
        F.first(F.when(F.col("_side") == 1, row), ignorenulls=True).alias("_a"),
        F.first(F.when(F.col("_side") == 2, row), ignorenulls=True).alias("_b"))
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in cols])))
    kind = (F.when(F.col("_n2") == 0, "missing_in_two").when(F.col("_n1") == 0, "missing_in_one")
            .when((F.col("_n1") > 1) | (F.col("_n2") > 1), "repeated")
            .when(F.size(changed) > 0, "differs"))
    out = g.select(*key, kind.alias("kind"),
                   F.when(kind == "differs", changed).otherwise(F.array().cast("array<string>")).alias("columns"))
    return out.where(F.col("kind").isNotNull())
