"""A database kept in a folder: one Parquet table per name plus its definition as JSON, and views.

This is the load target of the import jobs and the source of exports when tables
live in files. Definitions round-trip through ``spec_to_dict``/``spec_from_dict``.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecourier import session
from tablecourier.spec import CheckSpec, ColumnSpec, ForeignKeySpec, IndexSpec, TableSpec


def spec_to_dict(spec: TableSpec) -> dict:
    return {
        "name": spec.name,
        "columns": [{"name": c.name, "sqlType": c.sql_type, "notNull": c.not_null,
                     "generated": c.generated, "stored": c.stored} for c in spec.columns],
        "primaryKey": [{"column": c, "desc": d} for c, d in spec.primary_key],
        "parent": spec.parent,
        "onDeleteCascade": spec.on_delete_cascade,
        "indexes": [{"name": i.name, "columns": list(i.columns), "unique": i.unique,
                     "nullFiltered": i.null_filtered} for i in spec.indexes],
        "foreignKeys": [{"name": f.name, "columns": list(f.columns), "refTable": f.ref_table,
                         "refColumns": list(f.ref_columns)} for f in spec.foreign_keys],
        "checks": [{"name": c.name, "expression": c.expression} for c in spec.checks],
    }


def spec_from_dict(d: dict) -> TableSpec:
    return TableSpec(
        name=d["name"],
        columns=tuple(ColumnSpec(c["name"], c["sqlType"], bool(c.get("notNull")), c.get("generated"),
                                 bool(c.get("stored"))) for c in d["columns"]),
        primary_key=tuple((k["column"], bool(k["desc"])) for k in d["primaryKey"]),
        parent=d.get("parent"),
        on_delete_cascade=bool(d.get("onDeleteCascade")),
        indexes=tuple(IndexSpec(i["name"], tuple(i["columns"]), bool(i["unique"]), bool(i["nullFiltered"]))
                      for i in d.get("indexes", [])),
        foreign_keys=tuple(ForeignKeySpec(f["name"], tuple(f["columns"]), f["refTable"], tuple(f["refColumns"]))
                           for f in d.get("foreignKeys", [])),
        checks=tuple(CheckSpec(c["name"], c["expression"]) for c in d.get("checks", [])),
    )


class FolderDatabase:
    """Tables under ``root``: ``<name>/v=<n>/`` (Parquet versions, the highest complete
    one is current) and ``_definitions/<name>.json``. A write makes a new version, so
    a table can be rewritten from a read of itself."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def names(self) -> list[str]:
        return [n[:-5] for n in session.list_names(self.spark, f"{self.root}/_definitions")
                if n.endswith(".json")]

    def specs(self) -> dict[str, TableSpec]:
        return {n: self.spec(n) for n in self.names()}

    def spec(self, name: str) -> TableSpec:
        return spec_from_dict(session.read_json(self.spark, f"{self.root}/_definitions/{name}.json"))

    def has(self, name: str) -> bool:
        return name.lower() in {n.lower() for n in self.names()}

    def _versions(self, name: str) -> list[int]:
        out = []
        for n in session.list_names(self.spark, f"{self.root}/{name}"):
            if n.startswith("v=") and session.exists(self.spark, f"{self.root}/{name}/{n}/_SUCCESS"):
                out.append(int(n[2:]))
        return sorted(out)

    def create(self, spec: TableSpec) -> None:
        """Add a table definition (and an empty table) unless the table exists."""
        if self.has(spec.name):
            return
        session.write_text(self.spark, f"{self.root}/_definitions/{spec.name}.json",
                           json.dumps(spec_to_dict(spec), indent=1))
        self.write(spec.name, self.spark.createDataFrame([], spec.schema()))

    def read(self, name: str) -> DataFrame:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/v={versions[-1]:08d}")

    def is_empty(self, name: str) -> bool:
        return self.read(name).isEmpty()

    def write(self, name: str, rows: DataFrame) -> None:
        versions = self._versions(name)
        nxt = versions[-1] + 1 if versions else 0
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/v={nxt:08d}")

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in self.names()}

    def views(self) -> dict[str, str]:
        """The query of each view, in the order in which they were created."""
        made = [session.read_json(self.spark, f"{self.root}/_views/{n}") for n in session.list_names(self.spark, f"{self.root}/_views")]
        return {v["name"]: v["query"] for v in made}

    def create_views(self, queries: dict[str, str]) -> None:
        """Create views, whatever order they are given in; one that exists keeps its definition.

        A view whose query names another one that is still missing waits for it. A query that
        names anything else that does not exist is an error, and so is a cycle.
        """
        made = self.views()
        waiting = {n: q for n, q in queries.items() if n.lower() not in {m.lower() for m in made}}
        taken = {n.lower() for n in self.names()} & {n.lower() for n in waiting}
        if taken:
            raise ValueError(f"{sorted(taken)} are tables already")
        names = self._with_views(made)
        while waiting:
            ready = {}
            for name, query in waiting.items():
                try:
                    names.sql(query).createOrReplaceTempView(name)
                    ready[name] = query
                except AnalysisException as e:
                    if e.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                        raise
                    missing = e
            if not ready:
                raise ValueError(f"views {sorted(waiting)} name tables or views that do not exist") from missing
            for name, query in ready.items():
                session.write_text(self.spark, f"{self.root}/_views/{len(made):06d}.json", json.dumps({"name": name, "query": query}))
                made[name] = waiting.pop(name)

    def query(self, sql: str) -> DataFrame:
        """Run a query over the tables and views, which it names plainly."""
        return self._with_views(self.views()).sql(sql)

    def _with_views(self, queries: dict[str, str]) -> SparkSession:
        """A session of its own, so that names there hide none of the caller's."""
        names = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if key.startswith("spark.sql.") and names.conf.isModifiable(key):
                names.conf.set(key, value)
        own = FolderDatabase(names, self.root)
        for name in own.names():
            own.read(name).createOrReplaceTempView(name)
        for name, query in queries.items():
            names.sql(query).createOrReplaceTempView(name)
        return names
