"""Plain table definitions: columns, keys, parent, indexes, foreign keys and checks.

A database is a mapping of table name to ``TableSpec`` plus a DataFrame per table.
Names compare case-insensitively, as in the databases these jobs load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# SQL type names and their Spark types (the column types a table may declare).
SQL_TYPES = {
    "BOOL": T.BooleanType(),
    "INT64": T.LongType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "STRING": T.StringType(),
    "BYTES": T.BinaryType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "JSON": T.StringType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    sql_type: str  # e.g. INT64, STRING(MAX), STRING(256), ARRAY<STRING(MAX)>
    not_null: bool = False
    generated: str | None = None  # SQL expression of a generated column
    stored: bool = False

    @property
    def base_type(self) -> str:
        t = self.sql_type.upper()
        if t.startswith("ARRAY<"):
            t = t[6:-1]
        return t.split("(")[0]

    @property
    def is_array(self) -> bool:
        return self.sql_type.upper().startswith("ARRAY<")

    @property
    def size(self) -> int | None:
        t = self.sql_type.upper()
        if "(" in t and "MAX" not in t:
            return int(t[t.index("(") + 1 : t.index(")")])
        return None

    def spark_type(self) -> T.DataType:
        base = SQL_TYPES[self.base_type]
        return T.ArrayType(base, True) if self.is_array else base


@dataclass(frozen=True)
class IndexSpec:
    name: str
    columns: tuple[str, ...]
    unique: bool = False
    null_filtered: bool = False


@dataclass(frozen=True)
class ForeignKeySpec:
    name: str
    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...]


@dataclass(frozen=True)
class CheckSpec:
    name: str
    expression: str  # boolean SQL; a null result passes


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[tuple[str, bool], ...]  # (column, descending)
    parent: str | None = None
    on_delete_cascade: bool = False
    indexes: tuple[IndexSpec, ...] = ()
    foreign_keys: tuple[ForeignKeySpec, ...] = ()
    checks: tuple[CheckSpec, ...] = field(default=())

    @property
    def key_columns(self) -> list[str]:
        return [c for c, _ in self.primary_key]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        raise KeyError(f"table {self.name} has no column {name}")

    def stored_columns(self) -> list[ColumnSpec]:
        """Columns that carry data in exports: all but generated ones."""
        return [c for c in self.columns if c.generated is None]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type(), not c.not_null) for c in self.columns]
        )


def find_table(specs: dict[str, TableSpec], name: str) -> TableSpec:
    for k, v in specs.items():
        if k.lower() == name.lower():
            return v
    raise KeyError(f"unknown table {name}")


def parent_first_order(specs: dict[str, TableSpec]) -> list[str]:
    """Table names ordered so that every parent comes before its children (no depth limit)."""
    done: list[str] = []
    seen: set[str] = set()

    def visit(name: str, path: tuple[str, ...]) -> None:
        if name.lower() in seen:
            return
        if name.lower() in {p.lower() for p in path}:
            raise ValueError(f"parent cycle through {name}")
        spec = find_table(specs, name)
        if spec.parent:
            visit(spec.parent, path + (name,))
        seen.add(name.lower())
        done.append(spec.name)

    for n in sorted(specs):
        visit(n, ())
    return done


def related_closure(specs: dict[str, TableSpec], names: list[str]) -> list[str]:
    """Chosen tables plus, repeatedly, parents and referenced tables; cycles allowed."""
    todo = [find_table(specs, n).name for n in names]
    out: set[str] = set()
    while todo:
        n = todo.pop()
        if n in out:
            continue
        out.add(n)
        spec = find_table(specs, n)
        nxt = [spec.parent] if spec.parent else []
        nxt += [fk.ref_table for fk in spec.foreign_keys]
        for m in nxt:
            todo.append(find_table(specs, m).name)
    return sorted(out)
