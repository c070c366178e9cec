"""tablecourier: load, convert, check and export keyed tables and message streams on Spark.

Every job is a DataFrame program: sources produce lazy DataFrames, functions are
Column expressions, operators are DataFrame -> DataFrame transforms, plans chain
them into whole jobs (database export/import, CSV import/export), streaming wires
the same transforms into Structured Streaming queries, and sinks persist results.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]
