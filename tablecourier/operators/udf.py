"""User functions over text columns: plain, failsafe, and external-script flat maps.

Functions are Python callables loaded by name from script files that are shipped to
the executors with ``SparkContext.addFile``; each Python worker loads a script once.
Rows move to Python in Arrow batches. A failsafe function's result is computed once
per row (the caller persists before splitting successes from failures).
"""

from __future__ import annotations

import os
import runpy
import subprocess
import sys
import traceback

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session

_LOADED: dict[tuple[str, str], object] = {}


def _resolve(path: str) -> str:
    if os.path.exists(path):
        return path
    return SparkFiles.get(os.path.basename(path))


def load_function(path: str, name: str):
    """Load ``name`` from the Python script at ``path`` (cached per process)."""
    key = (path, name)
    if key not in _LOADED:
        namespace = runpy.run_path(_resolve(path))
        if name not in namespace:
            raise KeyError(f"script {path} defines no function {name}")
        _LOADED[key] = namespace[name]
    return _LOADED[key]


_FILES: set[tuple[str, str]] = set()


def ship(df: DataFrame, path: str) -> None:
    """Send the script file (and this package) to the executors once per application."""
    spark = df.sparkSession
    session.ship_package(spark)
    key = (spark.sparkContext.applicationId, path)
    if key not in _FILES:
        spark.sparkContext.addFile(path)
        _FILES.add(key)


def _writable(text: str) -> str:
    """The text with halves of character pairs, which UTF-8 cannot hold, as escapes (those of JSON)."""
    return text.encode("utf-8", "backslashreplace").decode("utf-8")


def text_udf(df: DataFrame, column: str, script: str | None, function: str | None,
             out: str | None = None) -> DataFrame:
    """Apply a text -> text function; rows whose result is null or empty are dropped.

    With no function, rows with a non-empty value pass unchanged. A result that is not
    text fails the job.
    """
    out = out or column
    if not script or not function:
        return df.where(F.col(column).isNotNull() & (F.length(column) > 0)).withColumn(out, F.col(column))
    ship(df, script)

    @F.pandas_udf(T.StringType())
    def call(s: pd.Series) -> pd.Series:
        fn = load_function(script, function)

        def one(x):
            if x is None:
                return None
            r = fn(x)
            if r is not None and not isinstance(r, str):
                raise TypeError(f"{function} returned {type(r).__name__}, not text")
            return r if r is None else _writable(r)

        return s.map(one)

    res = df.withColumn(out, call.asNondeterministic()(F.col(column)))  # a filter on the result must not run it again
    return res.where(F.col(out).isNotNull() & (F.length(out) > 0))


FAILSAFE_TYPE = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("stacktrace", T.StringType()),
])


def failsafe_udf(df: DataFrame, column: str, script: str, function: str) -> DataFrame:
    """Apply a function that may throw; adds ``outcome`` (ok, dropped, failed), ``result``,
    ``error_message`` and ``stacktrace``. Every row is accounted for exactly once, and the
    function runs once per row, even if the result is filtered."""
    ship(df, script)

    @F.pandas_udf(FAILSAFE_TYPE)
    def call(s: pd.Series) -> pd.DataFrame:
        fn = load_function(script, function)
        res, err, st = [], [], []
        for x in s:
            try:
                r = fn(x)
                if r is not None and not isinstance(r, str):
                    raise TypeError(f"{function} returned {type(r).__name__}, not text")
                res.append(r if r is None else _writable(r))
                err.append(None)
                st.append(None)
            except Exception as e:
                res.append(None)
                err.append(_writable(f"{type(e).__name__}: {e}"))
                st.append(_writable(traceback.format_exc()))
        return pd.DataFrame({"result": res, "error_message": err, "stacktrace": st})

    r = df.withColumn("_fs", call.asNondeterministic()(F.col(column)))
    return r.select(
        *[c for c in df.columns],
        F.when(F.col("_fs.error_message").isNotNull(), "failed")
        .when(F.col("_fs.result").isNull(), "dropped").otherwise("ok").alias("outcome"),
        F.col("_fs.result").alias("result"), F.col("_fs.error_message").alias("error_message"),
        F.col("_fs.stacktrace").alias("stacktrace"))


SCRIPT_OUTPUT = T.StructType([
    T.StructField("_key", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
])


def script_flat_map(df: DataFrame, column: str, script: str | None, id_column: str,
                    timeout_seconds: float = 60) -> DataFrame:
    """Feed each row's text to an external script; each printed line becomes a row.

    One script process runs per Arrow batch. The script reads JSON lines
    ``{"id": key, "line": text}`` from stdin and prints JSON lines
    ``{"id": key, "out": text}`` (zero or more per input, in order) or
    ``{"id": key, "error": text}``. A non-zero exit fails the job, and so does a process that
    takes more than ``timeout_seconds`` per line it was given. Returns
    ``id_column``, ``position``, ``line`` and ``error`` (set, with null line, for
    inputs the script rejected). With no script, rows pass through at position 0.
    """
    if not script:
        return df.select(F.col(id_column), F.lit(0).alias("position"), F.col(column).alias("line"),
                         F.lit(None).cast("string").alias("error"))
    ship(df, script)
    keyed = df.select(F.col(id_column).cast("string").alias("_key"), F.col(column).alias("_text"))

    def run(batches):
        import json as _json

        path = _resolve(script)
        for b in batches:
            if b.empty:
                continue
            payload = "".join(_json.dumps({"id": k, "line": t}) + "\n"
                              for k, t in zip(b["_key"], b["_text"]))
            proc = subprocess.run([sys.executable, path], input=payload.encode("utf-8"),
                                  capture_output=True, timeout=timeout_seconds * len(b))
            if proc.returncode != 0:
                raise RuntimeError(f"transform script exited with {proc.returncode}: "
                                   f"{proc.stderr.decode('utf-8', 'replace')[-2000:]}")
            keys, pos, lines, errs = [], [], [], []
            seen: dict[str, int] = {}
            for raw in proc.stdout.decode("utf-8").split("\n"):
                if not raw.strip():
                    continue
                rec = _json.loads(raw)
                k = rec["id"]
                if "error" in rec:
                    keys.append(k), pos.append(None), lines.append(None), errs.append(_writable(rec["error"]))
                    continue
                n = seen.get(k, 0)
                seen[k] = n + 1
                keys.append(k), pos.append(n), lines.append(_writable(rec["out"])), errs.append(None)
            yield pd.DataFrame({"_key": pd.Series(keys, dtype="object"),
                                "position": pd.Series(pos, dtype="Int32"),
                                "line": pd.Series(lines, dtype="object"),
                                "error": pd.Series(errs, dtype="object")})

    out = keyed.mapInPandas(run, SCRIPT_OUTPUT)
    return out.withColumnRenamed("_key", id_column)
