"""Jobs over landed feed lines: parse rejects, CSV dialect parse, word counts, the one-shot
strict loader and the file-to-topic stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecourier.functions.delimited import lenient_parse, strict_parse
from tablecourier.functions.text import drop_bom, java_trim
from tablecourier.operators.text_rows import parse_text_rows
from tablecourier.shelf import FEED_COLUMNS, SHELF_COLUMNS, SHELF_KEY, SHELF_SLOTS
from tablecourier.sinks.keyed_append import first_per_key
from tablecourier.sources.text import file_stream_scan, skip_first_line, text_scan


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/feed_lines.parquet")


def feed_parse_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line the lenient loader drops, with the first failing field (1-based)."""
    lines = _feed(spark, folder).withColumn(
        "_text", F.when(F.col("line_no") == 1, drop_bom(F.col("line"))).otherwise(F.col("line")))
    parsed = lenient_parse(lines, "_text")
    return parsed.where(F.col("_fail").isNotNull()).select(
        "file_path", "line_no", "line", F.col("_fail").cast("int").alias("field"))


def write_rejects(spark: SparkSession, folder: str, dead_letter_table: str) -> None:
    """Append the dropped feed lines to a dead-letter table."""
    feed_parse_rejects_job(spark, folder).write.mode("append").parquet(dead_letter_table)


FEED_SPECS = [SHELF_SLOTS.column(c) for c in FEED_COLUMNS]


def parse_csv_dialect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines parsed with the CSV import dialect into the eleven typed shelf columns."""
    return parse_text_rows(_feed(spark, folder), "line", FEED_SPECS, ",", '"', True, None,
                           keep=["file_path", "line_no"])


def word_counts(lines: DataFrame, line: str = "line") -> tuple[DataFrame, Observation]:
    """Occurrences of each word (maximal run of Unicode letters, case kept) over all lines,
    and an observation ``empty_lines`` of lines that are empty after trimming blanks."""
    obs = Observation("word_count")
    observed = lines.observe(obs, F.count_if(java_trim(F.col(line)) == "").alias("empty_lines"))
    words = observed.select(F.explode(F.regexp_extract_all(F.col(line), F.lit(r"\p{L}+"), 0)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count")), obs


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences across all feed lines."""
    return word_counts(_feed(spark, folder))[0]


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM feed_lines)
GROUP BY word
"""


def load_files_to_table(spark: SparkSession, input_pattern: str, shelf: DataFrame,
                        commit_time: dt.datetime, fail_fast: bool = True
                        ) -> tuple[DataFrame, DataFrame]:
    """Read feed files once, skip each file's first line, parse strictly, insert new rows.

    A line fails when it does not parse, when its key is already in ``shelf``, or when an
    earlier line (arrival time, file path, line order) inserted the key. Returns
    (inserted rows with ``t`` = commit time, failed lines with reasons); in fail-fast
    mode the first failure raises instead.
    """
    lines = skip_first_line(text_scan(spark, input_pattern))
    parsed = strict_parse(lines, "line")
    have = shelf.select(F.col(SHELF_KEY).alias("_k")).distinct().withColumn("_in", F.lit(True))
    parsed = parsed.join(have, F.col(SHELF_KEY).eqNullSafe(F.col("_k")), "left").drop("_k")
    ok = parsed.where(F.col("_error").isNull() & F.col("_in").isNull())
    won, later = first_per_key(ok.select("file_path", "arrived_at", "_block", "_row", "line", *FEED_COLUMNS),
                               [SHELF_KEY], ["arrived_at", "file_path", "_block", "_row"],
                               ["file_path", "_block", "_row"])
    failed = parsed.where(F.col("_error").isNotNull() | F.col("_in").isNotNull()).select(
        "file_path", "arrived_at", "_block", "_row", "line",
        F.coalesce(F.col("_error"), F.lit("key_exists")).alias("reason")).unionByName(
        later.select("file_path", "arrived_at", "_block", "_row", "line",
                     F.lit("key_inserted_earlier").alias("reason")))
    if fail_fast:
        first = failed.orderBy("arrived_at", "file_path", "_block", "_row").limit(1).collect()
        if first:
            r = first[0]
            raise RuntimeError(f"line of {r.file_path} failed ({r.reason}): {r.line[:200]!r}")
    inserted = won.withColumn("t", F.lit(commit_time).cast("timestamp")).select(*SHELF_COLUMNS)
    return inserted, failed.drop("_block", "_row")


def stream_files_to_topic(spark: SparkSession, input_pattern: str, topic: str, checkpoint: str,
                          available_now: bool = False, poll_interval: str = "10 seconds"):
    """Publish one text message per line of every new file (exactly once per file).

    The topic is a folder of Parquet message files written by the streaming file sink,
    whose log makes every batch appear once even after a restart.
    """
    lines = file_stream_scan(spark, input_pattern)
    msgs = lines.select(F.col("line").alias("payload"), F.current_timestamp().alias("publish_time"))
    w = msgs.writeStream.format("parquet").option("path", topic).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=poll_interval)
    return w.start()


def reject_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped feed lines per file and failing field: where feeds break, and how often."""
    rejects = feed_parse_rejects_job(spark, folder)
    names = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    return rejects.groupBy("file_path", "field").agg(F.count("*").alias("lines")).select(
        "file_path", "field", F.element_at(names, F.col("field")).alias("column"), "lines")


def _feed_parse_rejects_sql() -> str:
    from tablecourier.functions.text import ASCII_VALUES, NON_ASCII_DIGITS

    checks = []
    for i in range(1, 12):
        missing = f"{i} > n"
        if i in (1, 2, 3, 4, 7, 8, 10):
            bad = (f"{missing} OR NOT coalesce(regexp_full_match(tr[{i}], '[+-]?[0-9]+') "
                   f"AND TRY_CAST(tr[{i}] AS BIGINT) IS NOT NULL, false)")
        else:
            bad = missing
        checks.append(f"CASE WHEN {bad} THEN {i} END")
    return f"""
WITH l AS (
  SELECT file_path, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
  FROM feed_lines
), p AS (
  SELECT file_path, line_no, line, string_split(regexp_replace(t, ',+$', ''), ',') AS parts FROM l
), f AS (
  SELECT file_path, line_no, line, len(parts) AS n,
         list_transform(parts, lambda x: translate(regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                                    '{NON_ASCII_DIGITS}', '{ASCII_VALUES}')) AS tr
  FROM p
), v AS (
  SELECT file_path, line_no, line, coalesce({", ".join(checks)}) AS field FROM f
)
SELECT file_path, line_no, line, field::INTEGER AS field FROM v WHERE field IS NOT NULL
"""


# Reference SQL for the lenient feed rules: lines dropped and their first failing field.
FEED_PARSE_REJECTS_SQL = _feed_parse_rejects_sql()

# Reference SQL: dropped lines per file and failing field.
REJECT_SUMMARY_SQL = f"""
WITH r AS ({FEED_PARSE_REJECTS_SQL})
SELECT file_path, field, {[c for c in FEED_COLUMNS]}[field] AS "column", count(*) AS lines
FROM r GROUP BY file_path, field
"""
