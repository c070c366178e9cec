"""Text sources: lines of files, with their file, arrival time and order.

Spark's text reader already splits on LF, CR or CRLF (or a custom separator) and
drops a UTF-8 byte-order mark at the very start of a file, keeping one that
opens any later line. ``_block`` and ``_row`` together sort the lines of one file in file order: the byte
offset of the split, then a row id taken in the scan stage before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecourier import session


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``arrived_at`` (file modification time) and ``_block``."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_row``, a row id in scan order.

    Apply it before any shuffle (for a stream: inside ``foreachBatch``) so that
    rows of one file split keep their file order.
    """
    return df.withColumn("_row", F.monotonically_increasing_id())


def with_line_order(df: DataFrame) -> DataFrame:
    """File columns plus the row id for a batch text scan."""
    return with_row_order(with_file_columns(df))


def text_scan(spark: SparkSession, pattern: str, line_sep: str | None = None) -> DataFrame:
    """Lines of every file matching ``pattern``, with file path, arrival time and order."""
    reader = spark.read.format("text")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return with_line_order(reader.load(pattern))


def file_stream_scan(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None,
                     line_sep: str | None = None) -> DataFrame:
    """The lines of each new file under ``pattern``, read once per file by a stream.

    Rows carry file columns but no ``_row``; add it per micro-batch with
    ``with_row_order``.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return with_file_columns(reader.load(pattern))


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each file: lowest order key in the split starting at byte 0."""
    return (
        lines.where(F.col("_block") == 0)
        .groupBy(F.col("file_path").alias("_first_path"))
        .agg(F.min("_row").alias("_first_row"))
    )


def skip_first_line(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file, whatever it holds."""
    first = first_lines(lines)
    return lines.join(
        first,
        (F.col("file_path") == F.col("_first_path"))
        & (F.col("_block") == 0)
        & (F.col("_row") == F.col("_first_row")),
        "left_anti",
    )


def quoted_records(spark: SparkSession, pattern: str | list[str], quote: str = '"', escape: str | None = None) -> DataFrame:
    """Records of delimited files whose quoted cells may hold line breaks, as one ``value`` each.

    A line belongs to the record before it if an odd number of quotes stands before it in
    its file. Quotes are counted per split of the file and carried from split to split, so
    a large file is still read by many tasks. A quote in an unquoted cell must be escaped.
    """
    lines = session.materialize(with_line_order(spark.read.text(pattern, lineSep="\n")), "text-lines")
    text = F.col("line") if escape is None else F.replace(F.replace("line", F.lit(escape * 2), F.lit("")), F.lit(escape + quote), F.lit(""))
    lines = lines.withColumn("_quotes", F.length(text) - F.length(F.replace(text, F.lit(quote), F.lit(""))))
    split = Window.partitionBy("file_path", "_block").orderBy("_row")
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = lines.groupBy("file_path", "_block").agg(F.sum("_quotes").alias("_n"))
    sums = sums.select("file_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carried"))
    before = F.coalesce(F.sum("_quotes").over(split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("_before", before).join(sums, ["file_path", "_block"])
    lines = lines.withColumn("_start", F.when((F.col("_before") + F.col("_carried")) % 2 == 0, F.col("_row")))
    lines = lines.withColumn("_record", F.max("_start").over(split))
    last = lines.groupBy("file_path", "_block").agg(F.max("_start").alias("_last"))
    last = last.select("file_path", "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_open"))
    records = lines.join(last, ["file_path", "_block"]).groupBy("file_path", F.coalesce("_record", "_open")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_block", "_row", "line"))), lambda x: x["line"]), "\n").alias("value"))
    return records.select(F.regexp_replace("value", "\r\\z", "").alias("value"))
