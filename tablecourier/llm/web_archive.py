"""Write web captures as WARC archives, and read archives back as one row per capture.

Each capture is a request, a response and a metadata record; the first and last name the
response in their concurrent-to header. A payload seen before is archived once, and later
captures revisit it. Spark's text writer commits the files, with the end of a WARC record
as its line separator.
"""

from __future__ import annotations

import io
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.llm.membership import mark_keys, with_possible

END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def _base32(hex_digest: Column) -> Column:
    """SHA-1 in base 32: each five bytes make eight letters."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(hex_digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), digits, letters)


def _record(kind: str, record_id: Column, date: str, block: Column, mime: str, *headers: Column) -> Column:
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {date}\r\nWARC-Record-ID: "), record_id, *headers,
                    F.lit(f"\r\nContent-Type: {mime}\r\nContent-Length: "), F.octet_length(block).cast("string"),
                    F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every row under ``path``, a new folder.

    Null ``html`` is an empty payload, a null ``url`` an empty address. Of captures with
    equal payloads of ``least_bytes`` or more the least ``page_id`` holds the payload (null
    ids last, one row of a repeated id), the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = session.materialize(pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"), html.alias("html"),
        _base32(F.sha1(html.cast("binary"))).alias("digest"), F.octet_length(html).alias("size"),
        F.expr("uuid()").alias("id")), "captures")
    order = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "id")
    repeated = session.materialize(rows.groupBy("digest").agg(F.min(order)["id"].alias("first_id"), F.count("*").alias("n")).where(
        "n > 1").drop("n"), "repeated-payloads")
    marked = with_possible(rows, mark_keys(repeated, ["digest"]), ["digest"])  # all others stay where they are
    rows = marked.where("not possible").select(*rows.columns, F.col("id").alias("first_id")).union(
        marked.where("possible").join(repeated, "digest", "left").select(*rows.columns, F.coalesce("first_id", "id")))

    urn = lambda c: F.concat(F.lit("<urn:uuid:"), c, F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    response, url = urn(F.col("id")), header("WARC-Target-URI", F.col("url"))
    beside = header("WARC-Concurrent-To", response)
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    host = F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)
    answer = F.when((F.col("id") == F.col("first_id")) | (F.col("size") < least_bytes), _record(
        "response", response, date, F.concat(http, "html"), "application/http; msgtype=response", url, digest)).otherwise(
        _record("revisit", response, date, http, "application/http; msgtype=response", url, digest,
                header("WARC-Profile", F.lit(REVISIT)), header("WARC-Refers-To", urn(F.col("first_id")))))
    asked = _record("request", urn(F.expr("uuid()")), date, F.concat(
        F.lit("GET "), "url", F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)), "application/http; msgtype=request", url, beside)
    about = _record("metadata", urn(F.expr("uuid()")), date, F.concat(
        F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
        "application/warc-fields", url, beside)
    rows.select(F.explode(F.array(asked, answer, about))).write.option("lineSep", END).option(
        "compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The fields of ``RECORDS`` of each record in an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        kind, payload, digest = headers["warc-type"], block, headers.get("warc-payload-digest", "").removeprefix("sha1:")
        size = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(END.encode())
            if kind == "response":
                found = b32encode(sha1(payload).digest()).decode()
                if digest and digest != found:
                    raise ValueError(f"{headers['warc-record-id']}: payload digest {found}, not {digest}")
                digest, size = found, len(payload)
            elif kind == "revisit":
                size = int(_headers(io.BytesIO(head)).get("content-length", 0))
        yield (headers["warc-record-id"], kind, headers.get("warc-target-uri"), headers.get("warc-concurrent-to"),
               headers.get("warc-refers-to"), digest or None, size, payload)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read all records of the archives under ``path``, each file as a stream in one task.

    Without ``with_payload`` only metadata records keep theirs.
    """
    session.ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for uri in (u for b in batches for u in b["path"].to_pylist()):
            system, file = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
            rows, size = [], 0
            with system.open_input_stream(file) as stream:  # unpacks by the file's ending
                for record in parse_records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(record if with_payload or record[1] == "metadata" else (*record[:-1], None))
                    size += len(rows[-1][-1] or b"")
                    if len(rows) >= 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.repartition(max(files.count(), 1), "path").mapInArrow(read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with its ``request``, ``response`` and ``metadata`` record.

    Records belong together that name one response, or are it. A revisit stands as the
    response. A record whose partners are missing makes a row with nulls in their place.
    """
    record = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    pick = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), record), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        pick("request").alias("request"), pick("response", "revisit").alias("response"), pick("metadata").alias("metadata"))


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and tell how each was stored."""
    path = session.scratch_path(spark, "web-archive")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    captures = session.materialize(assemble_captures(read_archives(spark, path, with_payload=False)).select(
        "capture_id", F.when(page != "", page).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), F.col("response.refers_to").alias("refers")), "captures-read")
    originals = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers"), F.col("page_id").alias("refers_to"))
    return captures.join(originals, "refers", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
