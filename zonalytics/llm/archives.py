"""Conversion of legacy ARC web archives into WARC archives.

An ARC file opens with a version block whose last line names the fields of
every later header line, so version 1 and 2 records are read by the same rule
and cut by their declared lengths.  The converter synthesises what WARC wants
and ARC lacks: record ids, ISO timestamps, record types and payload digests.
Captures with the payload of another one become revisits of it.

Spark reads, shuffles and writes the archives, so any storage that Spark
reaches will do.  Files hold whole records and may be compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
RECORDS_PER_FILE = 2_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "uri string, ip string, date string, mime string, head binary, payload binary, payload_bytes long, payload_digest string, record_id string"
RECORD = "record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes long, refers_to string, refers_to_uri string, payload binary"


def opened(content: bytes) -> io.BufferedReader:
    """The archive as a stream, unpacked when it is compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its blank line) and payload; a block that is not an HTTP
    response is all payload."""
    if block.startswith(b"HTTP/") and (end := block.find(b"\r\n\r\n")) >= 0:
        return block[: end + 4], block[end + 4 :]
    return b"", block


def arc_records(content: bytes) -> Iterator[dict]:
    """The captures of one ARC file.  A header line with another number of
    fields than the version block names, or a record cut short, ends the file
    with an error instead of shifting all that follows."""
    stream = opened(content)
    first = stream.readline().split()
    if not first:
        return
    fields = stream.read(int(first[-1])).splitlines()[1].decode().lower().split()
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if len(values) != len(fields):
            raise ValueError(f"ARC header with {len(values)} fields instead of {len(fields)}: {line[:200]!r}")
        header = dict(zip(fields, values, strict=True))
        block = stream.read(size := int(header["archive-length"]))
        if len(block) != size:
            raise ValueError(f"ARC record of {header['url']} ends after {len(block)} of {size} bytes")
        head, payload = split_http(block)
        date = header["archive-date"].ljust(14, "0")
        date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
        mark = digest(payload)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {date} {mark}")
        yield {"uri": header["url"], "ip": header["ip-address"], "date": date, "mime": header["content-type"], "head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": mark, "record_id": f"<urn:uuid:{name}>"}


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file."""
    stream = opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            header[name.lower()] = value.strip()
        _, payload = split_http(stream.read(int(header["content-length"])))
        yield {
            "record_id": header["warc-record-id"], "record_type": header["warc-type"], "uri": header["warc-target-uri"], "date": header["warc-date"],
            "payload_digest": header["warc-payload-digest"].removeprefix("sha1:"), "payload_bytes": int(header["warc-payload-length"]),
            "refers_to": header.get("warc-refers-to"), "refers_to_uri": header.get("warc-refers-to-target-uri"), "payload": payload,
        }


def _read(spark: SparkSession, path: str, reader, schema: str) -> DataFrame:
    arrow = spark.createDataFrame([], schema).toArrow().schema

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in reader(content.as_py()):
                    rows.append(row)
                    size += len(row["payload"])
                    if size >= BATCH_BYTES or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("content").mapInArrow(mapped, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the ARC files under ``path``."""
    return _read(spark, path, arc_records, CAPTURE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record in the WARC files under ``path``.  A revisit has no
    payload of its own, but the length and digest of the one it repeats."""
    return _read(spark, path, warc_records, RECORD)


def _field(name: str, value: Column) -> Column:
    """A header line, left out where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_warc(captures: DataFrame, path: str, first: Column) -> None:
    """Writes ``captures`` (as ``read_arc`` gives them) as WARC records.  Of
    captures with equal payloads the one with the smallest ``first`` keeps it;
    the others become revisits.  Ties go to the smallest record id."""
    order = F.struct(first.alias("first"), "record_id", "uri", "date")
    originals = captures.groupBy("payload_digest", "payload_bytes").agg(F.min(order).alias("original"))
    both = captures.withColumn("order", order).join(originals, ["payload_digest", "payload_bytes"])
    revisit = ~F.col("order").eqNullSafe(F.col("original"))
    refers = lambda field: F.when(revisit, F.col("original")[field])
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("uri")),
        _field("WARC-IP-Address", F.col("ip")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Payload-Length", F.col("payload_bytes")),
        _field("WARC-Profile", F.when(revisit, IDENTICAL)),
        _field("WARC-Refers-To", refers("record_id")),
        _field("WARC-Refers-To-Target-URI", refers("uri")),
        _field("WARC-Refers-To-Date", refers("date")),
        _field("Content-Type", F.when(F.length("head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        _field("Content-Length", F.length(block)),
        F.lit("\r\n"),
    )
    # The text writer writes bytes as they are; its line end is what ends a WARC record.
    records = both.select(F.concat(head.cast("binary"), block).cast("string").alias("record"))
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, first: Column | None = None) -> DataFrame:
    """Converts the ARC files under ``arc_path`` and returns the records read
    back from ``warc_path``.  By default the earliest capture keeps its payload."""
    write_warc(read_arc(spark, arc_path), warc_path, F.col("date") if first is None else first)
    return read_warc(spark, warc_path)
