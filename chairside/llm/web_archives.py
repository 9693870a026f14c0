"""Conversion of ARC archives, the legacy format of web crawls, to WARC.

An ARC file opens with a version block that names the fields of its record
headers: five in version 1, ten in version 2.  Each record is one header line,
as many bytes as the line declares, and a line feed.  The converter reads records
by these declared lengths and makes up what WARC needs beyond them: record ids,
ISO timestamps, record types and payload digests.  A payload that an earlier record
holds already becomes a revisit, which refers to that record instead of repeating
it.

Archives come and go as Spark's ``binaryFile`` rows and text files, so any store
that Spark reads will do.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.session import checkpoint_dir

RECORDS_PER_FILE = 20_000
BATCH_BYTES = 8 << 20
RECORD = "record_id string, uri string, ip string, date string, http string, payload binary, n_bytes long, digest string"
ENTRY = "record_id string, type string, uri string, date string, http string, payload binary, n_bytes long, digest string, refers_to string"


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def _batched(records: Iterator[tuple], payload: int, schema: str) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for record in records:
        rows.append(record)
        held += len(record[payload] or b"")
        if held > BATCH_BYTES or len(rows) == 5000:
            yield _table(rows, schema)
            rows, held = [], 0
    if rows:
        yield _table(rows, schema)


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response with its closing empty line, and the payload; other blocks are all payload."""
    if block.startswith(b"HTTP/"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        if gap:
            return head + gap, payload
    return b"", block


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def read_arc(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, in the order of ``RECORD``; fails on a file that ends within a record."""
    file = _opened(content)
    opening = file.readline()
    body = file.read(int(opening.rsplit(b" ", 1)[1]))
    fields = body.split(b"\n")[1].decode().lower().split(" ")
    file.read(1)
    number = 0
    while line := file.readline():
        if not line.strip():
            continue
        # A URL may hold spaces; the other fields do not.
        values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        length = int(values["archive-length"])
        block = file.read(length)
        if len(block) != length:
            raise ValueError(f"{name} ends within record {number}")
        head, payload = _split_http(block)
        day = values["archive-date"].ljust(14, "0")
        date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
        seed = sha1(f"{name}\n{number}\n{values['url']}\n{day}".encode()).digest()
        yield (
            f"urn:uuid:{UUID(bytes=seed[:16], version=5)}", values["url"], values["ip-address"], date,
            head.decode("latin-1"), payload, len(payload), digest_of(payload),
        )
        number += 1


def convert(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as rows with ``path`` and ``content``, as ``binaryFile`` reads them.

    Empty files have no records; null ones neither.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                if content.is_valid and len(content.as_buffer()):
                    yield from _batched(read_arc(name or "", content.as_py()), 5, RECORD)

    return archives.select("path", "content").mapInArrow(records, RECORD)


def revisits(records: DataFrame, order: Column) -> DataFrame:
    """``record_id``, and the id of the record that holds the payload first if that is another one."""
    slim = records.select("record_id", "digest", "n_bytes", order.alias("order"))
    first = slim.groupBy("digest", "n_bytes").agg(F.min(F.struct("order", "record_id")).alias("first"))
    return slim.join(first, ["digest", "n_bytes"]).select(
        "record_id", F.when(F.col("first.record_id") != F.col("record_id"), F.col("first.record_id")).alias("refers_to"),
    )


def write_warc(records: DataFrame, folder: str, order: Column) -> None:
    """Write records as gzip-compressed WARC 1.1 files into a new folder; repeated payloads become revisits."""
    typed = records.join(revisits(records, order), "record_id")
    again = F.col("refers_to").isNotNull()
    web = F.col("http") != ""
    block = F.concat("http", F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    kind = F.when(again, "revisit").when(web, "response").otherwise("resource")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), F.col("record_id"),
        F.lit(">\r\nWARC-Target-URI: "), F.col("uri"), F.lit("\r\nWARC-Date: "), F.col("date"),
        F.lit("\r\nWARC-IP-Address: "), F.col("ip"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(again, F.concat(F.lit(f"{profile}WARC-Refers-To: <"), F.col("refers_to"), F.lit(">\r\n"))).otherwise(""),
        F.lit("Content-Type: "), F.when(web, "application/http;msgtype=response").otherwise("application/octet-stream"),
        F.lit("\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"),
    )
    # Two line ends close a record; the writer adds the second.
    typed.select(F.concat(head, block, F.lit("\r\n"))).write.options(
        lineSep="\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE, **{"zlib.compress.level": "BEST_SPEED"},
    ).text(folder)


def _entries(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, in the order of ``ENTRY``."""
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            named[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        head, payload = _split_http(file.read(int(named["content-length"])))
        full, digest = len(payload), named.get("warc-payload-digest", "").removeprefix("sha1:")
        if named["warc-type"] == "revisit":
            stated = [x for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
            full, payload = int(stated[0].split(b":")[1]) if stated else None, None
        elif digest_of(payload) != digest:
            raise ValueError(f"{named['warc-record-id']} does not match its digest")
        yield (
            named["warc-record-id"].strip("<>"), named["warc-type"], named["warc-target-uri"], named["warc-date"],
            head.decode("latin-1"), payload, full, digest, named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder; payloads are checked against their digests.

    A revisit has no payload of its own; its size is what its HTTP header states.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batched(_entries(content.as_py()), 5, ENTRY)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, ENTRY)


def through_warc(archives: DataFrame, order: Column) -> DataFrame:
    """Convert ARC files to WARC files in the checkpoint folder and read these back."""
    spark = archives.sparkSession
    folder = f"{checkpoint_dir(spark)}/warc-{uuid4().hex}"
    write_warc(convert(archives), folder, order)
    return read_warc(spark, folder)
