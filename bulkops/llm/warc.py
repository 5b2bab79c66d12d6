"""WARC archives: a writer for web pages and a salvage reader for damaged files.

The writer stores each distinct payload once; later copies become ``revisit`` records. The
reader takes plain archives and archives of gzip members. When a record or member fails its
checks, it searches for the next place where a valid one starts, goes on from there and
reports the bytes in between as quarantined.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.jobs.fs import bytes_under
from bulkops.session import workspace

#: Payloads below this many bytes are always stored; a reference would save nothing.
LEAST_REVISIT_BYTES = 100
#: Pages per archive file; each file is read whole by one task.
PAGES_PER_FILE = 5_000
#: Shared payloads are listed to every task while the list is no larger than this.
BROADCAST_BYTES = 32 << 20
#: Gzip members are read in parts of this many bytes.
READ_BYTES = 1 << 17
RECORD_END = "\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"

_RECORD = "path string, offset long, length long, status string, headers map<string,string>, payload binary"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null; line breaks in the value become blanks."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archives(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> str:
    """Write one record per page to a fresh folder of WARC files and return the folder.

    Null payloads count as empty. Of equal payloads of 100 bytes or more, the page with the
    smallest id holds the payload; rows that repeat this id all hold it, and a payload whose
    pages all lack an id is held by each. Spark's text writer commits the files, so a lost
    task leaves no part of an archive behind.
    """
    source = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].alias("url"), F.coalesce(pages[payload_col], F.lit("")).alias("payload"))
    body = source.withColumns({"digest": F.sha2(F.col("payload").cast("binary"), 256), "size": F.octet_length("payload")})
    digests = body.where(F.col("size") >= LEAST_REVISIT_BYTES).select("id", F.unhex("digest").alias("shared"))
    first_path = workspace(spark, "shared-payloads")
    digests.groupBy("shared").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where(
        "pages > 1 and first_id is not null"
    ).select("shared", "first_id").write.parquet(first_path)
    first = spark.read.parquet(first_path)
    if bytes_under(spark, first_path) <= BROADCAST_BYTES:
        first = F.broadcast(first)  # spares the pages a shuffle
    keyed = body.join(first, F.unhex("digest") == F.col("shared"), "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    held = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Payload-Length", F.col("size")),
        _header("Content-Length", F.octet_length(held)),
        F.lit("\r\n"),
        held,
    )
    folder = workspace(spark, "warc")
    keyed.select(record.alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)
    return folder


def _parse(data: bytes, at: int) -> tuple[dict[str, str] | None, bytes, int]:
    """The record that starts at ``at`` and where it ends.

    When a check fails there are no headers, and no record starts before the returned place:
    what lies there are header lines of the failed one.
    """
    headers, line = {}, at + 10
    while (end := data.find(b"\r\n", line)) != line:
        name, colon, value = data[line : max(end, line)].partition(b":")
        if not colon:
            return None, b"", line
        headers[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
        line = end + 2
    body = line + 2
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return None, b"", body
    end = body + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None, b"", body
    payload = data[body:end]
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha256:") and headers.get("warc-type") != "revisit" and hashlib.sha256(payload).hexdigest() != digest[7:]:
        return None, b"", body
    return headers, payload, end + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The gzip member that starts at ``at`` and where it ends, or None when it is damaged."""
    member, content = zlib.decompressobj(wbits=31), []
    try:
        while not member.eof and at < len(data):
            content.append(member.decompress(data[at : at + READ_BYTES]))
            at += READ_BYTES
            if not content[0] and not member.eof:
                return None  # only a false start has so long a header
    except zlib.error:
        return None
    return (b"".join(content), min(at, len(data)) - len(member.unused_data)) if member.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, str, dict[str, str] | None, bytes | None]]:
    """The records of an archive as (offset, length, ``ok``, headers, payload), and each gap.

    A gap is (offset, length, ``quarantined``, None, None). Records of one gzip member share
    the member's offset; a damaged part inside a member quarantines the member's place too.
    """
    at, bad = 0, None
    version = member_at = -1  # where the next ones start, once searched for
    closed = 0  # no record starts before this place
    while at < len(data):
        found, end = [], at
        if data.startswith(_GZIP, at):
            member = _inflate(data, at)
            if member:
                inner = list(salvage(member[0]))
                found, end = [(at, member[1] - at, *r[2:]) for r in inner], member[1]
        elif at >= closed and _VERSION.match(data, at):
            headers, payload, closed = _parse(data, at)
            if headers is not None:
                found, end = [(at, closed - at, "ok", headers, payload)], closed
        if end > at:
            if bad is not None:
                yield bad, at - bad, "quarantined", None, None
                bad = None
            yield from found
            at = end
            continue
        bad = at if bad is None else bad
        if version < max(at + 1, closed):
            match = _VERSION.search(data, max(at + 1, closed))
            version = match.start() if match else len(data)
        if member_at <= at:
            member_at = data.find(_GZIP, at + 1) % (len(data) + 1)  # none: the end
        at = min(version, member_at)
    if bad is not None:
        yield bad, len(data) - bad, "quarantined", None, None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("status", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, size = [], 0
            for offset, length, status, headers, payload in salvage(content.as_py()):
                rows.append((path.as_py(), offset, length, status, None if headers is None else list(headers.items()), payload))
                size += len(payload or b"")
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every quarantined gap of the archives in ``folder``.

    Columns: path, offset, length (in the file), status (``ok`` or ``quarantined``), headers
    (lower-case names), payload. An empty file has no rows.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(_read, _RECORD)
