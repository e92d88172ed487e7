"""Writing web pages to WARC archives and reading archives in parallel byte ranges.

An archive is a row of gzip members, one record each.  A reading task gets a byte range:
it searches the range for the gzip magic number, accepts a candidate if it decodes to a
WARC version line, and then reads on from record to record.  It owns the records that
start inside its range, wherever they end, so every record is read exactly once.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import keep, read
from wordtally.session import new_output_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_BITS = 31
VERSION = b"WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads from this size on are stored once and revisited by their copies.
MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
FEED_BYTES = 16 << 10
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def record_member(
    record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, captured_at: str
) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given.

    A revisit keeps the HTTP header with the payload's length, but not the payload.
    Control characters and blanks in the address are percent-encoded.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": captured_at,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if uri is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=GZIP_BITS)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records to archives in ``folder``; returns ``(path, bytes)`` of each archive.

    ``records`` has string columns ``record_id, target_uri, refers_to, payload_digest``
    and a binary ``payload``.  ``folder`` is any address that Arrow can open and all
    executors share.  A task that runs again writes a new file, and the returned
    table, itself written, lists only the files of tasks that succeeded.
    """
    captured_at = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = ("record_id", "target_uri", "payload", "payload_digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, out = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for values in zip(*(batch.column(i) for i in range(len(names)))):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record_id, uri, payload, digest, refers_to = (v.as_py() for v in values)
                out.write(record_member(record_id or "", uri, payload or b"", digest, refers_to, captured_at))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return keep(records.select(*names).mapInArrow(write, "path string, bytes bigint"), "archives")


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes


class ArchiveRange:
    """The records of one archive that start in a byte range."""

    def __init__(self, source, size: int):
        self.source, self.size, self.base, self.data = source, size, 0, b""

    def bytes_at(self, at: int, least: int = 1) -> memoryview:
        """Buffered bytes from ``at`` on, ``least`` of them unless the archive ends before."""
        if not self.base <= at or at + least > self.base + len(self.data):
            self.source.seek(at)
            self.base, self.data = at, self.source.read(max(READ_BYTES, least))
        return memoryview(self.data)[at - self.base :]

    def starts_record(self, at: int) -> bool:
        """Whether the bytes at ``at`` decode to the first line of a record."""
        try:
            head = zlib.decompressobj(GZIP_BITS).decompress(self.bytes_at(at, FEED_BYTES)[:FEED_BYTES], len(VERSION))
        except zlib.error:
            return False
        return head == VERSION

    def next_start(self, at: int, end: int) -> int | None:
        """The first record start from ``at`` on and before ``end``."""
        while at < end:
            view = self.bytes_at(at, len(GZIP_MAGIC))
            if len(view) < len(GZIP_MAGIC):
                return None
            found = bytes(view).find(GZIP_MAGIC)
            if found < 0:
                at += len(view) - len(GZIP_MAGIC) + 1
            elif at + found >= end:
                return None
            elif self.starts_record(at + found):
                return at + found
            else:
                at += found + 1
        return None

    def record(self, at: int) -> tuple[Record | None, int]:
        """The record at ``at`` and the end of its member; None if it is damaged."""
        unpacker, parts, end = zlib.decompressobj(GZIP_BITS), [], at
        try:
            while not unpacker.eof:
                view = self.bytes_at(end)[:FEED_BYTES]
                if not view:
                    return None, at + 1
                parts.append(unpacker.decompress(view))
                end += len(view) - len(unpacker.unused_data)
        except zlib.error:
            return None, at + 1
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in lines}
        return Record(fields, rest[: int(fields.get("content-length", 0))]), end

    def records(self, start: int, end: int) -> Iterator[Record]:
        at = self.next_start(start, end)
        while at is not None:
            record, after = self.record(at)
            if record:
                yield record
            if after >= end:
                return
            at = after if record and self.starts_record(after) else self.next_start(after, end)


def page_record(record: Record) -> tuple:
    """A record's row; the digest and length are those of the full payload."""
    fields, plain = record.fields, lambda name: (record.fields.get(name) or "").removeprefix("<urn:page:").removesuffix(">")
    http, _, payload = record.block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return (
        plain("warc-record-id"),
        fields.get("warc-type"),
        plain("warc-refers-to") or None,
        fields.get("warc-target-uri"),
        int(length[1]) if revisit and length else len(payload),
        fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        None if revisit else payload,
    )


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives ``(path, bytes)``, read in ranges of ``split_bytes``.

    A damaged or cut-off record is left out, and reading goes on at the next sound one.
    Revisit records have no payload; length and digest are those of the page they stand
    for.  No archives give no rows.
    """
    step = F.lit(split_bytes)
    splits = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, step)).alias("start")
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*found), RECORD_SCHEMA.types)], schema=RECORD_SCHEMA
            )

        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                found, held = [], 0
                with store.open_input_file(path) as source:
                    archive = ArchiveRange(source, split["bytes"])
                    for record in archive.records(split["start"], min(split["start"] + split_bytes, split["bytes"])):
                        found.append(page_record(record))
                        held += len(record.block)
                        if held > BATCH_BYTES:
                            yield batch_of(found)
                            found, held = [], 0
                if found:
                    yield batch_of(found)

    tasks = archives.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return splits.repartition(int(tasks)).mapInArrow(rows, RECORD_DDL)


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """The records to write for ``pages`` (``page_id, url, html``).

    Among equal payloads of at least ``min_revisit_bytes`` the page with the largest id
    is the response and the others refer to it; rows that repeat that page are responses
    too.  A null html is an empty payload, and a null id never is the largest.  Which
    pages revisit is decided on digests; the payloads move once, by page id, so a page
    with very many copies does not gather in one task.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    keys = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "payload_digest")
    latest = keys.groupBy("payload_digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    earlier = F.coalesce(F.col("page_id") < F.col("latest"), F.col("latest").isNotNull())
    revisits = keys.join(latest, "payload_digest").where(earlier).select("page_id", "payload_digest", "latest").distinct()
    revisits = revisits.withColumnsRenamed({"page_id": "_id", "payload_digest": "_digest"})
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    return rows.join(revisits, same, "left").select(
        F.col("page_id").cast("string").alias("record_id"),
        "target_uri",
        F.col("latest").cast("string").alias("refers_to"),
        "payload_digest",
        "payload",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri)``.
    """
    folder = new_output_dir(spark, "warc")
    records = read_archives(write_archives(page_records(read(spark, data_dir, "pages")), folder))
    return records.select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
        "target_uri",
    )
