"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

Pages with equal payloads are stored once; later ones revisit the first.  The
reader checks every record's length and digest.  Where a check fails it
searches for the next version line or compressed member, goes on from there,
and reports the bytes it had to leave out."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records per archive file: a reading task holds one file at a time.
RECORDS_PER_FILE = 4000
#: Bytes handed to the decompressor at a time.
READ_BYTES = 1 << 14
VERSION, MEMBER = b"WARC/1.1\r\n", b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)*)\r\n")
LENGTH = re.compile(rb"content-length:\s*(\d+)\s*\r\n", re.I)


def base32_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record: the page, or a revisit of page ``first``."""
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = response if first is not None else response + payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(record: bytes) -> bytes:
    """The record as a compressed member that ends in a zero byte.

    A member's last byte is the highest of its size, zero below 16 MB; after a
    larger one comes an empty member, which readers pass over."""
    member = gzip.compress(record, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def member_at(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and end of the compressed member at ``at``, or None if it is damaged."""
    member, parts = zlib.decompressobj(31), []
    try:
        while not member.eof and at < len(data):
            part = data[at : at + READ_BYTES]
            parts.append(member.decompress(part))
            at += len(part)
    except zlib.error:
        return None
    return (b"".join(parts), at - len(member.unused_data)) if member.eof else None


def whole_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Header, block and end of the record at ``at``, or None if a check fails."""
    head = HEAD.match(data, at)
    if not head:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1].decode("utf-8", "replace").splitlines())}
    length = fields.get("content-length", "")
    end = head.end() + int(length) if length.isdigit() else len(data) + 1
    block = data[head.end() : end]
    digest = fields.get("warc-block-digest", "").removeprefix("sha1:")
    if data[end : end + 4] != b"\r\n\r\n" or digest and digest != base32_digest(block):
        return None
    return fields, block, end + 4


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Start, end, header and block of each record of an archive, plain or of
    compressed members; header None for bytes left out.  Records and gaps
    within a member have the member's start and end."""
    at = bad = 0
    while at < len(data):
        found = None
        if data.startswith(MEMBER, at):
            if member := member_at(data, at):
                inner = [x[2:] for x in read_records(member[0])]
                if any(head for head, _ in inner) or not inner and bad == at:
                    if bad < at:
                        yield bad, at, None, b""
                    yield from ((at, member[1], *x) for x in inner)
                    bad = member[1]
                at = member[1]
                continue
        else:
            found = whole_record(data, at)
        if found:
            if bad < at:
                yield bad, at, None, b""
            yield at, found[2], found[0], found[1]
            at = bad = found[2]
        else:
            at = min((x for x in (data.find(b"WARC/1.", at + 1), data.find(MEMBER, at + 1)) if x >= 0), default=len(data))
    if bad < len(data):
        yield bad, len(data), None, b""


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write the pages (page_id, url, html) as WARC files in a new ``folder``,
    each record compressed on its own.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is stored and the others refer to it.  A null html is an
    empty payload; pages without a page_id are always stored."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"), F.sha1(payload).alias("content"))
    named = pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "content")
    first = named.groupBy("content").agg(F.min("page_id").alias("first"))
    later = named.distinct().join(first, "content").where("page_id > first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # the text writer adds the last byte of every member
            records = [compressed(record(i.as_py(), u.as_py(), h.as_py().encode(), f.as_py(), date))[:-1] for i, u, h, f in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    records = pages.join(later, ["page_id", "content"], "left").select("page_id", "url", "html", "first").mapInArrow(run, "value binary")
    records.select(F.col("value").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records and gaps of the archives in ``folder``: file, start and end
    (bytes), record_type (null for a gap), page_id, payload_bytes,
    payload_digest and refers_to."""
    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows = []
                for start, end, head, block in read_records(content.as_py()):
                    if head is None:
                        rows.append((start, end, None, None, None, None, None))
                        continue
                    response, _, body = block.partition(b"\r\n\r\n")
                    full = head.get("warc-type") != "revisit"
                    stated = LENGTH.search(response + b"\r\n")
                    size = len(body) if full else int(stated[1]) if stated else None
                    digest = base32_digest(body) if full else head.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append((start, end, head.get("warc-type"), page(head.get("warc-record-id")), size, digest, page(head.get("warc-refers-to"))))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 7, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(rows), pa.string()), *columns],
                                                 ["file", "start", "end", "record_type", "page_id", "payload_bytes", "payload_digest", "refers_to"])

    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content").mapInArrow(
        run, "file string, start long, end long, record_type string, page_id long, payload_bytes long, payload_digest string, refers_to long")
