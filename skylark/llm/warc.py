"""Write web pages as WARC archives and read archives back.

Writing: each page becomes a response record, or a revisit record that points to an equal payload
written before. Long records are cut into segments, and long payloads are framed in chunks.

Reading: segments may lie in any file. They are grouped by the record they continue, put in order,
checked against the total length, and only then the HTTP message inside is decoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordinary long pages exceed this, so no record grows with its page.
SEGMENT_BYTES = 8 << 10
CHUNK_BYTES = 16 << 10
# Uncompressed size of an archive file. A reader holds one whole file at a time.
ARCHIVE_BYTES = 8 << 20
CRLF, RECORD_END = b"\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:page:(-?\d*):(\w+)>")
RECORDS = ("record_id string, refers_to string, payload_digest string, segment int, total_length bigint, block binary")
PAGES = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary, intact boolean"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + CRLF * 2 + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page, without the blank lines that follow a record.

    ``first_id`` is the page that holds the payload; any other page becomes a revisit of it.
    """
    digest = payload_digest(payload)
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    sized = http + b"Content-Length: %d\r\n\r\n" % len(payload)
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    fields = {"WARC-Type": "response", "WARC-Record-ID": name(page_id), "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if first_id != page_id:
        return [_record({**fields, "WARC-Type": "revisit", "WARC-Refers-To": name(first_id), "WARC-Profile": PROFILE}, sized)]
    if len(payload) > CHUNK_BYTES:
        chunks = (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
        block = http + b"Transfer-Encoding: chunked\r\n\r\n" + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    else:
        block = sized + payload
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    rest = [_record({"WARC-Type": "continuation", "WARC-Record-ID": name(page_id).replace(">", f":{n}>"), "WARC-Date": date,
                     "WARC-Segment-Origin-ID": name(page_id), "WARC-Segment-Number": n,
                     "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part)
            for n, part in enumerate(parts[1:], 2)]
    return [_record({**fields, "WARC-Segment-Number": 1}, parts[0]), *rest]


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed archive."""
    at = 0
    while (end := archive.find(CRLF * 2, at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, archive[start:at]
        at += 4


def unchunk(body: bytes) -> bytes:
    """Decode chunked transfer framing; raises ValueError if it is broken off."""
    parts, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != CRLF:
            raise ValueError("a chunk is shorter than its length")
        parts.append(body[end + 2:at])
        at += 2


def http_payload(message: bytes) -> tuple[int, bytes]:
    """Stated length and decoded body of an HTTP response."""
    head, _, body = message.partition(CRLF * 2)
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(CRLF)[1:])}
    if headers.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunk(body)
        return len(body), body
    return int(headers.get(b"content-length", len(body))), body


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as compressed WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id holds
    the payload and the others revisit it. A NULL ``html`` is an empty payload, a NULL ``url`` is left
    out. Repeated rows get a record each.
    """
    digested = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("_digest", F.sha1("payload"))
    firsts = digested.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").select(F.col("_digest").alias("_of"), "_first")
    placed = digested.join(firsts, F.col("_digest") == F.col("_of"), "left").select("page_id", "url", "payload", F.coalesce("_first", "page_id").alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        archive = lambda: pa.RecordBatch.from_arrays([pa.array([RECORD_END.encode().join(held)], pa.binary())], ["archive"])
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "first_id"))):
                for record in page_records(*row, date, segment_bytes):
                    if held and size + len(record) > ARCHIVE_BYTES:
                        yield archive()
                        held, size = [], 0
                    held.append(record)
                    size += len(record)
        if held:
            yield archive()

    # Every row is one file; the separator that the writer adds ends its last record.
    placed.mapInArrow(run, "archive binary").select(F.col("archive").cast("string")) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", 1).text(path)


def _records(segmented: bool):
    """Read the records of archive files that are segments, or those that are not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_py()
                rows, size = [], 0
                for headers, block in read_records(gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw):
                    if ("warc-segment-number" in headers) != segmented or headers["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    total = headers.get("warc-segment-total-length")
                    rows.append((headers.get("warc-segment-origin-id", headers["warc-record-id"]), headers.get("warc-refers-to"),
                                 headers.get("warc-payload-digest"), int(headers.get("warc-segment-number", 1)),
                                 int(total) if total else None if segmented else len(block), block))
                    size += len(block)
                    if size > 2 << 20:
                        yield _batch(rows, RECORDS_ARROW)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, RECORDS_ARROW)
    return run


RECORDS_ARROW = pa.schema([("record_id", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                           ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
PAGES_ARROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                         ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _page(record_id: str, refers_to: str | None, stated: str | None, total: int | None, segments: list[dict]) -> tuple:
    """Put the segments of one record together and decode the message in it."""
    page = lambda name: int(n) if (n := _ID.match(name)[1]) else None
    message = b"".join(s["block"] for s in sorted(segments, key=lambda s: s["segment"]))
    intact = len(message) == total and [s["segment"] for s in sorted(segments, key=lambda s: s["segment"])] == list(range(1, len(segments) + 1))
    try:
        size, payload = http_payload(message)
    except ValueError:
        intact, size, payload = False, 0, b""
    if refers_to is not None:
        return page(record_id), "revisit", page(refers_to), (stated or "").removeprefix("sha1:"), size, None, intact
    digest = payload_digest(payload)
    return page(record_id), "response", None, digest, len(payload), payload, intact and stated in (None, f"sha1:{digest}")


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            yield _batch([_page(*row) for row in zip(*(c.to_pylist() for c in part.columns))], PAGES_ARROW)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all pages from the archives in ``path``, one row per response or revisit record.

    Columns: ``page_id, record_type, refers_to, payload_digest, payload_bytes, payload, intact``. A
    revisit has no payload of its own; digest and length are those of the full one. ``intact`` is
    false if segments are missing, the total length or the digest differs, or the framing is broken.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segment = F.struct("segment", "block")
    columns = ["record_id", "refers_to", "payload_digest", "total_length", "segments"]
    whole = files.mapInArrow(_records(False), RECORDS).withColumn("segments", F.array(segment))
    # Records of repeated pages have equal segments; each first segment stands for one of them.
    joined = files.mapInArrow(_records(True), RECORDS).groupBy("record_id").agg(
        F.max("refers_to").alias("refers_to"), F.max("payload_digest").alias("payload_digest"), F.max("total_length").alias("total_length"),
        F.collect_set(segment).alias("segments"), F.count_if(F.col("segment") == 1).alias("_n")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("_n", F.lit(1)))))
    return whole.select(columns).union(joined.select(columns)).mapInArrow(_pages, PAGES)
