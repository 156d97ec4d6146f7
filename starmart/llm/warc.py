"""Web archives: writing pages as WARC records and reading them back.

Pages are written as HTTP responses with chunked transfer framing.  A response
longer than a segment continues in further records, which name the first one as
their origin.  A page whose payload another page already carries is written as a
revisit of it.  Reading groups the continuation records by origin, orders them by
segment number, verifies the total length and decodes the framing.

Archives are plain text datasets to Spark: one row per record, with the start of
the next record as the line separator.  They are read in parallel within files,
and no file is held in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import broadcast_if_small, stored
from starmart.session import checkpoint_root, work_dir
from starmart.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 1 << 14
SEGMENT_BYTES = 1 << 16
REVISIT_BYTES = 1000
RECORD = (
    "record_id string, type string, uri string, page_id {id}, refers_to string, digest string, "
    "origin string, segment int, total_length long, block binary"
)


def chunked(payload: bytes) -> bytes:
    """The payload in chunked framing; no chunk holds a whole version line, so records can be told apart."""
    out, start = [], 0
    while start < len(payload):
        end = min(start + CHUNK_BYTES, len(payload))
        marker = payload.find(VERSION, start, end + len(VERSION))
        if start <= marker < end:
            end = marker + 5
        out.append(b"%x\r\n%b\r\n" % (end - start, payload[start:end]))
        start = end
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; ValueError when the framing is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size
        if len(out[-1]) != size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size")
        at += 2


def record_id(page_id: object, digest: str) -> str:
    """The id of a page's record, which follows from the page and its payload."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _record(kind: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields if v is not None), f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id: object, url: str | None, payload: bytes, digest: str, original: object, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page; ``original`` is the page it revisits, or None."""
    own = record_id(page_id, digest)
    uri = None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    common = [
        ("WARC-Record-ID", own), ("WARC-Date", date), ("WARC-Target-URI", uri), ("Page-ID", page_id),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()), ("Content-Type", "application/http; msgtype=response"),
    ]
    if original is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", [*common, ("WARC-Profile", profile), ("WARC-Refers-To", record_id(original, digest))], HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", common, block)
        return
    yield _record("response", [*common, ("WARC-Segment-Number", 1)], block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        yield _record(
            "continuation",
            [("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{own}/{number}')}>"), ("WARC-Date", date), ("WARC-Target-URI", uri),
             ("WARC-Segment-Origin-ID", own), ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", len(block) if last else None)],
            block[start : start + segment_bytes],
        )


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one page per row to WARC files under ``path``.

    Of pages with equal payloads of at least 1,000 bytes, the one with the
    largest id carries the payload and the others revisit it.  Null pages are
    empty.  Repeated rows are written alike; a null id or address is left out of
    the record.  An empty table writes an archive without records.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"), F.sha1(html).alias("digest"))
    originals = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1").select("digest", "original")
    )
    marked = rows.join(broadcast_if_small(originals), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("original")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(k) for k in range(5)), strict=True):
                made = list(page_records(*(value.as_py() for value in row), date, segment_bytes))
                yield pa.record_batch({"record": pa.array(made, pa.binary())})

    marked.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value")).write.option("lineSep", RECORD_END).text(path)


def _parse(piece: bytes) -> tuple[dict[str, str], bytes, int]:
    """Fields, what is there of the block, and the block's full length."""
    head, _, block = piece.removeprefix(VERSION).partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, block, int(fields.get("content-length") or 0)


def read_records(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per WARC record under ``path``, with its block as stored.

    A block that holds the start of a record within itself is put together again
    by its length.  This needs the whole block in one partition, which holds for
    compressed archives and for those that ``write_archive`` makes.
    """
    separator = RECORD_END + VERSION.decode()
    number = int if id_type in ("long", "bigint", "int") else str

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("page_id", pa.int64() if number is int else pa.string()),
            ("refers_to", pa.string()), ("digest", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary()),
        ])
        pending = b""
        for batch in batches:
            for value in batch.column(0):
                piece = pending + value.as_py()
                if not piece.strip():
                    continue
                fields, block, length = _parse(piece)
                if len(block) < length:
                    pending = piece + separator.encode()
                    continue
                pending = b""
                get = fields.get
                digest = get("warc-payload-digest", "")
                yield pa.RecordBatch.from_pylist([{
                    "record_id": get("warc-record-id"), "type": get("warc-type"), "uri": get("warc-target-uri"),
                    "page_id": number(fields["page-id"]) if "page-id" in fields else None, "refers_to": get("warc-refers-to"),
                    "digest": base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
                    "origin": get("warc-segment-origin-id") or (get("warc-record-id") if "warc-segment-number" in fields else None),
                    "segment": int(get("warc-segment-number") or 0), "total_length": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                    "block": block[:length],
                }], schema=schema)

    lines = spark.read.option("lineSep", separator).text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(records, RECORD.format(id="long" if number is int else "string"))


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks decoded to payloads; null where the framing is broken."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            payloads: list[bytes | None] = []
            for block in part.column("block"):
                if not block.is_valid:
                    payloads.append(None)
                    continue
                head, _, body = block.as_py().partition(b"\r\n\r\n")
                try:
                    payloads.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
                except ValueError:
                    payloads.append(None)
            digests = [None if p is None else hashlib.sha1(p).hexdigest() for p in payloads]
            yield part.drop_columns(["block"]).append_column("payload", pa.array(payloads, pa.binary())).append_column("payload_digest", pa.array(digests, pa.string()))


def read_archive(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """(page_id, uri, record_type, payload, payload_bytes, payload_digest, refers_to), one row per archived page.

    Revisits have no payload of their own; their size is that of the response
    they refer to, and refers_to is its page.  A response with missing segments,
    a wrong total length or broken framing has a null payload, size and digest.
    """
    records = stored(read_records(spark, path, id_type).filter(F.col("type").isin("response", "revisit", "continuation")), "archive_records")
    columns = ["record_id", "page_id", "uri", "block"]
    whole = records.filter("type = 'response' and origin is null").select(*columns)
    first = F.col("segment") == 1
    joined = (
        records.filter("origin is not null").groupBy(F.col("origin").alias("record_id"))
        .agg(
            F.max(F.when(first, F.col("page_id"))).alias("page_id"), F.max(F.when(first, F.col("uri"))).alias("uri"),
            F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
            F.max("total_length").alias("total_length"), F.count(F.when(first, F.lit(1))).cast("int").alias("copies"),
        )
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"])))
        .withColumn("block", F.when((F.octet_length("block") == F.col("total_length")) & (F.element_at("parts", -1)["segment"] == F.size("parts")), F.col("block")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
        .select(*columns)
    )
    id_kind = records.schema["page_id"].dataType.simpleString()
    responses = whole.unionByName(joined).mapInArrow(_payloads, f"record_id string, page_id {id_kind}, uri string, payload binary, payload_digest string")
    responses = responses.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    targets = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("page_id").alias("target"), F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.filter("type = 'revisit'").select("refers_to", "page_id", "uri", "digest").join(targets, "refers_to", "left")
    return responses.select(
        "page_id", "uri", F.lit("response").alias("record_type"), "payload", "payload_bytes", "payload_digest", F.lit(None).cast(id_kind).alias("refers_to")
    ).unionByName(
        revisits.select("page_id", "uri", F.lit("revisit").alias("record_type"), F.lit(None).cast("binary").alias("payload"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("target").alias("refers_to"))
    )


def run_archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to an archive and read back: size, digest and kind of record per page."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
