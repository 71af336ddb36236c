"""WARC archives: write captured pages as records, and reassemble them on reading.

Records longer than a segment are written as a first record and continuation records,
which may end up in different files. Reading groups continuations by the record they
belong to, orders them by segment number, checks the total length and undoes the chunked
transfer framing. Pages with the same payload are stored once; the others are revisits.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.intermediate import stored
from ledgerlint.session import run_dir
from ledgerlint.sources.catalog import read_table

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 1000
RECORD_END = "\r\n\r\n"
CAPTURE_DATE = "2024-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = r"<urn:page:(-?\d*):"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunk_encode(payload: bytes) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def chunk_decode(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without its end mark, which the text writer adds as its line separator."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None
) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    own = f"<urn:page:{'' if page_id is None else page_id}:{digest}>"
    uri = re.sub(r"[\x00-\x20]+", "%20", url) if url else None
    common = {"WARC-Date": CAPTURE_DATE, "WARC-Target-URI": uri}
    described = {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        links = {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": own} | common | described | links, block)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunk_encode(payload)
    segments = [block[k : k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", "WARC-Record-ID": own} | common | described
    if len(segments) == 1:
        yield _record(first, block)
        return
    yield _record(first | {"WARC-Segment-Number": 1}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"{own[:-1]}:{number}>",
                **common,
                "WARC-Segment-Origin-ID": own,
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(segments) else None,
            },
            segment,
        )


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([payload_digest(t.as_py() or b"") for t in texts], pa.string())


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as gzipped WARC files; null html is an empty payload.

    Of the pages with one payload, the smallest page_id becomes the response. Rows with equal
    page_id and payload are written as often as they come.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = stored(
        pages.select("page_id", F.arrow_udf(_digests, "string")("payload").alias("digest")), "warc_digests"
    )
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "warc_shared_payloads")
    revisits = digests.join(shared, "digest").where(F.col("page_id") != F.col("first"))
    revisits = stored(revisits.select("page_id", "digest", "first").distinct(), "warc_revisits")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                records = []
                for page_id, url, payload, known, first in zip(*(c.to_pylist() for c in batch[k : k + 256].columns)):
                    # A page id with two payloads may be the response for one of them only.
                    digest = payload_digest(payload)
                    target = dict(zip(known or [], first or [])).get(digest)
                    records.extend(page_records(page_id, url, payload, digest, target))
                yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])

    links = revisits.groupBy("page_id").agg(
        F.collect_list("digest").alias("digests"), F.collect_list("first").alias("firsts")
    )
    records = pages.join(links, "page_id", "left").select("page_id", "url", "payload", "digests", "firsts")
    (
        records.mapInArrow(build, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and block of every record in an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
        size = int(headers["content-length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + len(RECORD_END)


def _unzip(content: bytes) -> bytes:
    """All gzip members of a file; other content as it is."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) or content


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of WARC files, segments reassembled.

    Returns ``page_id, record_type, refers_to, payload_digest, payload_bytes, payload``; a revisit
    has no payload of its own, only the length and digest of the one it refers to. A record with
    missing segments or a wrong total length, or whose payload does not match its digest, is an error.
    """
    kind = "id string, type string, refers_to string, digest string, segment int, total bigint, block binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "type", "refers_to", "digest", "segment", "total", "block"]
        types = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                rows = [
                    (
                        h.get("warc-segment-origin-id", h["warc-record-id"]),
                        h["warc-type"],
                        h.get("warc-refers-to"),
                        h.get("warc-payload-digest", "").removeprefix("sha1:"),
                        int(h["warc-segment-number"]) if "warc-segment-number" in h else None,
                        int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None,
                        block,
                    )
                    for h, block in parse_records(_unzip(content.as_py()))
                ]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = stored(files.mapInArrow(parse, kind), "warc_records")
    whole = records.where("segment is null")
    # Copies of one page have the same id and segments: reassemble once, keep as many rows.
    segments = records.where("segment is not null").groupBy("id").agg(
        F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"),
        F.max(F.when(F.col("segment") == 1, F.col("digest"))).alias("digest"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        F.max("total").alias("total"),
        F.count_if(F.col("segment") == 1).alias("copies"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p.block))
    joined = segments.withColumn("block", block).select(
        "id",
        "type",
        F.lit(None).cast("string").alias("refers_to"),
        "digest",
        F.explode(F.array_repeat(F.element_at("parts", -1).segment, F.col("copies").cast("int"))).alias("segment"),
        "total",
        F.when(
            (F.length("block") == F.col("total")) & (F.size("parts") == F.element_at("parts", -1).segment),
            F.col("block"),
        ).otherwise(F.raise_error(F.concat(F.lit("incomplete segments of record "), F.col("id")))).alias("block"),
    )
    result = "payload_bytes bigint, payload_digest string, payload binary"
    content = F.arrow_udf(_payloads, f"struct<{result.replace(' ', ':').replace(',:', ',')}>")
    return (
        whole.unionByName(joined)
        .withColumn("content", content("type", "digest", "block"))
        .select(
            _page_of(F.col("id")).alias("page_id"),
            F.col("type").alias("record_type"),
            _page_of(F.col("refers_to")).alias("refers_to"),
            "content.*",
        )
    )


def _page_of(record_id: Column) -> Column:
    return F.regexp_extract(record_id, _RECORD_ID, 1).try_cast("bigint")


def _payloads(kinds: pa.Array, digests: pa.Array, blocks: pa.Array) -> pa.Array:
    """Length, digest and bytes of the payload in each HTTP message."""
    lengths, found, payloads = [], [], []
    for kind, digest, block in zip(kinds.to_pylist(), digests.to_pylist(), blocks, strict=True):
        head, _, body = block.as_py().partition(b"\r\n\r\n")
        if kind == "revisit":
            lengths.append(int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1]))
            payloads.append(None)
        else:
            payload = chunk_decode(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
            if payload_digest(payload) != digest:
                raise ValueError(f"payload does not match digest {digest}")
            lengths.append(len(payload))
            payloads.append(payload)
        found.append(digest)
    return pa.StructArray.from_arrays(
        [pa.array(lengths, pa.int64()), pa.array(found, pa.string()), pa.array(payloads, pa.binary())],
        names=["payload_bytes", "payload_digest", "payload"],
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each record found."""
    path = run_dir(spark, "warc_archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
