"""Web archives (WARC 1.1): writing page captures and assembling them again.

A capture is three records: the request, the response with its payload, and metadata. Request
and metadata name the response as concurrent. A payload that another page also has is stored
once; the other captures are revisit records, which name it by digest. Every record is a gzip
member of its own, so readers can reach it without unpacking what stands before it. Records are
read back one at a time and by content length, so a payload may hold any text.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.components import connected_components
from playtally.llm.storage import materialize
from playtally.operators.joins import broadcast_if_small

_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Bounds what a task holds of an archive, whatever the pages' sizes.
ARCHIVE_BYTES = 32 << 20
# The length at the end of a shorter gzip member ends with a zero byte.
_MEMBER_BYTES = (1 << 24) - 1
_BATCH_BYTES = 8 << 20


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a string's bytes."""
    digest = F.sha1(payload.cast("binary"))
    symbols = []
    for first in range(1, 41, 5):  # five hex digits are four base32 symbols
        part = F.conv(F.substring(digest, first, 5), 16, 10).cast("int")
        symbols += [F.substring(F.lit(_BASE32), F.shiftright(part, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*symbols)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``keeper``, the page whose response a revisit refers to."""
    digested = pages.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    repeated = (
        digested.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages"))
        .where("pages > 1 AND keeper IS NOT NULL")
        .select("digest", "keeper")
    )
    return digested.join(broadcast_if_small(repeated), "digest", "left").withColumn("keeper", F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper")))


def _record(kind: str, headers: list[Column], block: Column) -> Column:
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n"), F.concat_ws("\r\n", *headers, length), F.lit(_END), block, F.lit(_END))


def _compress(record: bytes) -> bytes:
    """``record`` as one gzip member; one of 16 MB or more takes several."""
    pieces = [record[at : at + _MEMBER_BYTES] for at in range(0, len(record), _MEMBER_BYTES)]
    return b"".join(gzip.compress(piece, 6, mtime=0) for piece in pieces)


def _archives(batches: Iterator[pa.RecordBatch], file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Whole archive files, each without its last byte, from single records."""

    def file(members: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], ["value"])

    members: list[bytes] = []
    size = 0
    for batch in batches:
        for record in batch.column(0):
            member = _compress(record.as_py())
            if members and size + len(member) > file_bytes:
                yield file(members)
                members, size = [], 0
            members.append(member)
            size += len(member)
    if members:
        yield file(members)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, file_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a capture of each row of ``pages(page_id, url, html)`` to gzipped archives in ``path``.

    A file has at most ``file_bytes`` bytes, or a single record that is longer.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is a
    response and the others revisit it. Null pages are empty; line breaks in a url are escaped.
    """
    rows = with_revisits(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), min_bytes)
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")

    def name(header: str, value: Column) -> Column:
        return F.concat(F.lit(f"{header}: "), value)

    def identifier(part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col("capture"), F.lit(f":{part}>"))

    date, uri = F.lit("WARC-Date: 2024-01-01T00:00:00Z"), name("WARC-Target-URI", url)
    digest = name("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    status = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    main = [name("WARC-Record-ID", identifier("response")), date, uri, digest]
    response = _record("response", [*main, F.lit("Content-Type: application/http; msgtype=response")], F.concat(status, F.col("html")))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = _record("revisit", [*main, profile, F.lit("Content-Type: application/http; msgtype=response")], status)
    beside = [date, uri, name("WARC-Concurrent-To", identifier("response"))]
    request = _record("request", [name("WARC-Record-ID", identifier("request")), *beside, F.lit("Content-Type: application/http; msgtype=request")], F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{_END}")))
    facts = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record("metadata", [name("WARC-Record-ID", identifier("metadata")), *beside, F.lit("Content-Type: application/warc-fields")], facts)
    records = F.explode(F.array(request, F.when(F.col("keeper").isNull(), response).otherwise(revisit), metadata))
    values = rows.withColumn("capture", F.expr("uuid()")).select(records.alias("value"))
    files = values.select(F.col("value").cast("binary")).mapInArrow(lambda batches: _archives(batches, file_bytes), "value binary")
    # Spark's text sink ends each row, here a whole file, with the separator: the zero that ends a member.
    files.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _parse(content: bytes) -> Iterator[dict]:
    """Records of one archive, gzipped by record, as a whole or not at all. Header names are in lower
    case; ``warc-concurrent-to``, which may be repeated, is a list."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        record: dict = {"warc-concurrent-to": []}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            key, value = key.strip().lower(), value.strip()
            if key == "warc-concurrent-to":
                record[key].append(value)
            else:
                record[key] = value
        yield record | {"block": stream.read(int(record["content-length"]))}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path``: ``record_type, record_id, concurrent_to, uri, payload_digest,
    payload_bytes, payload, fields``.

    ``payload`` is the body of a response, with its digest taken anew; for a revisit the digest
    and length are those that the record states. ``fields`` is the text of a metadata record.
    """
    names = ["record_type", "record_id", "concurrent_to", "uri", "payload_digest", "payload_bytes", "payload", "fields"]
    types = [pa.string()] * 2 + [pa.list_(pa.string())] + [pa.string()] * 2 + [pa.int64(), pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for content in batch.column(0):
                for record in _parse(content.as_py()):
                    kind, payload, digest, size, fields = record["warc-type"], None, None, None, None
                    if kind == "response":
                        payload = record["block"].partition(b"\r\n\r\n")[2]
                        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                    elif kind == "revisit":
                        digest = record["warc-payload-digest"].partition(":")[2]
                        size = int(record["block"].lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                    elif kind == "metadata":
                        fields = record["block"].decode("utf-8", "replace")
                    rows.append((kind, record["warc-record-id"], record["warc-concurrent-to"], record.get("warc-target-uri"), digest, size, payload, fields))
                    held += len(record["block"])
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "record_type string, record_id string, concurrent_to array<string>, uri string, payload_digest string, payload_bytes long, payload binary, fields string"
    return files.mapInArrow(run, schema)


def capture_links(records: DataFrame) -> DataFrame:
    """``named, capture``: where records name others in a chain, the capture that all of them belong to.

    A record first belongs to the record that it names, or to itself. Only where that record names
    another in turn, or one names several, are there links to follow, so in most archives none.
    """
    naming = records.where(F.size("concurrent_to") > 0).select("record_id", F.array_min("concurrent_to").alias("named"), "concurrent_to")
    naming = materialize(naming, "record-names")
    links = naming.select("named", F.explode("concurrent_to").alias("record_id"))
    further = naming.select("record_id", F.col("named").alias("other"))
    apart = links.join(further, "record_id", "left").select("named", F.coalesce("other", "record_id").alias("other")).where("named <> other")
    edges = materialize(apart.distinct(), "record-links")
    ends = edges.select("named").union(edges.select("other")).distinct().withColumn("node", F.xxhash64("named"))
    members = ends.join(connected_components(edges.select(F.xxhash64("named").alias("a"), F.xxhash64("other").alias("b"))), "node")
    least = members.groupBy("component").agg(F.min("named").alias("capture"))
    return members.join(least, "component").select("named", "capture")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, request, response, metadata``.

    Records belong together when one names the other as concurrent, directly or through further
    records. A missing part is null; of repeated parts one is kept. ``response`` is the response or revisit.
    """
    main = F.col("record_type").isin("response", "revisit")
    answer = F.struct("record_type", "uri", "payload_digest", "payload_bytes", "payload")
    named = records.withColumn("named", F.coalesce(F.array_min("concurrent_to"), "record_id"))
    return (
        named.join(broadcast_if_small(capture_links(records)), "named", "left")
        .groupBy(F.coalesce("capture", "named").alias("capture_id"))
        .agg(
            F.first(F.when(F.col("record_type") == "request", F.struct("record_id", "uri")), ignorenulls=True).alias("request"),
            F.first(F.when(main, answer), ignorenulls=True).alias("response"),
            F.first(F.when(F.col("record_type") == "metadata", F.struct("record_id", "fields")), ignorenulls=True).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``page_id`` from the metadata and ``refers_to``, the page whose response a revisit repeats."""
    pages = captures.withColumn("page_id", F.expr("try_cast(nullif(regexp_extract(metadata.fields, 'page-id: *([-0-9]+)', 1), '') AS bigint)"))
    stored = pages.where("response.record_type = 'response'").groupBy(F.col("response.payload_digest").alias("digest")).agg(F.max("page_id").alias("refers_to"))
    revisit = (F.col("response.record_type") == "revisit") & (F.col("response.payload_digest") == F.col("digest"))
    return pages.join(stored, revisit, "left").drop("digest")
