"""WARC archives in which repeated payloads are stored once."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.columns import slices, written

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Digests of up to this many repeated payloads, of about 100 bytes each, are sent to all tasks.
SHARED_DIGESTS = 500_000
_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary")


def plan_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (``page_id, url, html``) with ``digest``, ``record_type`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    ``page_id`` is the response and the others revisit it. Only ids and digests are
    shuffled to find them; pages stay where they are unless more than ``SHARED_DIGESTS``
    payloads repeat. A null html is an empty payload; rows that repeat the largest id are
    all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(payload))
    originals = hashed.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    originals = written(originals, "repeated-digests")
    if originals.count() <= SHARED_DIGESTS:
        originals = F.broadcast(originals)
    again = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return hashed.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("original")).alias("refers_to"))


def _members(batches):
    """Each record as a gzip member without its last byte, which is zero."""
    for batch in (part for whole in batches for part in slices(whole)):
        members = [gzip.compress(r.encode() + b"\r\n\r\n", 6, mtime=0) for r in batch.column("value").to_pylist()]
        # A member ends with the highest byte of its length. From 16 MB on, an empty member follows to end with zero.
        members = [m[:-1] if m[-1] == 0 else m + gzip.compress(b"", mtime=0)[:-1] for m in members]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def write_archive(records: DataFrame, path: str, records_per_file: int = 5_000, compression: str = "none") -> None:
    """Write planned records as WARC 1.1 files under ``path``, with new headers.

    A revisit has no payload; it names the digest and the record that has it. With
    ``compression="gzip"`` every record is a gzip member of its own, as readers that look
    up single records by their offset need it. Files are written by Spark's text writer, so
    on any file system; its row separator is what all records end with: two line ends, or
    the last byte of a gzip member.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("record_type") == "revisit"
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("refers_to"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    lines, end = records.withColumn("block", block).select(F.concat(head, F.col("block")).alias("value")), "\r\n\r\n"
    if compression == "gzip":
        lines, end = lines.mapInArrow(_members, "value binary").select(F.col("value").cast("string").alias("value")), "\0"
    lines.write.option("lineSep", end).option("maxRecordsPerFile", records_per_file).text(path)


def records_in(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an unpacked archive, found by their stated lengths."""
    while line := archive.readline():
        if line.strip():
            fields = {}
            while (line := archive.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, archive.read(int(fields.get("content-length", 0)))


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of all WARC files under ``path``, plain or gzip.

    Each file is read by one task and unpacked record by record, so packed files should have
    at most about a gigabyte. Ids come without ``<urn:page:`` and ``>``, digests without
    ``sha1:``. With ``payloads=False`` only their sizes are returned.
    """
    bare = lambda value: re.sub(r"^<urn:page:(.*)>$", r"\1", value) if value else None
    names = ["record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)], names)

    def run(batches):
        for content in (c.as_py() for batch in batches for c in batch.column("content")):
            packed = io.BytesIO(content)
            rows, held = [], 0
            for fields, block in records_in(gzip.open(packed) if content[:2] == b"\x1f\x8b" else packed):
                if (kind := fields.get("warc-type")) in ("response", "revisit"):
                    body = block[block.find(b"\r\n\r\n") + 4:]
                    rows.append((bare(fields.get("warc-record-id")), kind, bare(fields.get("warc-refers-to")),
                                 fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 len(body), body if payloads else None))
                    held += len(body) if payloads else 0
                if held > 4 << 20:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with the payload size (and payload) of the response that each revisit names by its digest."""
    originals = records.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("_bytes"), F.first("payload").alias("_payload"))
    revisits = records.where("record_type = 'revisit'").join(originals, "payload_digest", "left").withColumns(
        {"payload_bytes": F.col("_bytes"), "payload": F.col("_payload")}).drop("_bytes", "_payload")
    return records.where("record_type = 'response'").unionByName(revisits)
