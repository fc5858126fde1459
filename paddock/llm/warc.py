"""A content-addressed web archive.

Pages are written as WARC/1.1 files.  On the way back in, every payload is checked against
its SHA-256 digest; its bytes are then stored once, while the exact header of every record is
kept in a table of its own.  The original records come back by joining the two on the digest.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.stage import stage_path, staged
from paddock.sources.tables import read_table

#: Payloads below this size are repeated rather than referred to.
LEAST_SHARED_BYTES = 100
_FILE_BYTES = 16 << 20
_SEPARATOR = b"\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_HEADERS = ("record_id string, record_type string, refers_to string, payload_digest string, "
            "payload_bytes long, header binary, block_header binary, archive_file string, record_number long")


def write_archive(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write one WARC record per page (page_id, url, html) to gzip files under ``path``.

    Of pages with equal payloads of at least ``least_shared`` bytes the one with the smallest
    page_id is a ``response``, the others are ``revisit`` records that name it and hold no
    payload.  A null html is an empty payload, a null url an empty one (line breaks in urls are
    percent-encoded).  Page ids should be unique: of repeated rows, every one whose id is the
    smallest is a response.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.octet_length(body).cast("long").alias("size"),
                         F.sha2(body.cast("binary"), 256).alias("digest"))
    digests = staged(pages.select("page_id", "size", "digest"), "page-digests")
    # Only payloads that occur more than once need a join; their table is written, so that its size is known.
    repeated = staged(digests.filter(F.col("size") >= least_shared).groupBy("digest")
                      .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
                      .filter("copies > 1").drop("copies"), "repeated-payloads")
    mean = digests.agg(F.avg("size")).first()[0] or 0
    revisit = F.col("first_id").isNotNull() & (F.col("page_id") != F.col("first_id"))
    line = "\r\n"
    header = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{line}WARC-Target-URI: "),
        F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit(f"{line}WARC-Date: 1970-01-01T00:00:00Z{line}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{line}WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"),
                                 F.lit(f">{line}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest"))).otherwise(""),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
        (F.when(revisit, 0).otherwise(F.col("size")) + len(_HTTP)).cast("string"))
    record = F.concat(header, F.lit(line * 2 + _HTTP), F.when(revisit, "").otherwise(F.col("html")))
    # The blank lines that end a WARC record are the writer's line separator.
    (pages.join(repeated, "digest", "left").select(record.alias("value")).write
     .option("lineSep", line * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(_FILE_BYTES / (mean + 600)))).text(path))


@dataclass
class Record:
    """One WARC record, its header and block as the exact bytes of the archive."""

    fields: dict[str, str]
    header: bytes
    block: bytes

    @property
    def block_header(self) -> bytes:
        """The HTTP header at the start of the block, if there is one."""
        end = self.block.find(_SEPARATOR)
        return self.block[: end + 4] if end >= 0 and "application/http" in self.fields.get("content-type", "") else b""


def parse_archive(content: bytes) -> Iterator[Record]:
    """The records of one archive file, plain or gzip (whole or member by member)."""
    while content[:2] == b"\x1f\x8b":
        plain, rest = [], content
        while rest[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            plain.append(member.decompress(rest))
            rest = member.unused_data
        content = b"".join(plain)
    at = 0
    while at < len(content):
        end = content.find(_SEPARATOR, at)
        if end < 0 or content[at : at + 5] != b"WARC/":
            raise ValueError(f"no WARC record at byte {at}")
        header = content[at : end + 4]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode().split("\r\n")[1:]) if k}
        length = int(fields["content-length"])
        yield Record(fields, header, content[end + 4 : end + 4 + length])
        at = end + 4 + length + 4


def _bare(urn: str | None) -> str | None:
    return re.sub(r"^<(urn:page:)?|>$", "", urn) if urn else None


def _parsed(spark: SparkSession, path: str, payloads: bool) -> DataFrame:
    """Record headers, or the payloads that the records hold, verified against their digest."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                out = []
                for number, record in enumerate(parse_archive(content.as_py())):
                    payload = record.block[len(record.block_header):]
                    digest = record.fields["warc-payload-digest"].removeprefix("sha256:")
                    kind, own = record.fields["warc-type"], _bare(record.fields["warc-record-id"])
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of record {own} does not match its digest")
                    if not payloads:
                        out.append((own, kind, _bare(record.fields.get("warc-refers-to")), digest,
                                    len(payload) if kind == "response" else None, record.header, record.block_header, file, number))
                    elif kind == "response":
                        out.append((file, number, digest, payload))
                    if len(out) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    schema = "archive_file string, record_number long, payload_digest string, payload binary" if payloads else _HEADERS
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[column.split()[1]] for column in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, schema)


def import_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read WARC files into (headers, payloads), both written tables.

    ``headers`` has a row per record with its exact header bytes and its place in the archive; ``payloads``
    holds each payload_digest once, with the bytes, even if a record is archived twice.  A payload that does not match its digest fails the import.
    """
    headers = staged(_parsed(spark, path, payloads=False), "record-headers")
    held = headers.filter("record_type = 'response'").groupBy("payload_digest").agg(
        F.min(F.struct("archive_file", "record_number")).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    again = staged(held.drop("copies"), "repeated-records")
    payloads = (_parsed(spark, path, payloads=True).join(again, "payload_digest", "left")
                .filter("kept IS NULL OR (archive_file = kept.archive_file AND record_number = kept.record_number)")
                .select("payload_digest", F.octet_length("payload").cast("long").alias("stored_bytes"), "payload"))
    return headers, staged(payloads, "payload-store")


def original_records(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every record with its whole payload, and the exact bytes of the record as archived."""
    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.drop("payload_bytes").join(payloads, "payload_digest").withColumn(
        "record", F.concat("header", "block_header", own, F.lit(_SEPARATOR)))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each page's record."""
    pages = read_table(spark, data_dir, "pages")
    path = stage_path(pages, "archive")
    write_archive(pages, path)
    headers, payloads = import_archive(spark, path)
    return original_records(headers, payloads).select(
        F.col("record_id").cast("long").alias("page_id"), F.col("stored_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
