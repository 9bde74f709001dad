"""A content-addressed web archive.

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads, keyed by
SHA-256. ``heads`` stores the exact bytes preceding each record's payload (the WARC header and any
HTTP header) and the address of that payload. Joining them reconstructs the original WARC 1.1
records byte for byte. ``read_warc_files`` and ``write_warc_files`` exchange records with other
tools.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.llm.corpus import WHITESPACE, write_and_reload, text_or_empty
from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.sources.scratch import scratch_scope

BLANK_LINE = b"\r\n\r\n"
# Standard profile URI for a revisit record whose payload matches an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_BATCH_BYTES = 8 << 20

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


class ArchiveError(ValueError):
    """Raised when an archive or WARC file is malformed or fails an integrity check."""


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime = datetime(1970, 1, 1),
) -> None:
    """Write a new archive with one record per ``page_id``, ``url`` and ``html``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the highest id becomes the
    response record and the rest become revisit records that refer to it. Smaller payloads always
    produce response records, but are still stored only once.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and whitespace in a url is percent-encoded. Duplicate rows produce one record.
    Rows with a null id are dropped, other columns are ignored, and empty input produces an empty
    archive.
    """
    page_payloads = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    metadata = page_payloads.select(
        "page_id",
        "url",
        _payload_digest().alias("address"),
        F.sha1("payload").alias("sha1"),
        F.length("payload").alias("size"),
    )
    _store_payloads(page_payloads, path)
    with scratch_scope(pages.sparkSession):
        catalog = write_and_reload(metadata.distinct())
        large_pages = catalog.filter(F.col("size") >= min_revisit_bytes)
        responses = large_pages.groupBy("address").agg(
            F.max("page_id").alias("response_id")
        )
        joined = lookup(
            catalog, responses, "address", "left", catalog, SaltSpec(catalog, "page_id")
        )
        refers_to = F.nullif(F.col("response_id"), F.col("page_id"))
        head = _page_head(refers_to, fetched_at).alias("head")
        write_and_reload(
            joined.select(head, "address", refers_to.isNull().alias("inline")),
            f"{path}/heads",
        )


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from the complete WARC records in the binary column ``record``."""
    record = F.col("record")
    warc_end = _end_of_header(record, F.lit(0))
    is_http = header_field(record, "Content-Type").startswith("application/http")
    head_end = F.when(is_http, _end_of_header(record, warc_end)).otherwise(warc_end)
    block_end = F.length(record) - len(BLANK_LINE)
    with_offsets = records.filter(record.isNotNull()).select(
        record, F.least(head_end, block_end).alias("cut")
    )
    split_records = with_offsets.select(
        F.substring(record, 1, F.col("cut")).alias("head"),
        F.substring(record, F.col("cut") + 1, block_end - F.col("cut")).alias(
            "payload"
        ),
    )
    _store_payloads(split_records, path)
    heads = split_records.select(
        "head", _payload_digest().alias("address"), F.lit(True).alias("inline")
    )
    write_and_reload(heads, f"{path}/heads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each original ``record``, its ``head`` and its full ``payload``, resolving revisits.

    Reading a payload that is missing or does not match its digest fails the job.
    """
    heads = spark.read.parquet(f"{path}/heads")
    payloads = spark.read.parquet(f"{path}/payloads").filter(
        _payload_digest() == F.col("address")
    )
    joined = lookup(heads, payloads, "address", "left", salt=SaltSpec(heads, "head"))
    payload_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    validated = joined.withColumn("payload", F.coalesce("payload", payload_error))
    body = F.when(F.col("inline"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("head", body, F.lit(BLANK_LINE))
    return validated.select(record.alias("record"), "head", "payload")


def header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field from a head or record, returning null if it is missing."""
    header = F.substring_index(_decode_latin1(head), BLANK_LINE.decode(), 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``archive_pages``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory as standard WARC files, one per partition."""
    # The text writer passes bytes through unchanged, and lineSep restores each record's terminator.
    unterminated = F.substring("record", 1, F.length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        path, compression, lineSep=BLANK_LINE.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column.

    Each task holds one file in memory at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse_warc_files, "record binary")


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _decode_latin1(data: Column) -> Column:
    """Decode as Latin-1 so that character offsets equal byte offsets."""
    return F.decode(data, "ISO-8859-1")


def _end_of_header(record: Column, start: Column) -> Column:
    delimiter_pos = F.position(
        F.lit(BLANK_LINE.decode()), _decode_latin1(record), start + 1
    )
    return delimiter_pos + len(BLANK_LINE) - 1


def _store_payloads(df: DataFrame, path: str) -> None:
    """Write distinct payloads, deduplicating by content so that digest collisions are detected."""
    payloads = df.select("payload").distinct()
    written = write_and_reload(
        payloads.select(_payload_digest().alias("address"), "payload"),
        f"{path}/payloads",
    )
    if not written.groupBy("address").count().filter("count > 1").isEmpty():
        raise ArchiveError("different payloads have the same SHA-256")


def _page_head(refers_to: Column, fetched_at: datetime) -> Column:
    def format_record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    def percent_encode(url: Column, char: str) -> Column:
        return F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))

    is_revisit = refers_to.isNotNull()
    http_header = F.format_string(HTTP_HEADER, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": reduce(
            percent_encode, WHITESPACE, F.coalesce("url", F.lit("about:blank"))
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": format_record_id(refers_to),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(warc_header, F.lit(BLANK_LINE.decode()), http_header).cast("binary")


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            while records := _read_record_batch(stream):
                yield pa.record_batch(
                    [pa.array(records, pa.binary())], names=["record"]
                )


def _read_record_batch(stream: BinaryIO) -> list[bytes]:
    """A batch of records, found by their declared lengths: payloads may look like records too."""
    records, batch_bytes = [], 0
    while batch_bytes < RECORD_BATCH_BYTES and (header := stream.readline()):
        if not header.startswith(b"WARC/"):
            raise ArchiveError(f"not the start of a WARC record: {header[:40]!r}")
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        body = (
            stream.read(int(length_match[1]) + len(BLANK_LINE)) if length_match else b""
        )
        if not length_match or body[int(length_match[1]) :] != BLANK_LINE:
            raise ArchiveError(
                f"a record does not have its declared length: {header[:200]!r}"
            )
        records.append(header + body)
        batch_bytes += len(records[-1])
    return records
