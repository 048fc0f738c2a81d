"""Build, read and write WARC 1.1 records and files (ISO 28500).

A records DataFrame has two binary columns. `head` holds the raw bytes of the WARC header and the
optional HTTP header that follows it, and `payload` holds the rest of the record's content block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    when,
)

from eventloom.llm.corpus import deduplicate_by_id
from eventloom.llm.tasks import SLICE_BYTES, Batches, map_partitions
from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

CRLF = "\r\n"
HEADER_TERMINATOR = CRLF * 2
PAGE_URN_PREFIX = "urn:eventloom:page:"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URI_ESCAPES = {"\t": "%09", "\n": "%0A", "\r": "%0D", " ": "%20"}
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def get_header_field(name: str) -> Column:
    """Extract a WARC header field from the `head` column, or null if it is missing."""
    header = substring_index(
        make_valid_utf8(col("head").cast("string")), HEADER_TERMINATOR, 1
    )
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), lit("")
    )


def extract_page_id(field: str) -> Column:
    """Extract the page ID from a header field holding a record ID from `build_page_records`."""
    return regexp_extract(
        get_header_field(field), rf"^<{PAGE_URN_PREFIX}(-?\d+)>$", 1
    ).try_cast("long")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(CRLF, lit(first_line), *lines), lit(HEADER_TERMINATOR))


def _record_id(page_id: Column) -> Column:
    return concat(lit(f"<{PAGE_URN_PREFIX}"), page_id.cast("string"), lit(">"))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one WARC record per page (`page_id`, `url`, `html`), with the UTF-8 HTML as payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID
    becomes a `response`, and the others become `revisit` records that reference it and have no
    payload. Null HTML is treated as empty, a missing URL becomes `about:blank`, and whitespace in
    URLs is percent-encoded. Rows with a null ID are dropped; for duplicate IDs, the row with the
    greatest (`html`, `url`) is kept.
    """
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html", "url"
    )
    payloads = payloads.withColumn("payload", coalesce("html", lit("")).cast("binary"))
    payloads = payloads.drop("html").withColumn("digest", sha2("payload", 256))
    originals = materialize(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1),
        "originals",
    )
    is_revisit = coalesce(col("original") != col("page_id"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    uri = when(col("url") != "", col("url")).otherwise("about:blank")
    for character, escape in URI_ESCAPES.items():
        uri = replace(uri, lit(character), lit(escape))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(col("page_id")),
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": uri,
            "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + length(stored_payload),
        },
    )
    head = concat(warc_header, http_header).cast("binary")
    joined = lookup_join(payloads, originals, "digest")
    return joined.select(head.alias("head"), stored_payload.alias("payload"))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as WARC files to a new directory, one file per partition."""
    # Spark's text writer preserves raw bytes, and its line separator terminates each record.
    blocks = records.select(concat("head", "payload").cast("string"))
    blocks.write.text(path, compression=compression, lineSep=HEADER_TERMINATOR)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) pairs, using Content-Length so payloads are never parsed as headers."""
    terminator = HEADER_TERMINATOR.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {header[:40]!r}")
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        if not (length_match := CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError(f"{path}: a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(terminator)) != terminator:
            raise ValueError(f"{path}: a record is cut short or longer than it says")
        http_header, separator, payload = block.partition(terminator)
        has_http_header = separator and HTTP_CONTENT_TYPE_PATTERN.search(header)
        yield (
            (header + http_header + separator, payload)
            if has_http_header
            else (header, block)
        )


def _parse_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek().startswith(GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            records, buffered_bytes = [], 0
            for head, payload in _parse_records(stream, path):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a directory of plain or gzipped WARC files. Corrupt files raise an error.

    Each task loads one raw file (at most 2 GB) into memory and decompresses it record by record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(files, _parse_files, "head binary, payload binary")
