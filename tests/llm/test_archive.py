"""Round-trip tests for WARC files and the archive. The corrupt files are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.sql.functions import lit

from eventloom.llm import plain_sql, queries
from eventloom.llm.archive import restore_records, store_records
from eventloom.llm.warc import (
    get_header_field,
    extract_page_id,
    build_page_records,
    read_warc,
    write_warc,
)
from tests.llm.support import query_duckdb, with_conflicting_columns
from tests.support import assert_same_rows, at, make_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "head binary, payload binary"
URL = "https://example.com/"


def make_page_records(spark, pages):
    return build_page_records(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)), at("01 12:00")
    )


def test_writes_exact_record_bytes(spark, tmp_path):
    write_warc(
        make_page_records(spark, [(7, f"{URL}a b\r\nX: y", "é")]),
        str(tmp_path / "out"),
        "none",
    )
    http = "HTTP/1.1 200 OK\nContent-Type: text/html; charset=utf-8\nContent-Length: 2\n\né"
    expected = (
        "WARC/1.1\nWARC-Type: response\nWARC-Record-ID: <urn:eventloom:page:7>\n"
        f"WARC-Date: 2025-06-01T12:00:00Z\nWARC-Target-URI: {URL}a%20b%0D%0AX:%20y\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256('é'.encode()).hexdigest()}\n"
        f"Content-Type: application/http; msgtype=response\nContent-Length: 80\n\n{http}\n\n"
    )
    written = b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part-*"))
    assert written == expected.replace("\n", "\r\n").encode()


@pytest.mark.parametrize("large", [False, True])
def test_pages_round_trip_through_warc_and_archive(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("nothing_fits_broadcast")
    htmls = (
        ["é" * 50] * 30
        + ["x" * 99] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n\x00" * 400_000]
    )
    pages = [(-i, URL, html) for i, html in enumerate(htmls)]
    records = make_page_records(
        spark, [*pages, pages[29], (None, URL, "no id"), (1, None, "no url")]
    )
    write_warc(records, str(tmp_path / "files"))
    store_records(read_warc(spark, str(tmp_path / "files")), str(tmp_path / "archive"))
    restored = restore_records(spark, str(tmp_path / "archive"))

    assert collect_sorted_tuples(restored, "head", "payload") == collect_sorted_tuples(
        records
    )
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 4
    fields = (
        extract_page_id("WARC-Record-ID"),
        get_header_field("warc-type"),
        extract_page_id("WARC-Refers-To"),
    )
    expected_headers = {True: ("revisit", -29), False: ("response", None)}
    assert collect_sorted_tuples(restored, *fields, "content")[:-1] == [
        (page_id, *expected_headers[page_id > -29], (html or "").encode())
        for page_id, _, html in reversed(pages)
    ]


def test_restores_third_party_warc_records_exactly(spark, tmp_path):
    blocks = {
        b"WARC-Type: warcinfo\r\nX-Odd:  \xff spacing ": b"software: x\r\n\r\nmore",
        b"warc-type: response\r\ncontent-type:application/http": b"HTTP/1.0 200\r\n\r\n\xfe\x00",
        b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha256:" + b"a" * 64: b"",
    }
    originals = [
        b"WARC/1.0\r\n%b\r\ncontent-length:%d\r\n\r\n%b\r\n\r\n"
        % (fields, len(block), block)
        for fields, block in blocks.items()
    ] * 2
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    store_records(read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive"))
    restored = collect_sorted_tuples(restore_records(spark, str(tmp_path / "archive")))
    rebuilt = [head + payload + b"\r\n\r\n" for head, payload, _ in restored]
    assert sorted(rebuilt) == sorted(originals)
    assert {content for _, _, content in restored} == {
        b"software: x\r\n\r\nmore",
        b"\xfe\x00",
        None,
    }


@pytest.mark.parametrize("damage", ["altered", "missing"])
def test_raises_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    store_records(make_page_records(spark, [(1, URL, "page")]), str(tmp_path / "good"))
    payloads = spark.read.parquet(str(tmp_path / "good/payloads")).withColumn(
        "content", lit(b"x")
    )
    payloads.where(lit(damage == "altered")).write.parquet(
        str(tmp_path / "bad/payloads")
    )
    spark.read.parquet(str(tmp_path / "good/headers")).write.parquet(
        str(tmp_path / "bad/headers")
    )
    with pytest.raises(Exception, match="no intact payload"):
        restore_records(spark, str(tmp_path / "bad")).collect()


def test_raises_on_digest_mismatch_or_truncated_file(spark, tmp_path):
    altered = make_page_records(spark, [(1, URL, "page")]).withColumn(
        "payload", lit(b"rage")
    )
    with pytest.raises(Exception, match="does not match its digest"):
        store_records(altered, str(tmp_path / "archive"))
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_handles_empty_archive_and_null_record(spark, tmp_path):
    store_records(make_page_records(spark, []), str(tmp_path / "empty"))
    assert restore_records(spark, str(tmp_path / "empty")).isEmpty()
    store_records(
        make_df(spark, [(None, None)], RECORDS_SCHEMA), str(tmp_path / "nulls")
    )
    assert collect_sorted_tuples(restore_records(spark, str(tmp_path / "nulls"))) == [
        (None, b"", b"")
    ]


def test_archived_pages_match_reference_sql(spark, shop_data):
    expected = query_duckdb(plain_sql.ARCHIVED_PAGES, shop_data)
    assert_same_rows(queries.archived_pages(spark, shop_data), expected)
