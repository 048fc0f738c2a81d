"""Test per-site boilerplate removal against handwritten cases and reference SQL."""

import pytest
from pyspark.sql.functions import col

from eventloom.llm import plain_sql, queries
from eventloom.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.support import query_duckdb, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

PAGES_SCHEMA = "doc_id long, site string, text string"


def run_boilerplate_removal(spark, pages, **options):
    docs = make_df(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    result = drop_boilerplate(with_conflicting_columns(docs), col("site"), **options)
    assert result.columns == with_conflicting_columns(docs).columns
    return [
        row[1:]
        for row in collect_sorted_tuples(result, "doc_id", "text", "lines_dropped")
    ]


@pytest.mark.parametrize("large", [False, True])
def test_drops_only_lines_above_max_share_per_host(spark, request, large):
    if large:
        request.getfixturevalue("nothing_fits_broadcast")
    pages = [
        (site, f"body {n}" + "\nmenu" * (n < pages_with_menu))
        for site, pages_with_menu in (("above", 4), ("exactly", 3), (None, 10))
        for n in range(10)
    ]
    expected = [
        (
            (text, 0)
            if site == "exactly"
            else (text.removesuffix("\nmenu"), text.count("menu"))
        )
        for site, text in pages
    ]
    assert run_boilerplate_removal(spark, pages, max_share=0.3, min_pages=2) == expected


def test_ignores_surrounding_whitespace_and_preserves_blank_lines_and_nulls(spark):
    texts = ["menu\r\n\n a\n", "\tmenu \nb\nmenu", "menu", "Menu\nc\nc\nc", None, ""]
    expected = [("\n a\n", 1), ("b", 2), ("", 1), (texts[3], 0), (None, 0), ("", 0)]
    assert (
        run_boilerplate_removal(spark, [("x", text) for text in texts], min_pages=3)
        == expected
    )


def test_leaves_duplicate_pages_and_small_sites_unchanged(spark):
    pages = [*[("x", "an\narticle")] * 50, *(("y", f"menu\n{n}") for n in range(3))]
    assert run_boilerplate_removal(spark, pages) == [(text, 0) for _, text in pages]
    assert run_boilerplate_removal(spark, []) == []


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(50_000))
    pages = [("x", f"{boilerplate}\nbody {n}") for n in range(4)]
    assert run_boilerplate_removal(spark, pages) == [
        (f"body {n}", 50_000) for n in range(4)
    ]


def test_extracts_normalized_host_from_url(spark):
    hosts = {
        "HTTPS://me:pw@WWW.Example.com.:8080/a b?x=//y": "example.com",
        "//m.example.net#top": "m.example.net",
        "no url": None,
        None: None,
    }
    urls = make_df(spark, [(url,) for url in hosts], "url string")
    assert dict(collect_sorted_tuples(urls, "url", extract_host("url"))) == hosts


def test_boilerplate_removal_matches_reference_sql(spark, shop_data):
    expected = query_duckdb(plain_sql.DOCUMENTS_WITHOUT_BOILERPLATE, shop_data)
    assert any(row["lines_dropped"] for row in expected)
    assert_same_rows(queries.documents_without_boilerplate(spark, shop_data), expected)
