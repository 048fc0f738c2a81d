"""Tests for the five corpus pipeline stages, each run on the previous stage's output."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventloom.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support import make_arrow_table, make_df, collect_sorted_tuples


def random_language_text(lang, seed, num_words=80):
    rng = random.Random(seed)
    alphabet = {"aa": "abcdefghijkl", "zz": "nopqrstuvwxyz"}[lang]
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


BENCHMARK_ITEM = random_language_text("aa", -1000, 30)


def make_document(doc_id, text, lang="aa", source="site"):
    return doc_id, text, lang, source, text and len(text)


@pytest.fixture
def folder(tmp_path):
    benchmark_table = make_arrow_table(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return tmp_path


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, folder):
    clean_rows = [
        make_document(n, f"{random_language_text(lang, n)}\nmenu", lang)
        for n, lang in enumerate(["aa", "zz"] * 9)
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (18, random_language_text("zz", 18, 30_000), None, None, None),
        make_document(20, None),
        (21, "", "aa", "site", 0),
        make_document(22, "404 !"),
        make_document(30, "menu"),
        make_document(40, random_language_text("aa", 2)),
        make_document(41, random_language_text("zz", 3) + " stop", "zz"),
        make_document(None, random_language_text("aa", 42)),
        make_document(50, f"{random_language_text('aa', 50)} {BENCHMARK_ITEM}"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(folder)), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_ids[name] = {
            row[0]
            for row in collect_sorted_tuples(
                docs_df.select("doc_id").subtract(output_df.select("doc_id"))
            )
        }
        docs_df = output_df
    assert removed_ids["language_id"] - {30} == {20, 21, 22}
    assert removed_ids["language_id"] | removed_ids["line_dedup"] == {20, 21, 22, 30}
    assert removed_ids["near_dedup"] == {40, 41, None}
    assert removed_ids["decontamination"] == {50}
    expected = [
        (doc_id, text.removesuffix("\nmenu"), n_chars - 5)
        for doc_id, text, _, _, n_chars in clean_rows
    ]
    assert collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == [
        *expected,
        (18, rows[19][1], None),
    ]

    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(folder))
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, docs_df, str(folder))
    )
    assert collect_sorted_tuples(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_empty_corpus_produces_no_sequences(spark, folder):
    pq.write_table(make_arrow_table([], DOCUMENTS_SCHEMA), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
