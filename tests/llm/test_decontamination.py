"""Test detection of injected benchmark items, and alignment against a Smith-Waterman reference."""

import random
import re

import numpy as np
from pyspark.sql.functions import col

from eventloom.llm import queries
from eventloom.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from eventloom.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_random_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


def make_benchmark_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "item_id long, text string")


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (
                MATCH_SCORE if item_word == passage_word else MISMATCH_SCORE
            )
            row.append(
                max(0, diagonal, prev_row[j + 1] + GAP_SCORE, row[-1] + GAP_SCORE)
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_score_and_span_match_reference():
    rng = np.random.default_rng(0)
    for _ in range(400):
        item, passage = (
            rng.integers(4, size=rng.integers(max_len)) for max_len in (12, 30)
        )
        result = align(item, passage)
        assert result.points == reference_alignment_score(item, passage)
        assert result.points == reference_alignment_score(
            item, passage[result.start : result.end]
        )


def test_matches_exact_edited_and_partial_copies_but_not_clean_texts(spark):
    item = random_text(1, 40)
    words = item.split()
    copies = [
        item,
        ",\n".join(words).upper(),
        replace_random_words(item, 10, seed=1),
        " ".join(word + " well" * (i % 5 == 0) for i, word in enumerate(words)),
        " ".join(words[20:] + words[:20]),
        " ".join(words[7:20]),
    ]
    clean = [" ".join(words[7:19]), " ".join(reversed(words))]
    texts = [
        f"{random_text(n + 2, 300)} {text} {random_text(n + 20, 99)}"
        for n, text in enumerate(copies + clean)
    ]
    matches = find_benchmark_matches(
        make_corpus_df(spark, texts + EDGE_CASE_TEXTS), make_benchmark_df(spark, [item])
    )
    assert collect_sorted_tuples(matches, "doc_id") == [
        (doc_id,) for doc_id in range(len(copies))
    ]
    assert collect_sorted_tuples(matches.where("doc_id IN (0, 5)")) == [
        (0, 0, 1.0, 300, 340),
        (5, 0, 13 / 40, 300, 313),
    ]


def test_seeded_search_matches_brute_force_alignment(spark, nothing_fits_broadcast):
    rng = random.Random(3)
    items = [random_text(seed, rng.randint(16, 40), 2000) for seed in range(6)]
    texts = [
        f"{random_text(n + 10, rng.randrange(300), 2000)} {replace_random_words(items[n % 6], n % 7, n)} {random_text(n, 9)}"
        for n in range(42)
    ]
    expected = [
        (doc_id, item_id, raw_score / (MATCH_SCORE * len(item.split())))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (raw_score := reference_alignment_score(item.split(), text.split()))
        >= min(len(item.split()), MATCH_SCORE * 13)
    ]
    matches = find_benchmark_matches(
        make_corpus_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(matches, "doc_id", "item_id", "score") == expected


def test_matches_frequent_item_and_item_at_end_of_long_text(spark):
    items = [random_text(1, 20), random_text(2, 9)]
    texts = [f"{random_text(n + 5, 10)} {items[0] * (n % 3 == 0)}" for n in range(900)]
    docs = make_corpus_df(spark, [*texts, f"{random_text(3, 200_000)} {items[1]}"])
    matches = find_benchmark_matches(docs, make_benchmark_df(spark, items))
    assert collect_sorted_tuples(matches, "doc_id", "item_id") == [
        *((n, 0) for n in range(0, 900, 3)),
        (900, 1),
    ]


def test_handles_nulls_duplicates_and_short_texts_in_both_inputs(spark):
    item = random_text(1, 20)
    rows = [(None, item), (1, item), (1, item), (2, None), (3, "yes no")]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    items = [(5, item), (5, item), (7, item), (None, item), (8, None), (9, "yes no")]
    matches = find_benchmark_matches(
        docs, make_df(spark, items, "item_id long, text string")
    )
    report = collect_sorted_tuples(
        contamination_report(docs, matches),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert report == [
        (None, True, 3, 7),
        *[(1, True, 3, 7)] * 2,
        *[(n, False, 0, None) for n in (2, 3)],
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs, matches)
    ) == collect_sorted_tuples(docs.where("doc_id > 1"))


def test_empty_tables_have_no_matches(spark):
    assert find_benchmark_matches(
        make_corpus_df(spark, []), make_benchmark_df(spark, ["a b c d"])
    ).isEmpty()
    assert find_benchmark_matches(
        make_corpus_df(spark, ["a b c d"]), make_benchmark_df(spark, [])
    ).isEmpty()


def test_reports_every_document_containing_a_full_item(spark, shop_data):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [normalize(row["text"]) for row in read_table_rows(shop_data, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(shop_data, "documents")
    }
    expected_ids = sorted(
        (n,) for n, text in texts.items() if any(item in text for item in items)
    )
    report = queries.benchmark_contamination(spark, shop_data)
    assert report.count() == len(texts)
    assert (
        expected_ids
        and collect_sorted_tuples(report.where(col("score") == 1), "doc_id")
        == expected_ids
    )
