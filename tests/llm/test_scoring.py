"""Tests for the hidden Markov model against path enumeration, and token counts against a Counter."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventloom.llm import queries, scoring
from eventloom.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel, fit_hmm
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.scoring import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    lowered_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_single_row

RNG = np.random.default_rng(0)
CHAIN = HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = RaggedArray.of_lengths(RNG.integers(4, size=16), [3, 1, 6, 3, 3])


def enumerate_path_probabilities(symbols):
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(CHAIN.transitions[step] for step in pairwise(path))
        yield path, CHAIN.start[path[0]] * transition_prob * CHAIN.emissions[
            symbols, path
        ].prod()


def reference_counts(rows):
    """Compute every expected column except `score` from (doc_id, text, held_out) rows."""
    docs = [
        (doc_id, [*lowered_words(text), None], held_out)
        for doc_id, text, held_out in rows
    ]
    counts = Counter(
        token for _, tokens, held_out in docs if not held_out for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, tokens, held_out in docs
    ]


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_path_probabilities(s)))
        for s in SEQUENCES
    ]
    assert CHAIN.log10_likelihoods(SEQUENCES) == pytest.approx(expected, abs=1e-12)


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_path_probabilities(symbols))
        for path, prob in enumerate_path_probabilities(symbols):
            row_indices = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(expected, (row_indices, [*path, *path]), prob / likelihood)
    assert CHAIN.expected_counts(SEQUENCES) == pytest.approx(expected, abs=1e-12)


def test_distributed_training_recovers_two_latent_topics(spark):
    rng = np.random.default_rng(1)
    symbols = rng.integers(3, size=(300, 40)) + 3 * rng.integers(2, size=(300, 1))
    sequences = RaggedArray.of_lengths(symbols.ravel().astype(SYMBOL_TYPE), [40] * 300)
    train_df = spark.createDataFrame(pa.table({"symbols": sequences.to_binaries()}))
    settings = ((1, 1), (5, 1), (5, 8))
    models = [
        fit_hmm(train_df.repartition(partitions), np.ones(6), 2, iterations)
        for partitions, iterations in settings
    ]
    baseline_score, distributed_score, converged_score = (
        model.log10_likelihoods(sequences).mean() for model in models
    )
    assert (
        distributed_score == pytest.approx(baseline_score)
        and converged_score > baseline_score
    )
    assert converged_score == pytest.approx(math.log10(0.5 / 3**40), rel=0.01)


def test_common_word_lookup_and_join_score_edge_cases_identically(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_WORD_SYMBOLS", 0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        random_text(1, 60_000, 300),
        *(random_text(n, 200, 3000) for n in range(30)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    lookup_scores_df = score_texts(docs_df, col("doc_id") % 3 == 1, iterations=1)
    monkeypatch.setattr(scoring, "MAX_COMMON_WORDS", 1000)
    join_scores_df = score_texts(docs_df, col("doc_id") % 3 == 1, iterations=1)
    assert_same_rows(join_scores_df, lookup_scores_df)
    expected = reference_counts(
        (doc_id, text, (doc_id or 0) % 3 == 1) for doc_id, text in rows
    )
    assert_same_rows(join_scores_df.drop("score"), expected)
    assert join_scores_df.where(~col("score").between(-1e9, 0)).isEmpty()


def test_empty_training_set_yields_uniform_symbol_distribution(spark):
    untrained_row = collect_single_row(
        score_texts(make_corpus_df(spark, ["a b"]), lit(True), iterations=1)
    )
    assert untrained_row["base_score"] == 0
    assert untrained_row["score"] == pytest.approx(
        -3 * math.log10(scoring.NUM_SUFFIX_BUCKETS + 1)
    )
    assert score_texts(make_corpus_df(spark, []), lit(False), iterations=1).isEmpty()


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, shop_data):
    scored_df = queries.document_likelihoods(spark, shop_data)
    expected = reference_counts(
        (row["doc_id"], row["text"], zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in read_table_rows(shop_data, "documents")
    )
    assert_same_rows(scored_df.drop("score"), expected)
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert scored_df.where("held_out").agg(gain_per_token).first()[0] > 0.2
