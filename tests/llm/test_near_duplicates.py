"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventloom.llm import near_duplicates as module
from eventloom.llm import plain_sql, queries
from eventloom.llm.minhash import SimilarityConfig
from eventloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_random_words,
    lowered_words,
    random_text,
    query_duckdb,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


def brute_force_clusters(texts, shingle_size=5):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    roots = list(range(len(shingle_sets)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (
            roots[left_id] != roots[right_id]
            and left
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the number of documents in each comparison cell passed to `map_groups`."""
    sizes, original_map_groups = [], module.map_groups

    def spy_map_groups(df, keys, func, schema):
        sizes.extend(
            size
            for (size,) in collect_sorted_tuples(df.groupBy(*keys).count(), "count")
        )
        return original_map_groups(df, keys, func, schema)

    monkeypatch.setattr(module, "map_groups", spy_map_groups)
    return sizes


def test_minhash_values_collide_independently_at_jaccard_rate():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}_{word}" for word in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts))).values
    collisions = np.equal(*signatures.reshape(-1, 2, 128).swapaxes(0, 1)).sum(axis=1)
    assert abs(collisions.mean() - 128 * 0.8) < 0.4
    assert abs(collisions.var() / (128 * 0.8 * 0.2) - 1) < 0.12
    assert collisions.min() >= config.min_collisions


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = random_text(1, 104).split()
    chain_words = random_text(2, 400).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
        *(" ".join(chain_words[start : start + 104]) for start in range(200, -1, -10)),
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "école ÉCOLE İstanbul ΟΔΟΣ é ́x",
        "a " * 5,
        "a " * 500,
        random_text(3, 150_000),
        replace_random_words(random_text(3, 150_000), 1000, seed=0),
    ]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected[:24]] == [0, 0, 2, *[3] * 21]
    assert (
        collect_sorted_tuples(
            find_near_duplicates(with_conflicting_columns(make_corpus_df(spark, texts)))
        )
        == expected
    )


def test_finds_all_matches_across_small_blocks(
    spark, monkeypatch, nothing_fits_broadcast
):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 25_000)
    rng = random.Random(4)
    texts = [
        replace_random_words(random_text(n % 3, 200), rng.randint(1, 6), seed=n)
        for n in range(330)
    ]
    texts += [
        replace_random_words(rng.choice(texts), rng.randint(0, 5), seed=-n)
        for n in range(120)
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 50 < sum(row[3] for row in expected) < 300
    assert (
        collect_sorted_tuples(
            find_near_duplicates(make_corpus_df(spark, texts).repartition(5))
        )
        == expected
    )


def test_large_cluster_is_split_across_cells_with_minimal_replication(
    spark, monkeypatch, cell_sizes
):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 200_000)
    texts = [
        *(replace_random_words(random_text(0, 200), 4, seed) for seed in range(3000)),
        random_text(0, 200),
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(make_corpus_df(spark, texts)).agg(F.max("component_id"))
    ) == [(0,)]
    assert max(cell_sizes) < 250 and sum(cell_sizes) < 1.05 * len(texts)


def test_finds_all_template_page_matches_with_minimal_replication(
    spark, monkeypatch, cell_sizes
):
    def render_page(*fields):
        words = random_text(0, 184).split()
        words[20:170:30] = [
            f"field{index}_{value}" for index, value in enumerate(fields)
        ]
        return " ".join(words)

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 70_000)
    # Pages with one matching field share 160 of 200 shingles, exactly the Jaccard threshold.
    texts = [render_page(n, n, n, n, n) for n in range(600)]
    texts += [render_page(n, *[f"other{n}"] * 4) for n in range(8)]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected] == [*range(600), *range(8)]
    assert (
        collect_sorted_tuples(find_near_duplicates(make_corpus_df(spark, texts)))
        == expected
    )
    assert sum(cell_sizes) < 1.1 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text(1, 100)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, "x"),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.where("doc_id != 7").distinct())
    assert find_near_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_duplicate_groups_match_reference_sql(spark, shop_data):
    expected = query_duckdb(plain_sql.DUPLICATE_GROUPS, shop_data)
    assert_same_rows(queries.duplicate_groups(spark, shop_data), expected)
