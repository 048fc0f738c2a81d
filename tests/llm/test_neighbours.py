"""Tests for nearest-neighbour search against a brute-force reference."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from eventloom.llm import neighbours, queries
from eventloom.llm.multiprobe import HashTables
from eventloom.llm.neighbours import (
    SearchConfig,
    exact_neighbours,
    measured_recall,
    nearest_neighbours,
    select_valid_vectors,
)
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_df(spark, points):
    return select_valid_vectors(
        make_df(spark, list(enumerate(points)), EMBEDDINGS_SCHEMA)
    )


def brute_force_neighbours(points, query_ids, k=10):
    points = np.array(points, float)
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1)).tolist()
        ranked = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        )


def test_probe_order_matches_perturbations_sorted_by_score():
    tables = HashTables.draw(5, tables=2, hashes=4, seed=1)
    point = np.linspace(-1, 2, 5)
    for table, probes in enumerate(tables.probes(point[None], 30)[0]):
        bucket_offsets = (
            point @ tables.directions[:, table] + tables.shifts[table]
        ) % 1
        perturbations = np.array(list(product((0, -1, 1), repeat=4)))
        scores = (
            (perturbations == -1) * bucket_offsets**2
            + (perturbations == 1) * (1 - bucket_offsets) ** 2
        ).sum(axis=1)
        bucket_deltas = perturbations[np.argsort(scores)[:30]] @ tables.weights[table]
        assert list(probes) == list(
            tables.buckets(point[None])[0, table] + bucket_deltas
        )


def test_blocked_search_is_exact_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    points = (1e6 + np.random.default_rng(0).integers(1, 4, (300, 4))).tolist()
    vectors_df = make_vectors_df(spark, points)
    result_df = exact_neighbours(vectors_df, vectors_df.where("id % 10 = 0"))
    assert collect_sorted_tuples(result_df) == list(
        brute_force_neighbours(points, range(0, 300, 10))
    )


def test_recall_on_clustered_data_with_one_third_identical_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 24))[rng.integers(40, size=4500)] + rng.normal(
        0, 0.2, (4500, 24)
    )
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, points.tolist())
    queries_df = vectors_df.where("id % 50 = 0")
    result_df = nearest_neighbours(vectors_df, queries_df)
    assert measured_recall(result_df, exact_neighbours(vectors_df, queries_df)) >= 0.9
    assert collect_sorted_tuples(result_df.where("query_id = 3000")) == list(
        brute_force_neighbours(points, [3000])
    )


def test_outlier_query_returns_exact_neighbours(spark):
    points = [*np.random.default_rng(2).normal(size=(400, 6)).tolist(), [1e4] * 6]
    vectors_df = make_vectors_df(spark, points)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("id >= 399"), search=SearchConfig(trial_vectors=20)
    )
    assert result_df.count() == 20
    assert collect_sorted_tuples(result_df.where("query_id = 400")) == list(
        brute_force_neighbours(points, [400])
    )


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3.0, 4.0]),
        (10, [3.0, 4.0]),
        (11, [6.0, 8.0]),
        (None, [1, 1]),
    ]
    vectors_df = select_valid_vectors(
        with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted_tuples(nearest_neighbours(vectors_df, vectors_df)) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]


@pytest.mark.parametrize("points", [[], [[1.0]]])
def test_returns_no_rows_without_candidates(spark, points):
    vectors_df = make_vectors_df(spark, points)
    assert nearest_neighbours(vectors_df, vectors_df).isEmpty()


def test_handles_identical_vectors_and_empty_query_set(spark):
    vectors_df = make_vectors_df(spark, [[1.0, 2.0]] * 3)
    assert collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df, k=1), "vec_id"
    ) == [(0,), (0,), (1,)]
    assert nearest_neighbours(vectors_df, vectors_df.where(lit(False))).isEmpty()


def test_recall_and_scores_on_all_embeddings(spark, large_shop_data):
    points = [
        row["embedding"] for row in read_table_rows(large_shop_data, "embeddings")
    ]
    all_pairs = list(
        brute_force_neighbours(points, range(0, len(points), 100), k=len(points))
    )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in all_pairs}
    ground_truth = {
        (query_id, vec_id) for query_id, rank, vec_id, _ in all_pairs if rank <= 10
    }
    actual = collect_sorted_tuples(queries.embedding_neighbours(spark, large_shop_data))
    assert len(actual) == len(ground_truth)
    assert all(
        score == scores[query_id, vec_id] for query_id, _, vec_id, score in actual
    )
    assert sum(
        (query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(ground_truth)
