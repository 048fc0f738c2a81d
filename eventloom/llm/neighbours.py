"""Nearest neighbour search with LSH candidate generation and exact Euclidean re-ranking.

Vectors and probes are co-located by bucket in one shuffle. Large buckets are split into vector
blocks and query blocks, so a task holds at most one block of each and no candidates are dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from eventloom.frames import union_by_name
from eventloom.llm.corpus import deduplicate_by_id
from eventloom.llm.multiprobe import HashTables
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import Batches, map_groups, map_partitions
from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 1024
ROW_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 8192
# Well above the relative rounding error of a squared distance computed from dot products.
ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SearchConfig:
    """LSH index settings: `tables` with `hashes` projections each, and `probes` buckets per table.

    The slot width is tuned on at most `trial_vectors` indexed vectors, sampled by id hash. It is
    the smallest width that reaches `recall` against their true neighbours in the full dataset.
    """

    tables: int = 8
    hashes: int = 12
    probes: int = 64
    recall: float = 0.98
    trial_vectors: int = 256
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")


def select_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the `id` and `vector` of each row that is valid for search.

    Drops rows with a null id and vectors that are null, all zero, or contain a null or non-finite
    value. Only vectors with the most common dimension are kept (the largest, on a tie). Duplicate
    ids are resolved by keeping the greatest vector.
    """
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_df = rows.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    ).where(is_finite & exists("vector", lambda x: x != 0))
    dimension_counts_df = valid_df.groupBy(size("vector").alias("length")).count()
    expected_dim = dimension_counts_df.agg(
        F.max(struct("count", "length"))["length"]
    ).first()[0]
    return deduplicate_by_id(
        valid_df.where(size("vector") == lit(expected_dim)), "id", "vector"
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def _with_buckets(
    vectors_df: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def add_buckets(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                rows = batch[start : start + ROW_BATCH_SIZE]
                buckets = bucket_fn(_to_matrix(rows["vector"])).reshape(len(rows), -1)
                bucket_lists = RaggedArray.of_lengths(
                    buckets.ravel(), [buckets.shape[1]] * len(rows)
                ).to_lists()
                yield rows.append_column("buckets", bucket_lists)

    schema = f"{vectors_df.schema.toDDL()}, buckets array<long>"
    return materialize(map_partitions(vectors_df, add_buckets, schema), "buckets")


def _nearest_in_cell(cell: pa.RecordBatch, k: int) -> dict:
    """Return each query's `k` nearest neighbours within a cell.

    Candidates are preselected with dot products, then scored from element-wise differences.
    """
    ids = cell["id"].to_numpy()
    points = _to_matrix(cell["vector"])
    is_query = cell["is_query"].to_numpy(zero_copy_only=False)
    query_indices = np.flatnonzero(is_query)
    vector_indices = np.flatnonzero(~is_query)
    is_candidate = ids[query_indices, None] != ids[vector_indices]
    if len(vector_indices) > k + 1:
        centred = points - points[0]
        sq_norms = (centred**2).sum(axis=1)
        approx_scores = (
            sq_norms[vector_indices]
            - 2 * centred[query_indices] @ centred[vector_indices].T
        )
        is_candidate &= (
            approx_scores
            <= np.partition(approx_scores, k, axis=1)[:, [k]]
            + ROUNDING_TOLERANCE * sq_norms.max()
        )
    rows, columns = np.nonzero(is_candidate)
    left = query_indices[rows]
    right = vector_indices[columns]
    scores = np.empty(len(rows))
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        chunk = slice(start, start + PAIR_BATCH_SIZE)
        scores[chunk] = np.sqrt(
            ((points[left[chunk]] - points[right[chunk]]) ** 2).sum(axis=1)
        )
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = np.lexsort((ids[right], scores, rows))[ranks < k]
    return {
        "query_id": ids[left[top_k]],
        "vec_id": ids[right[top_k]],
        "score": scores[top_k],
    }


def _nearest_by_bucket(
    vectors_df: DataFrame, queries_df: DataFrame, k: int
) -> DataFrame:
    """Return each query's `k` nearest neighbours among vectors that share one of its `buckets`."""
    is_query = col("is_query")
    entries_df = union_by_name(
        vectors_df.withColumn("is_query", lit(False)),
        queries_df.withColumn("is_query", lit(True)),
    ).select("id", "vector", "is_query", explode("buckets").alias("bucket"))
    block_counts_df = materialize(
        entries_df.groupBy("bucket")
        .agg(
            ceil(count_if(~is_query) / BLOCK_VECTORS).alias("vector_blocks"),
            ceil(count_if(is_query) / BLOCK_QUERIES).alias("query_blocks"),
        )
        .where("vector_blocks > 0 AND query_blocks > 0"),
        "bucket-grids",
    )

    def explode_blocks(count_column: str, is_partitioned: Column) -> Column:
        hashed_block = array(pmod(xxhash64("id"), col(count_column)))
        return explode(
            when(is_partitioned, hashed_block).otherwise(
                sequence(lit(0), col(count_column) - 1)
            )
        )

    cells_df = (
        lookup_join(entries_df, block_counts_df, "bucket", "inner")
        .withColumn("vector_block", explode_blocks("vector_blocks", ~is_query))
        .withColumn("query_block", explode_blocks("query_blocks", is_query))
        .drop("vector_blocks", "query_blocks")
    )
    candidates_df = map_groups(
        cells_df,
        ["bucket", "vector_block", "query_block"],
        lambda cell: _nearest_in_cell(cell, k),
        "query_id long, vec_id long, score double",
    )
    # Duplicate pairs from different tables share a dense rank. Spark also applies the top-k limit
    # before the shuffle.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k).distinct()


def exact_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 10
) -> DataFrame:
    """Run a blockwise brute-force search, with the same output format as `nearest_neighbours`."""
    single_bucket = {"buckets": array(lit(0).cast("long"))}
    return _nearest_by_bucket(
        vectors_df.withColumns(single_bucket), queries_df.withColumns(single_bucket), k
    )


def _fit_tables(
    vectors_df: DataFrame, k: int, search: SearchConfig
) -> HashTables | None:
    """Fit LSH tables to the target recall on a sample. Return None if no vector has a neighbour."""
    sample_df = materialize(
        vectors_df.orderBy(xxhash64("id"), "id").limit(search.trial_vectors), "trials"
    )
    ground_truth_df = exact_neighbours(vectors_df, sample_df, k).join(
        sample_df.toDF("query_id", "query"), "query_id"
    )
    pairs = vectors_df.join(
        broadcast(ground_truth_df), col("id") == col("vec_id")
    ).toArrow()
    if not len(pairs):
        return None
    queries, neighbours = (
        _to_matrix(pairs[name].combine_chunks()) for name in ("query", "vector")
    )
    tables = HashTables.draw(
        queries.shape[1], search.tables, search.hashes, search.seed
    )
    return tables.fitted(queries, neighbours, search.probes, search.recall)


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs must come from `select_valid_vectors`. The score is the double-precision Euclidean
    distance, ties are broken by smallest id, and a query never matches its own id. Queries whose
    probes return fewer than `k` vectors fall back to brute-force search.
    """
    # Ties are broken by smallest id, so only the first k + 1 copies of a vector are needed.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates_df = (
        vectors_df.withColumn("place", row_number)
        .where(col("place") <= k + 1)
        .drop("place")
    )
    candidates_df = materialize(candidates_df, "vectors")
    tables = _fit_tables(candidates_df, k, search)
    if tables is None:
        return exact_neighbours(candidates_df, queries_df, k)
    indexed_df = _with_buckets(candidates_df, tables.buckets)
    probes_df = _with_buckets(
        queries_df, lambda points: tables.probes(points, search.probes)
    )
    neighbours_df = materialize(
        _nearest_by_bucket(indexed_df, probes_df, k), "neighbours"
    )
    complete_ids_df = neighbours_df.where(col("rank") == k).select(
        col("query_id").alias("id")
    )
    fallback_df = materialize(
        probes_df.drop("buckets").join(complete_ids_df, "id", "left_anti"),
        "short-queries",
    )
    if fallback_df.isEmpty():
        return neighbours_df
    complete_df = neighbours_df.join(
        complete_ids_df.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_df.unionByName(exact_neighbours(candidates_df, fallback_df, k))


def measured_recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact_df` is empty."""
    hits_df = retrieved_df.select("query_id", "vec_id", lit(1.0).alias("hit"))
    recall_df = (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .fillna({"hit": 0.0})
        .agg(avg("hit"))
    )
    return recall_df.fillna(1.0).first()[0]
