"""Cluster near-duplicate documents with an inverted-index join on MinHash signatures.

1. Link documents with identical shingle sets and keep one representative for the later steps.
2. Index each document by its signature's (coordinate, value) pairs, or *tokens*. Two documents with
   enough collisions must share one of their rarest tokens, the *prefix*. Most documents share no
   prefix token and are filtered out here, so their full shingle sets are never stored.
3. Partition the rest into bounded-size *blocks*, keyed by a representative document (the *leader*)
   of their long posting lists. Count collisions in each block and verify matches on the full sets.
4. Prune posting lists whose documents are all connected or all compared, and documents with too
   many unique shingles. Compare each remaining document against the other blocks that may still
   contain a match.

No step materializes candidate pairs: a task emits at most one edge per input document.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventloom.frames import union_by_name
from eventloom.llm.corpus import semi_join, anti_join, deduplicate_by_id, select_texts
from eventloom.llm.minhash import SimilarityConfig
from eventloom.llm.tasks import map_groups, map_slices
from eventloom.operators.identity import connected_components
from eventloom.operators.joins import lookup_join, salted_join
from eventloom.sources.scratch import materialize

# Target number of shingles per block. The per-document overhead also bounds documents per block.
BLOCK_SHINGLES = 1_000_000
DOCUMENT_OVERHEAD = 1000
MOST_TYPICAL_FIRST = [("typicality", "descending"), ("doc_id", "descending")]


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = config.shingle_sets(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": config.signatures(sets).to_lists(),
            }
        )

    schema = "doc_id long, n_shingles long, fingerprint binary, signature array<long>"
    return map_slices(texts_df, sketch_batch, schema)


def _compute_shingle_sets(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = config.shingle_sets(batch["text"])
        columns = [batch["doc_id"], sets.to_lists(), config.signatures(sets).to_lists()]
        return pa.record_batch(columns, ["doc_id", "shingles", "signature"])

    return map_slices(
        texts_df,
        shingle_batch,
        "doc_id long, shingles array<long>, signature array<long>",
    )


def _find_exact_duplicate_edges(sketches_df: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest document id with the same shingle set."""
    canonical_df = (
        sketches_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("group"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        salted_join(
            sketches_df.select("doc_id", "fingerprint"), canonical_df, "fingerprint"
        )
        .where(col("doc_id") != col("group"))
        .select("doc_id", "group")
    )


def _build_postings(sketches_df: DataFrame) -> DataFrame:
    return sketches_df.select("doc_id", "n_shingles", posexplode("signature")).select(
        "doc_id", "n_shingles", xxhash64("pos", "col").alias("token")
    )


def _build_prefixes(sketches_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each candidate document's shared prefix tokens, rarest first.

    `typicality` is the total document frequency of all its shared tokens.
    """
    is_unique = col("holders") == 1
    # Count shared posting list lengths and unique tokens per document in a single pass.
    token_counts_df = materialize(
        _build_postings(sketches_df)
        .groupBy("token")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .groupBy(
            when(~is_unique, col("token")).alias("token"),
            when(is_unique, col("doc_id")).alias("doc_id"),
        )
        .agg(F.sum("holders").alias("n")),
        "token-tallies",
    )
    exceeds_unique_limit = col("n") > config.coordinates - config.min_collisions
    excluded_df = token_counts_df.where(col("token").isNull() & exceeds_unique_limit)
    candidate_ids_df = materialize(
        sketches_df.select("doc_id").join(excluded_df, "doc_id", "left_anti"),
        "hopeful-ids",
    )
    postings_df = materialize(
        _build_postings(semi_join(sketches_df, "doc_id", candidate_ids_df)), "postings"
    )
    doc_freqs_df = token_counts_df.where(col("token").isNotNull()).drop("doc_id")
    prefix_size = size("shared") - config.min_collisions + 1
    return (
        salted_join(postings_df, doc_freqs_df, "token")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("n", "token"))).alias("shared"),
            F.sum("n").alias("typicality"),
        )
        .withColumn("prefix", F.slice("shared.token", 1, prefix_size))
        .drop("shared")
    )


def _assign_blocks(members_df: DataFrame, namespace: str) -> DataFrame:
    """Hash-partition each `leader`'s documents into enough `blocks` to meet the target size."""
    total_size = F.sum(col("n_shingles") + DOCUMENT_OVERHEAD)
    block_counts_df = members_df.groupBy("leader").agg(
        ceil(total_size / BLOCK_SHINGLES).alias("blocks")
    )
    block_index = pmod(xxhash64("doc_id"), col("blocks"))
    return (
        lookup_join(
            members_df.drop("blocks"),
            block_counts_df.where(col("blocks") > 1),
            "leader",
        )
        .fillna({"blocks": 1})
        .withColumn("block", xxhash64(lit(namespace), "leader", block_index))
    )


def _with_leaders(prefixes_df: DataFrame) -> DataFrame:
    """Add a `leader` column to use as the blocking key.

    The leader is found in two hops, each to the highest-`typicality` document in the longest prefix
    posting list. The second hop picks up a large cluster's outliers, which would otherwise form
    many tiny blocks that the whole cluster must be compared against.
    """
    with_longest_df = prefixes_df.withColumn("longest", element_at("prefix", -1))
    token_leaders_df = materialize(
        with_longest_df.withColumn("token", explode("prefix"))
        .groupBy("token")
        .agg(F.max(struct("typicality", "doc_id", "longest")).alias("head")),
        "list-heads",
    )
    first_hop_df = salted_join(
        with_longest_df.withColumnRenamed("longest", "token"), token_leaders_df, "token"
    )
    rekeyed_df = materialize(
        first_hop_df.withColumn("token", col("head.longest")).drop("head"), "onward"
    )
    second_hop_df = salted_join(rekeyed_df, token_leaders_df, "token")
    return second_hop_df.select(
        *prefixes_df.columns, col("head.doc_id").alias("leader")
    )


def _cluster_within_blocks(
    members_df: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster each block and add `group`, the id of the cluster's highest-`typicality` document.

    Each leader is replicated to all its blocks, so its near duplicates form one group in one pass.
    """
    leader_blocks_df = members_df.select(
        col("leader").alias("doc_id"), col("block").alias("cell")
    )
    replicas_df = members_df.join(leader_blocks_df.distinct(), "doc_id").where(
        col("cell") != col("block")
    )
    cells_df = union_by_name(
        members_df.withColumn("cell", col("block")), replicas_df
    ).join(shingles_df, "doc_id")
    columns = members_df.columns

    def cluster_cell(cell: pa.RecordBatch) -> dict:
        cell = cell.sort_by(MOST_TYPICAL_FIRST)
        ids = cell["doc_id"].to_numpy()
        is_original = cell["cell"].to_numpy() == cell["block"].to_numpy()
        groups = ids[config.connect(cell, groups=ids, met=ids)]
        return {name: cell[name].filter(is_original) for name in columns} | {
            "group": groups[is_original]
        }

    return map_groups(
        cells_df, ["cell"], cluster_cell, f"{members_df.schema.toDDL()}, group long"
    )


def _find_unresolved_postings(clustered_df: DataFrame) -> DataFrame:
    """Return the entries of posting lists whose documents are neither all connected nor compared.

    `is_stray` flags documents outside the group of the list's highest-`typicality` document.
    `smallest` is the minimum shingle set size in the list.
    """
    postings_df = clustered_df.withColumn("token", explode("prefix"))
    unresolved_tokens_df = materialize(
        postings_df.groupBy("token")
        .agg(
            F.max(struct("typicality", "doc_id", "group"))["group"].alias("main_group"),
            ((F.min("group") < F.max("group")) & (F.min("met") < F.max("met"))).alias(
                "is_open"
            ),
            F.min("n_shingles").alias("smallest"),
        )
        .where("is_open"),
        "open-lists",
    )
    entries_df = postings_df.select("token", "doc_id", "block", "group")
    is_outlier = (col("group") != col("main_group")).alias("is_stray")
    return lookup_join(entries_df, unresolved_tokens_df, "token", "inner").select(
        "token", is_outlier, "doc_id", "block", "smallest"
    )


def _prune_candidates(
    clustered_df: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep only the documents that may still have an undiscovered match.

    Both endpoints of a missing edge share an unresolved posting list. A shingle unique to one
    document across those lists cannot be in any intersection, and a match is at least as large as
    the smallest set in its list. This gives an upper bound on Jaccard similarity that prunes
    templated pages in linear time.
    """
    unresolved_df = materialize(
        _find_unresolved_postings(clustered_df)
        .groupBy("doc_id")
        .agg(F.min("smallest").alias("smallest")),
        "unsettled",
    )
    unique_counts_df = (
        semi_join(shingles_df, "doc_id", unresolved_df.select("doc_id"))
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("n_shingles") - coalesce("own", lit(0))
    min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
    return (
        clustered_df.join(unresolved_df, "doc_id")
        .join(unique_counts_df, "doc_id", "left")
        .where(100 * max_overlap >= config.min_percent * min_union)
        .select(clustered_df.columns)
    )


def _assign_candidate_blocks(postings_df: DataFrame) -> DataFrame:
    """Pair each document with every `other` block that may contain a match not yet compared.

    Every new edge involves an outlier (`is_stray`). Outliers are paired with all blocks in their
    posting list, and other documents only with blocks that contain outliers. A large cluster's
    lists mostly target the same set of blocks (a `route`), so routes are deduplicated per document
    before being expanded into blocks.
    """
    join_keys = ["token", "is_stray"]
    blocks_df = postings_df.groupBy("token", "block").agg(
        bool_or("is_stray").alias("has_stray")
    )
    outlier_flags = explode(array_distinct(array(lit(True), ~col("has_stray"))))
    targets_df = blocks_df.select(
        "token", outlier_flags.alias("is_stray"), col("block").alias("other")
    )
    routes_df = targets_df.groupBy(join_keys).agg(bit_xor("other").alias("route"))
    doc_routes_df = (
        salted_join(postings_df, routes_df, join_keys)
        .select("doc_id", "route")
        .distinct()
    )
    route_blocks_df = (
        targets_df.join(routes_df, join_keys).select("route", "other").distinct()
    )
    doc_blocks_df = salted_join(
        materialize(doc_routes_df, "travellers"), route_blocks_df, "route"
    )
    return doc_blocks_df.select("doc_id", "other").distinct()


def _find_cross_block_edges(
    clustered_df: DataFrame, shingles_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the edges between groups produced by within-block clustering."""
    clustered_df = clustered_df.withColumn("met", col("block"))
    clustered_df = materialize(
        _prune_candidates(clustered_df, shingles_df, config), "within-reach"
    )
    if clustered_df.isEmpty():
        return clustered_df.select("doc_id", "group")
    # Co-locate documents outside a multi-block leader's group, so that few blocks contain outliers.
    is_unmatched = (col("blocks") > 1) & (col("group") != col("leader"))
    reassigned_df = _assign_blocks(clustered_df.where(is_unmatched), "left over")
    clustered_df = materialize(
        union_by_name(clustered_df.where(~is_unmatched), reassigned_df), "regrouped"
    )
    doc_blocks_df = _assign_candidate_blocks(
        materialize(_find_unresolved_postings(clustered_df), "open-postings")
    )
    cells_df = (
        clustered_df.join(doc_blocks_df, "doc_id")
        .where(is_unmatched | (col("other") != col("block")))
        .withColumn(
            "cell", xxhash64(least("block", "other"), greatest("block", "other"))
        )
        .select("doc_id", "cell", "group", "met", "typicality", "prefix")
        .join(shingles_df, "doc_id")
    )

    def find_edges(cell: pa.RecordBatch) -> dict:
        cell = cell.sort_by(MOST_TYPICAL_FIRST)
        groups = cell["group"].to_numpy()
        merged = groups[config.connect(cell, groups, cell["met"].to_numpy())]
        return {"doc_id": groups[groups != merged], "group": merged[groups != merged]}

    return map_groups(cells_df, ["cell"], find_edges, "doc_id long, group long")


def _find_connected_components(
    texts_df: DataFrame, sketches_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each duplicate to the smallest id in its component, omitting that document itself."""
    non_empty_df = sketches_df.where(col("n_shingles") > 0)
    exact_edges_df = materialize(
        _find_exact_duplicate_edges(non_empty_df), "exact-copies"
    )
    distinct_df = anti_join(non_empty_df, "doc_id", exact_edges_df.select("doc_id"))
    prefixes_df = materialize(_build_prefixes(distinct_df, config), "prefixes")
    shingles_df = materialize(
        _compute_shingle_sets(
            semi_join(texts_df, "doc_id", prefixes_df.select("doc_id")), config
        ),
        "sets",
    )
    members_df = _assign_blocks(
        materialize(_with_leaders(prefixes_df), "leaders"), "first"
    )
    clustered_df = materialize(
        _cluster_within_blocks(members_df, shingles_df, config), "groups"
    )
    cross_block_edges_df = _find_cross_block_edges(clustered_df, shingles_df, config)
    edges_df = (
        union_by_name(
            exact_edges_df, clustered_df.select("doc_id", "group"), cross_block_edges_df
        )
        .where(col("doc_id") != col("group"))
        .select(
            greatest("doc_id", "group").alias("node"),
            least("doc_id", "group").alias("peer"),
        )
    )
    return connected_components(edges_df).toDF("doc_id", "component_id")


def find_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in a connected component of near duplicates, and that document
    is marked as kept. Text is split on ASCII whitespace with A-Z lowercased, and shingles are
    identified by a 64-bit hash. A text shorter than a shingle yields a single shingle. Null or
    blank texts have no shingles and never match. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the row with the greatest text.
    """
    texts_df = deduplicate_by_id(
        select_texts(docs_df, id_column, text_column), "doc_id", "text"
    )
    sketches_df = materialize(_compute_sketches(texts_df, config), "sketches")
    return (
        sketches_df.select("doc_id", "n_shingles")
        .join(
            _find_connected_components(texts_df, sketches_df, config), "doc_id", "left"
        )
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, per document kept by `find_near_duplicates`."""
    unique_df = deduplicate_by_id(docs_df, id_column, text_column)
    texts_df = select_texts(unique_df, id_column, text_column)
    duplicates_df = _find_connected_components(
        texts_df, materialize(_compute_sketches(texts_df, config), "sketches"), config
    )
    return anti_join(unique_df, id_column, duplicates_df.select("doc_id"))
