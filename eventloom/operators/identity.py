"""Identity resolution: link user ids that belong to the same visitor through shared sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    when,
)

from eventloom.functions.labels import in_arm
from eventloom.operators.joins import find_hot_keys, lookup_join, salted_join
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import CONTROL, TREATMENT


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "node", "peer", "peer", "node")
    return edges.select(both_directions.alias("node", "peer"))


def _with_min_neighbor(edges: DataFrame, hot_keys: Sequence) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(F.min("peer").alias("smallest"))
    return salted_join(edges, min_neighbors, "node", "inner", hot_keys)


def _large_star(edges: DataFrame, hot_keys: Sequence) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges), hot_keys)
        .where(col("peer") > col("node"))
        .select(col("peer").alias("node"), least("node", "smallest").alias("peer"))
    )


def _small_star(edges: DataFrame, hot_keys: Sequence) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = when(col("peer") == col("smallest"), col("node")).otherwise(
        col("peer")
    )
    return (
        _with_min_neighbor(edges, hot_keys)
        .select(source_node, "smallest")
        .toDF("node", "peer")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("smallest"), count("*").alias("degree"))
    )
    return node_stats.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a `node` to a smaller `peer` to point to their component's smallest node.

    Alternates large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
    Vassilvitskii, 2014). The edge count never grows, and each iteration roughly halves a path.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_symmetrize_edges(edges), "node")
        edges = materialize(
            _small_star(_large_star(edges, hot_keys), hot_keys).distinct(), "links"
        )
    return edges


def linked_user_ids(events: DataFrame) -> DataFrame:
    """Return each user id's smallest linked id, component size and number of experiment arms.

    Each id in a session is linked only to the session's smallest id rather than pairwise, so a
    session shared by many ids adds at most one edge per id.
    """
    arm_bit = when(in_arm(CONTROL), 1).when(in_arm(TREATMENT), 2).otherwise(0)
    user_sessions = materialize(
        events.groupBy("user_id", "session_id").agg(bit_or(arm_bit).alias("arms")),
        "sightings",
    )
    session_members = user_sessions.where(col("session_id") != "").drop("arms")
    shared_sessions = (
        session_members.groupBy("session_id")
        .agg(F.min("user_id").alias("peer"), count("*").alias("ids"))
        .where(col("ids") > 1)
    )
    edges = (
        salted_join(session_members, shared_sessions, "session_id")
        .where(col("user_id") != col("peer"))
        .select(col("user_id").alias("node"), "peer")
    )
    users = (
        user_sessions.groupBy("user_id")
        .agg(bit_or("arms").alias("arms"))
        .join(
            connected_components(edges).toDF("user_id", "person_id"), "user_id", "left"
        )
        .withColumn("person_id", coalesce("person_id", "user_id"))
    )
    components = (
        users.groupBy("person_id")
        .agg(count("*").alias("linked_ids"), bit_or("arms").alias("group_arms"))
        .where(col("linked_ids") > 1)
    )
    return lookup_join(users, materialize(components, "people"), "person_id").select(
        "user_id",
        "person_id",
        coalesce("linked_ids", lit(1)).alias("linked_ids"),
        bit_count(coalesce("group_arms", "arms")).cast("long").alias("arms_seen"),
    )
