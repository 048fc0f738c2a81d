"""Segment users by funnel activity with weighted k-means.

Users with identical counts are aggregated into one weighted point, reducing the work by orders of
magnitude. MLlib's k-means ignores weights during initialization and does not accept initial
centroids, so an outlier such as a shared account could get its own segment. The algorithm is
therefore implemented here.
"""

import json
from functools import cache
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    from_json,
    get,
    inline,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from eventloom.functions.labels import has_event_name
from eventloom.operators.journeys import FUNNEL
from eventloom.sources.scratch import materialize

COUNT_COLUMNS = ("opens", "views", "cart_adds", "checkouts", "purchases")
NUM_RESTARTS = 16
# A restart converges when every centroid coordinate moves less than this, in ln(1 + count) units.
CONVERGENCE_TOLERANCE = 1e-3
QUANTIZATION_SCALE = 2**20

# Centroids keyed by restart ID. All restarts are updated in the same Spark job.
CentroidsByRestart = dict[int, np.ndarray]


def _quantize(value: Column) -> Column:
    """Round doubles to a binary grid so that sums are exact and independent of partitioning."""
    return rint(value * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _with_feature_vector(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "position", array([_quantize(log1p(name)) for name in COUNT_COLUMNS])
    )


@cache
def _squared_distances(k: int) -> Column:
    """Return squared distances from `position` to each of `centres`; null for missing centroids."""
    position = col("position")
    dims = range(len(COUNT_COLUMNS))
    deltas_by_centroid = (
        [position[dim] - get("centres", i)[dim] for dim in dims] for i in range(k)
    )
    return array(
        [sum(delta * delta for delta in deltas) for deltas in deltas_by_centroid]
    )


def _nearest_centroid_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _with_centroid_distances(
    points: DataFrame, restarts: CentroidsByRestart, k: int
) -> DataFrame:
    """Return one row per point and restart, with squared `distances` to that restart's centroids.

    The centroids are passed as a single literal, so every iteration reuses the same compiled code.
    """
    centroids_json = json.dumps(
        [
            {"restart": restart_id, "centres": centroids.tolist()}
            for restart_id, centroids in restarts.items()
        ]
    )
    centroids_col = from_json(
        lit(centroids_json),
        "array<struct<restart: int, centres: array<array<double>>>>",
    )
    return points.select("*", inline(centroids_col)).withColumn(
        "distances", _squared_distances(k)
    )


def _seed_centroids(
    points: DataFrame, restarts: CentroidsByRestart, k: int, step: int
) -> CentroidsByRestart:
    """Add centroids using k-means++ over all points until each restart has `k`.

    Points are sampled in proportion to user count times squared distance to the nearest centroid.
    Each point draws an exponential sampling key at that rate, and the smallest key is selected.
    """
    while incomplete := {
        restart_id: centroids
        for restart_id, centroids in restarts.items()
        if len(centroids) < k
    }:
        point_hash = xxhash64("restart", lit(step), "distances", "position")
        rate = col("users") * coalesce(array_min("distances"), lit(1.0))
        sampling_key = try_divide(
            -log((pmod(point_hash, lit(2**52)) + 0.5) / 2**52), rate
        )
        sampled_point = min_by("position", sampling_key)
        samples = (
            _with_centroid_distances(points, incomplete, k)
            .groupBy("restart")
            .agg(sampled_point)
            .collect()
        )
        restarts = restarts | {
            restart_id: np.vstack([incomplete[restart_id], centroid])
            for restart_id, centroid in samples
        }
    return restarts


def _update_centroids(
    points: DataFrame, restarts: CentroidsByRestart, k: int
) -> tuple[CentroidsByRestart, dict[int, float]]:
    """Return each restart's non-empty cluster means and its cost before the update."""
    coordinates = [col("position")[dim] for dim in range(len(COUNT_COLUMNS))]
    weighted_sums = [
        F.sum(value * col("users"))
        for value in (_quantize(array_min("distances")), *coordinates)
    ]
    clusters = _with_centroid_distances(points, restarts, k).groupBy(
        "restart", _nearest_centroid_index(col("distances"))
    )
    cluster_stats = np.array(
        sorted(clusters.agg(F.sum("users"), *weighted_sums).collect()), float
    )
    restart_ids = cluster_stats[:, 0]
    costs = cluster_stats[:, 3]
    means = cluster_stats[:, 4:] / cluster_stats[:, [2]]
    return (
        {restart_id: means[restart_ids == restart_id] for restart_id in restarts},
        {restart_id: costs[restart_ids == restart_id].sum() for restart_id in restarts},
    )


def _fit_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Run all restarts to convergence and return the lowest-cost centroids, least active first.

    Empty clusters are reseeded. Each iteration lowers the cost, so every restart terminates.
    """
    active = dict.fromkeys(range(NUM_RESTARTS), np.empty((0, len(COUNT_COLUMNS))))
    converged = []
    for step in count():
        if not active:
            return np.array(sorted(min(converged)[-1], key=sum))
        seeded = _seed_centroids(points, active, k, step)
        active, costs = _update_centroids(points, seeded, k)
        for restart_id, centroids in seeded.items():
            if (
                len(active[restart_id]) == k
                and np.abs(active[restart_id] - centroids).max() < CONVERGENCE_TOLERANCE
            ):
                converged.append((costs[restart_id], restart_id, centroids))
                del active[restart_id]


def behaviour_segments(events: DataFrame, k: int = 4) -> DataFrame:
    """Return each user's funnel counts and `segment`, numbered from least to most active.

    Users are clustered on ln(1 + count). Initialization, centroid updates and restart selection
    use all users rather than a sample. The result is deterministic.
    """
    activity_df = events.groupBy("user_id").agg(
        *[count_if(has_event_name(name)) for name in FUNNEL]
    )
    users_df = materialize(activity_df.toDF("user_id", *COUNT_COLUMNS), "user-activity")
    weighted_counts_df = users_df.groupBy(*COUNT_COLUMNS).agg(
        F.count("*").alias("users")
    )
    points = materialize(
        _with_feature_vector(weighted_counts_df).drop(*COUNT_COLUMNS), "activity-points"
    )
    if (k := min(k, points.count())) < 2:
        return users_df.withColumn("segment", lit(0))
    distances_df = _with_centroid_distances(
        _with_feature_vector(users_df), {0: _fit_centroids(points, k)}, k
    )
    return distances_df.select(
        *users_df.columns, _nearest_centroid_index(col("distances")).alias("segment")
    )
