"""Tests for ML model labels, held-out performance against baselines, and data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, avg, col, explode

from eventloom.learning import clustering, forecast, propensity
from eventloom.operators.journeys import FUNNEL
from eventloom.plans import learning
from eventloom.sources.inputs import read_events
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)

CHECKOUTS_SQL = """
    SELECT c.event_id, c.event_ts::DATE AS day, -coalesce(c.cart_value, 0)::DOUBLE AS rule,
           coalesce(p.event_ts < c.event_ts + INTERVAL 24 HOUR, false)::INT AS label
    FROM (FROM result WHERE event_name = 'checkout_started') AS c
    ASOF LEFT JOIN (FROM result WHERE event_name = 'purchase_completed') AS p
        ON p.user_id = c.user_id AND p.event_ts >= c.event_ts
"""
COHORTS_SQL = """
    SELECT user_id, first_day AS day, count(*) FILTER (e.day = first_day) AS rule,
           bool_or(event_name = 'app_open' AND e.day - first_day BETWEEN 1 AND 7)::INT AS label
    FROM result AS e
    JOIN (
        SELECT user_id, min(day) AS first_day FROM result WHERE event_name = 'app_open' GROUP BY 1
    ) USING (user_id)
    GROUP BY user_id, first_day
"""
EXPERIMENT_USERS_SQL = """
    SELECT user_id, arm AS variant,
           coalesce(max(platform) FILTER (event_ts <= anchor), 'unknown') AS platform,
           bool_or(event_name = 'purchase_completed' AND event_ts >= anchor
                   AND event_ts < anchor + INTERVAL 24 HOUR)::INT AS label
    FROM result
    JOIN (
        SELECT user_id, min(variant) AS arm,
               min(event_ts) FILTER (event_name = 'checkout_started') AS anchor
        FROM result
        WHERE experiment_key = 'new_checkout' AND variant IN ('control', 'treatment')
        GROUP BY user_id
        HAVING count(DISTINCT variant) = 1 AND anchor IS NOT NULL
    ) USING (user_id)
    GROUP BY user_id, arm
"""


@pytest.fixture(params=["shop_data", "large_shop_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def assert_meets_baselines(scores, examples, key, last_training_day, scoring_range):
    """Check held-out keys and labels, AUC against a heuristic and log loss against the base rate."""
    examples = pd.DataFrame(examples)
    held_out = examples[examples.day.between(*scoring_range)]
    assert_same_rows(
        scores.select(key, "label"), held_out[[key, "label"]].to_dict("records")
    )
    scored = held_out.merge(scores.select(key, "probability").toPandas())
    base_rate = examples[examples.day <= last_training_day].label.mean()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    model_auc, baseline_auc = (
        area_under_curve(scored[c], scored.label) for c in ("probability", "rule")
    )
    assert model_auc >= baseline_auc - 0.02
    assert log_loss(scored.probability, scored.label) <= 1.02 * log_loss(
        base_rate, scored.label
    )


def test_checkout_model_meets_baselines_on_held_out_days(spark, data):
    assert_meets_baselines(
        learning.checkout_conversion_model(spark, data),
        run_reference_sql("typed_events", data, CHECKOUTS_SQL),
        "event_id",
        date(2025, 6, 19),
        (date(2025, 6, 21), date(2025, 6, 27)),
    )


def test_return_model_meets_baselines_on_held_out_cohorts(spark, large_shop_data):
    assert_meets_baselines(
        learning.return_model(spark, large_shop_data),
        run_reference_sql("labelled_events", large_shop_data, COHORTS_SQL),
        "user_id",
        date(2025, 6, 7),
        (date(2025, 6, 15), date(2025, 6, 21)),
    )


def test_checkout_features_ignore_events_at_and_after_the_checkout(spark):
    checkout = event("10 10:00", "u", "checkout_started", cart_value=30)
    future_events = [
        event(ts, "u", name, platform="ios")
        for ts in ("10 10:00", "10 11:00")
        for name in ("app_open", "purchase_completed")
    ]
    baseline_df, with_future_df = (
        propensity.checkout_examples(make_df(spark, [checkout, *extra]))
        for extra in ([], future_events)
    )
    assert_same_rows(with_future_df.drop("label"), baseline_df.drop("label"))
    assert (
        collect_sorted_tuples(baseline_df, "label"),
        collect_sorted_tuples(with_future_df, "label"),
    ) == ([(0,)], [(1,)])


@pytest.mark.parametrize(("earlier", "probability"), [(0, 1 / 2), (3, 1 / 5)])
def test_insufficient_training_data_falls_back_to_smoothed_rate(
    spark, earlier, probability
):
    checkouts = [
        event(day, "u", "checkout_started") for day in ["01"] * earlier + ["21"]
    ]
    day = date(2025, 6, 21)
    scores = propensity.checkout_conversion_model(make_df(spark, checkouts), day, day)
    assert collect_sorted_tuples(scores, "label", "probability") == [(0, probability)]


def test_treatment_examples_match_reference_on_edge_cases(spark, awkward_data):
    scores = learning.treatment_effect_model(spark, awkward_data)
    expected = run_reference_sql("typed_events", awkward_data, EXPERIMENT_USERS_SQL)
    assert_same_rows(scores.select("user_id", "variant", "platform", "label"), expected)


def test_predicted_effect_matches_observed_effect_per_platform(spark, large_shop_data):
    users = learning.treatment_effect_model(spark, large_shop_data).toPandas()
    for platform in ("android", "ios", "web"):
        group = users[users.platform == platform]
        arms = group.groupby("variant").label.agg(["mean", "count"])
        observed = arms["mean"]["treatment"] - arms["mean"]["control"]
        standard_error = np.sqrt(
            (arms["mean"] * (1 - arms["mean"]) / arms["count"]).sum()
        )
        assert abs(group.effect.mean() - observed) <= 0.01 + 2 * standard_error


def test_strong_effect_on_small_platform_is_not_over_regularized(spark):
    groups = [("ios", "control", 200, 0.8), ("ios", "treatment", 200, 0.0)]
    groups += [("web", arm, 3000, 0.3) for arm in ("control", "treatment")]
    rows = [
        event(ts, f"{platform}-{arm}-{user_index}", name, arm, platform=platform)
        for platform, arm, user_count, rate in groups
        for ts, name, share in (
            ("01", "checkout_started", 1),
            ("01 01", "purchase_completed", rate),
        )
        for user_index in range(round(user_count * share))
    ]
    users = propensity.treatment_effect_model(make_df(spark, rows), "new_checkout")
    effects = dict(collect_sorted_tuples(users.groupBy("platform").agg(avg("effect"))))
    assert effects == pytest.approx({"ios": -0.8, "web": 0.0}, abs=0.01)


def within_cluster_sum_of_squares(points, segments):
    clusters = (points[segments == segment] for segment in set(segments))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_k_means(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 4, replace=False
    )
    for _ in range(100):
        segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[segments == s].mean(axis=0) for s in np.unique(segments)]
        )
    return segments


def test_clustering_inertia_is_close_to_best_of_ten_reference_runs(spark, data):
    users = learning.behaviour_segments(spark, data).toPandas()
    points = np.log1p(users[list(clustering.COUNT_COLUMNS)].to_numpy())
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    assert set(users.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, users.segment.to_numpy())
        <= 1.02 * best_inertia
    )


def test_clustering_converges_with_many_distinct_points(spark):
    counts = np.random.default_rng(0).geometric(0.15, (6000, 5)) - 1
    event_counts = [
        (str(n), name, int(k))
        for n, row in enumerate(counts)
        for name, k in zip(FUNNEL, row)
    ]
    event_counts = make_df(
        spark, event_counts, "user_id string, event_name string, times int"
    )
    events = event_counts.withColumn("copy", explode(array_repeat("times", "times")))
    users = clustering.behaviour_segments(events).toPandas()
    points = np.log1p(users[list(clustering.COUNT_COLUMNS)].to_numpy())
    segments = users.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert len(np.unique(points, axis=0)) > 5000
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() > 0.998
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    assert within_cluster_sum_of_squares(points, segments) <= 1.005 * best_inertia


def test_empty_cluster_is_reseeded(spark):
    points = make_df(
        spark,
        [([coord] * 5, 1) for coord in (0, 1, 9)],
        "position array<double>, users long",
    )
    updated, _ = clustering._update_centroids(
        points, {0: np.array([[0.0] * 5, [99.0] * 5])}, 2
    )
    assert len(updated[0]) == 1
    reseeded, _ = clustering._update_centroids(
        points, clustering._seed_centroids(points, updated, 2, step=1), 2
    )
    assert len(reseeded[0]) == 2


def test_segments_do_not_depend_on_partitioning(spark, shop_data):
    events = read_events(spark, shop_data)
    assert_same_rows(
        clustering.behaviour_segments(events.repartition(7)),
        clustering.behaviour_segments(events),
    )


def test_fewer_distinct_points_than_clusters_get_one_segment_each(spark):
    user_events = [
        ("a", "x"),
        ("b", "app_open"),
        ("c", "app_open"),
        *[("d", "app_open")] * 2,
    ]
    events = make_df(spark, [event("01", user, name) for user, name in user_events])
    assert collect_sorted_tuples(
        clustering.behaviour_segments(events), "user_id", "opens", "segment"
    ) == [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 1, 1),
        ("d", 2, 2),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    hourly_counts_sql = "SELECT event_name, date_trunc('hour', event_ts), count(*) FROM result GROUP BY ALL"
    rows = (
        row.values()
        for row in run_reference_sql("stored_events", data, hourly_counts_sql)
    )
    counts = {(name, hour): count for name, hour, count in rows}
    forecasts = collect_sorted_tuples(learning.hourly_volume_forecast(spark, data))
    assert len(forecasts) == 7 * 7 * 24
    assert all(
        actual == counts.get((name, hour), 0) for name, hour, actual, _ in forecasts
    )
    naive_error = sum(
        abs(n - counts.get((name, hour - timedelta(7)), 0))
        for name, hour, n, _ in forecasts
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in forecasts)
        < naive_error
    )


@pytest.mark.parametrize("open_days", [7, 5])
def test_forecast_fits_per_event_seasonality_and_retains_inactive_event_names(
    spark, open_days
):
    hours = np.arange(-5 * 168, 168)
    rng = np.random.default_rng(0)
    is_open = hours // 24 % 7 < open_days
    counts = {
        name: is_open * rng.poisson(1 + 20 * np.exp(-((hours % 24 - peak) ** 2) / 8))
        for name, peak in (("app_open", 9), ("purchase_completed", 20))
    }
    rows = [
        (name, at("22") + timedelta(hours=hour))
        for name, hourly_counts in counts.items()
        for hour in np.repeat(hours, hourly_counts).tolist()
    ]
    rows += [
        ("add_to_cart", at("22") - timedelta(age_days)) for age_days in (70, 20_000)
    ]
    events = make_df(spark, rows, "event_name string, event_ts timestamp")
    forecasts = collect_sorted_tuples(
        forecast.hourly_volume_forecast(events, date(2025, 6, 22))
    )
    naive_error = sum(
        np.abs(hourly_counts[-168:] - hourly_counts[-336:-168]).sum()
        for hourly_counts in counts.values()
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in forecasts)
        < 0.85 * naive_error
    )
    has_positive_forecast = [
        predicted > 0 for name, _, _, predicted in forecasts if name == "add_to_cart"
    ]
    assert has_positive_forecast == is_open[-168:].tolist()


def test_forecast_has_no_leakage_from_forecast_week(spark, awkward_data):
    is_before_cutoff = col("event_ts") < at("22")
    events = read_events(spark, awkward_data).where(
        ~is_before_cutoff | (col("event_name") != "app_open")
    )
    with_future_df, baseline_df = (
        forecast.hourly_volume_forecast(df, date(2025, 6, 22)).drop("events")
        for df in (events, events.where(is_before_cutoff))
    )
    assert_same_rows(with_future_df, baseline_df)
    for row in collect_dicts(with_future_df):
        assert (
            row["expected"] == 0
            if row["event_name"] == "app_open"
            else row["expected"] >= 0
        )


@pytest.mark.parametrize(
    "query",
    [
        learning.behaviour_segments,
        learning.checkout_conversion_model,
        learning.return_model,
        learning.treatment_effect_model,
    ],
)
def test_empty_input_returns_no_scores(spark, empty_data, query):
    assert collect_dicts(query(spark, empty_data)) == []
