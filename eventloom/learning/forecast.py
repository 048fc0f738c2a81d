"""Forecast hourly volume per event type to distinguish outages from normal low traffic.

A forecast is the daily volume times the seasonal share of an event name and hour on that weekday.
Both are estimated from the full event history, weighted by recency.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    median,
    nullif,
    pmod,
    sequence,
    when,
)

from eventloom.frames import create_single_row_df, union_by_name
from eventloom.functions.clock import DAY, HOUR, time_bucket, start_of_day, utc_day
from eventloom.functions.labels import has_event_name
from eventloom.functions.stats import (
    COMPARED_DECIMALS,
    rate_or_zero,
    safe_divide,
    total,
)
from eventloom.operators.incidents import zero_filled_hourly_counts, hourly_counts
from eventloom.sources.scratch import materialize
from eventloom.vocabulary import EVENT_NAMES

# Daily exponential decay factor for the weights used to estimate the current level.
LEVEL_DECAY = 0.6
# Age at which a day gets half weight in pattern estimates. Weights decay but never reach zero.
PATTERN_HALF_WEIGHT_DAYS = 28
# Cap on the extrapolated daily rate of growth or decline.
MAX_DAILY_GROWTH = 0.03

SEASONAL_KEYS = ["event_name", "weekday", "hour_of_day"]
# (grouping keys, weighted count column) for each per-event-name adjustment to the shared pattern.
SEASONAL_ADJUSTMENTS = (
    (["hour_of_day"], "pattern"),
    (["weekday"], "pattern"),
    (["weekday", "hour_of_day"], "pattern"),
    ([], "level"),
)


def _recency_weights() -> dict[str, Column]:
    age_days = when(col("offset") < 0, -col("offset"))
    pattern_weight = 1 / (1 + (age_days / PATTERN_HALF_WEIGHT_DAYS) ** 4)
    return {"level": F.pow(lit(LEVEL_DECAY), age_days), "pattern": pattern_weight}


def _window_sum(value: Column | str, *partition_keys: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_keys))


def _build_daily_history(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return zero-filled daily counts (`past`) and their centered 7-day moving average (`usual`).

    Rows span the first event through the forecast horizon. The average is null for weeks with more
    empty days than is typical, such as before launch or during an outage.
    """
    offset = col("offset")
    daily_count = col("past")
    active_days = col("active")
    date_spine_df = history.agg(
        sequence(least(F.min(offset), lit(0)), lit(horizon_days - 1)).alias("span")
    )
    week_window = Window.orderBy(offset).rangeBetween(-3, 3)
    is_full_week = count(daily_count).over(week_window) == 7
    median_active_days = median(when(active_days > 1, active_days)).over(
        Window.partitionBy()
    )
    return (
        union_by_name(history, date_spine_df.select(explode("span").alias("offset")))
        .groupBy(offset)
        .agg(when(offset < 0, total("events")).alias("past"))
        .withColumn(
            "active", when(is_full_week, count_if(daily_count > 0).over(week_window))
        )
        .withColumn(
            "usual",
            when(active_days >= median_active_days, avg(daily_count).over(week_window)),
        )
    )


def _forecast_daily_volumes(history: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast daily `volume` from the current level, weekly seasonality and trend.

    Each day is compared with its centered weekly average so that trend is not mistaken for
    seasonality. The window functions process only one row per day.
    """
    offset, daily_count, moving_avg, slope_weight = map(
        col, ("offset", "past", "usual", "lever")
    )
    weekday = pmod(offset, lit(7))
    weight = when(moving_avg > 0, _recency_weights()["pattern"])
    centered_offset = offset - safe_divide(
        _window_sum(weight * offset), _window_sum(weight)
    )
    slope = rate_or_zero(
        _window_sum(slope_weight * log(moving_avg)), _window_sum(slope_weight * offset)
    )
    growth_rate = least(greatest(slope, lit(-MAX_DAILY_GROWTH)), lit(MAX_DAILY_GROWTH))
    weekday_factor = safe_divide(
        _window_sum(weight * daily_count, weekday),
        _window_sum(weight * moving_avg, weekday),
    )
    level_weight = nullif(_recency_weights()["level"], lit(0.0))
    level = rate_or_zero(
        _window_sum(level_weight * daily_count),
        _window_sum(level_weight * col("factor")),
    )
    return (
        _build_daily_history(history, horizon_days)
        .withColumn("lever", weight * F.round(centered_offset, COMPARED_DECIMALS))
        .withColumn(
            "factor", coalesce(weekday_factor, lit(1.0)) * exp(growth_rate * offset)
        )
        .select("offset", (level * col("factor")).alias("volume"))
        .where(offset >= 0)
    )


def _apply_seasonal_adjustment(
    shares_df: DataFrame, group_keys: Sequence[str], count_col: str
) -> DataFrame:
    """Adjust each `share` toward its group's observed count using credibility weighting.

    An event name's signal variance is the dispersion of its groups around the current shares in
    excess of Poisson noise. Credibility (Buhlmann and Straub, 1970) weighs this against each
    group's noise, so sparse groups and names that follow the shared pattern stay close to it.
    """
    name_col = "event_name"
    observed = col("seen")
    expected = col("due")
    noise = col("noise")
    excess_variance = _window_sum((observed - expected) ** 2 - noise, name_col)
    signal = (
        greatest(
            rate_or_zero(excess_variance, _window_sum(expected**2, name_col)), lit(0.0)
        )
        * expected**2
    )
    adjustment = 1 + rate_or_zero(signal, signal + noise) * (
        rate_or_zero(observed, expected) - 1
    )
    noise_per_event = rate_or_zero(
        _window_sum(f"{count_col}_variance"), _window_sum(count_col)
    )
    return (
        shares_df.withColumn("due", col("share") * _window_sum(count_col, "weekday"))
        .withColumns(
            {
                "due": _window_sum(expected, name_col, *group_keys),
                "seen": _window_sum(count_col, name_col, *group_keys),
            }
        )
        .withColumn("noise", expected * noise_per_event)
        .withColumn("share", col("share") * adjustment)
        .withColumn("share", rate_or_zero("share", _window_sum("share", "weekday")))
    )


def _estimate_hourly_shares(
    history: DataFrame, event_names: Sequence[str]
) -> DataFrame:
    """Estimate the `share` of each weekday's volume per event name and hour, on a fixed grid."""
    dimensions = zip(SEASONAL_KEYS, (event_names, range(7), range(24)), strict=True)
    grid_df = create_single_row_df(history.sparkSession).withColumns(
        {key: explode(lit(list(values))) for key, values in dimensions}
    )
    weighted_sums = [
        total(weight**power * col("events")).alias(count_col + suffix)
        for count_col, weight in _recency_weights().items()
        for power, suffix in ((1, ""), (2, "_variance"))
    ]
    name_share, hour_share = (
        rate_or_zero(_window_sum("pattern", key), _window_sum("pattern"))
        for key in ("event_name", "hour_of_day")
    )
    shares_df = (
        union_by_name(history, grid_df).groupBy(SEASONAL_KEYS).agg(*weighted_sums)
    )
    shares_df = shares_df.withColumn("share", name_share * hour_share)
    for group_keys, count_col in SEASONAL_ADJUSTMENTS:
        shares_df = _apply_seasonal_adjustment(shares_df, group_keys, count_col)
    return shares_df.select(*SEASONAL_KEYS, "share")


def hourly_volume_forecast(
    events: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    event_names: Sequence[str] = EVENT_NAMES,
) -> DataFrame:
    """Return actual (`events`) and `expected` counts per event name and hour from `start_date`."""
    start_ts = start_of_day(start_date)
    offset = datediff(utc_day("hour"), lit(start_date))
    time_features = {
        "offset": offset,
        "weekday": pmod(offset, lit(7)),
        "hour_of_day": pmod(time_bucket("hour", HOUR), lit(24)),
    }
    training_df = events.where(
        has_event_name(*event_names) & (col("event_ts") < start_ts)
    )
    history = materialize(
        hourly_counts(training_df).withColumns(time_features), "hourly-history"
    )
    return (
        zero_filled_hourly_counts(
            events, event_names, start_ts, start_ts + horizon_days * DAY
        )
        .withColumns(time_features)
        .join(_forecast_daily_volumes(history, horizon_days), "offset")
        .join(_estimate_hourly_shares(history, event_names), SEASONAL_KEYS)
        .select(
            "event_name",
            "hour",
            "events",
            (col("volume") * col("share")).alias("expected"),
        )
    )
