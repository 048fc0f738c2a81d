"""User-level experiment analysis: assignment, exposure, validity checks and treatment effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    conv,
    count,
    count_if,
    covar_pop,
    covar_samp,
    greatest,
    lit,
    md5,
    min_by,
    struct,
    substring,
    var_pop,
    var_samp,
    when,
)

from eventloom.functions.labels import in_arm, in_experiment, has_event_name
from eventloom.functions.stats import Z_95, confidence_interval, safe_divide, total
from eventloom.operators.experiments import (
    EFFECT_COLUMNS,
    arm_count_aggs,
    value_for_arm,
    with_uplift,
)
from eventloom.operators.joins import find_hot_keys, salted_join
from eventloom.operators.models import order_events
from eventloom.vocabulary import VARIANTS, CONTROL, PURCHASE_COMPLETED, TREATMENT

# Critical value for one degree of freedom at p = 0.001.
CHI_SQUARE_CRITICAL_VALUE = 10.828
NUM_BUCKETS = 2**32


def assign_variant(
    users: DataFrame, experiment_key: Column | str, treatment_share: float = 0.5
) -> DataFrame:
    """Set `experiment_key`, `bucket` and `variant` on any DataFrame with a `user_id`.

    The bucket is a hash of the experiment key and user ID. Assignment is deterministic and
    independent across experiments, and raising `treatment_share` never moves users out of treatment.
    """
    digest = md5(concat(lit(experiment_key), lit(":"), "user_id"))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("long")
    variant = when(bucket < treatment_share * NUM_BUCKETS, TREATMENT).otherwise(CONTROL)
    return users.withColumns(
        {"experiment_key": lit(experiment_key), "bucket": bucket, "variant": variant}
    )


def experiment_exposures(events: DataFrame) -> DataFrame:
    """Return the first exposure time and arm per experiment and user, flagging users in both arms."""
    user_experiment_count = count("*").over(Window.partitionBy("user_id"))
    return (
        events.where(in_experiment())
        .groupBy("experiment_key", "user_id")
        .agg(
            F.min("event_ts").alias("first_exposure_ts"),
            min_by("variant", struct("event_ts", "event_id")).alias("first_variant"),
            *[count_if(in_arm(arm)).alias(f"{arm}_events") for arm in VARIANTS],
        )
        .withColumns(
            {
                "crossed": (col("control_events") > 0) & (col("treatment_events") > 0),
                "other_experiments": user_experiment_count - 1,
            }
        )
    )


def experiment_units(events: DataFrame) -> DataFrame:
    """Return the users exposed to exactly one arm of an experiment, with that arm as `variant`."""
    # Derive the arm from the counts to avoid reading event IDs and sorting.
    arm = when(col("control_events") > 0, CONTROL).otherwise(TREATMENT)
    return (
        experiment_exposures(events)
        .where(~col("crossed"))
        .select("experiment_key", "user_id", arm.alias("variant"), "first_exposure_ts")
    )


def sample_ratio_check(
    exposures: DataFrame, critical_value: float = CHI_SQUARE_CRITICAL_VALUE
) -> DataFrame:
    """Test each experiment for sample ratio mismatch (SRM) against an even split, using chi-square."""
    control = col("control_users")
    treatment = col("treatment_users")
    chi_square = F.pow(treatment - control, 2) / (treatment + control)
    return (
        exposures.groupBy("experiment_key")
        .agg(
            *[
                count_if(col("first_variant") == arm).alias(f"{arm}_users")
                for arm in VARIANTS
            ],
            count_if("crossed").alias("crossed_users"),
        )
        .select(
            "experiment_key",
            control,
            treatment,
            (treatment / (treatment + control)).alias("treatment_share"),
            chi_square.alias("chi_square"),
            (chi_square > critical_value).alias("mismatch"),
            "crossed_users",
        )
    )


def user_level_uplift(events: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute each experiment's uplift in the share of users purchasing at or after first exposure."""
    last_purchases = (
        events.where(has_event_name(PURCHASE_COMPLETED))
        .groupBy("user_id")
        .agg(F.max("event_ts").alias("last_purchase_ts"))
    )
    is_converted = col("last_purchase_ts") >= col("first_exposure_ts")
    counts = (
        experiment_units(events)
        .join(last_purchases, "user_id", "left")
        .withColumns({"user": lit(1), "buyer": is_converted.cast("int")})
        .groupBy("experiment_key")
        .agg(*arm_count_aggs("user", "buyer"))
    )
    arm_cols = [
        col(f"{arm}_{measure}").alias(f"{arm}_{name}")
        for arm in VARIANTS
        for measure, name in (("n", "users"), ("x", "buyers"), ("rate", "rate"))
    ]
    return with_uplift(counts, z).select("experiment_key", *arm_cols, *EFFECT_COLUMNS)


def _pre_post_revenue(events: DataFrame) -> DataFrame:
    """Sum each experiment unit's order revenue `before` and `after` first exposure."""
    orders = order_events(events, "revenue").select("user_id", "event_ts", "revenue")
    hot_keys = find_hot_keys(
        events.where(has_event_name(PURCHASE_COMPLETED)), "user_id"
    )
    is_post_exposure = col("event_ts") >= col("first_exposure_ts")
    return (
        salted_join(orders, experiment_units(events), "user_id", "right", hot_keys)
        .groupBy("experiment_key", "user_id", "variant")
        .agg(
            total(when(~is_post_exposure, col("revenue")))
            .cast("double")
            .alias("before"),
            total(when(is_post_exposure, col("revenue"))).cast("double").alias("after"),
        )
    )


def _arm_moments(arm: str) -> Column:
    before = value_for_arm(arm, "before")
    after = value_for_arm(arm, "after")
    return struct(
        count(after).alias("users"),
        avg(before).alias("mean_before"),
        avg(after).alias("mean_after"),
        var_samp(before).alias("var_before"),
        var_samp(after).alias("var_after"),
        covar_samp(before, after).alias("covariance"),
    ).alias(arm)


def _adjusted_mean_variance(moments: Column, theta: Column) -> Column:
    variance = (
        moments["var_after"]
        - 2 * theta * moments["covariance"]
        + theta * theta * moments["var_before"]
    )
    return when(moments["users"] > 1, greatest(variance, lit(0.0)) / moments["users"])


def adjusted_revenue_uplift(events: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute each experiment's uplift in revenue per user, adjusted for pre-exposure revenue.

    Uses CUPED (Deng, Xu, Kohavi and Walker, 2013). The adjusted mean and variance are derived from
    each arm's moments, so only one pass over the users is needed.
    """
    slope = safe_divide(covar_pop("before", "after"), var_pop("before"))
    moments = (
        _pre_post_revenue(events)
        .groupBy("experiment_key")
        .agg(
            *[_arm_moments(arm) for arm in VARIANTS],
            when(F.min("before") < F.max("before"), slope)
            .otherwise(0.0)
            .alias("theta"),
        )
    )
    control = col(CONTROL)
    treatment = col(TREATMENT)
    theta = col("theta")
    raw_uplift = treatment["mean_after"] - control["mean_after"]
    adjusted_uplift = raw_uplift - theta * (
        treatment["mean_before"] - control["mean_before"]
    )
    variance = _adjusted_mean_variance(control, theta) + _adjusted_mean_variance(
        treatment, theta
    )
    return moments.withColumns(
        confidence_interval(adjusted_uplift, variance, z)
    ).select(
        "experiment_key",
        control["users"].alias("control_users"),
        treatment["users"].alias("treatment_users"),
        "theta",
        raw_uplift.alias("raw_uplift"),
        adjusted_uplift.alias("adjusted_uplift"),
        "ci_low",
        "ci_high",
    )
