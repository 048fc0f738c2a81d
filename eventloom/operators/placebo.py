"""A/A tests that measure the false positive rate of the ship decision rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    sequence,
)

from eventloom.frames import create_single_row_df, union_by_name
from eventloom.functions.labels import in_arm
from eventloom.functions.stats import safe_divide, total
from eventloom.operators.experiments import (
    ARM_COUNT_COLUMNS,
    EFFECT_COLUMNS,
    compute_decision,
)
from eventloom.operators.exposure import assign_variant
from eventloom.operators.marts import checkout_starters
from eventloom.operators.models import fct_orders
from eventloom.vocabulary import CONTROL

COUNT_COLUMNS = ("starters", "converters", "orders")


def aa_false_alarms(events: DataFrame, num_splits: int = 200) -> DataFrame:
    """Compute the ship decision for each of `num_splits` random splits of the control arm's users.

    A split is a false positive (`false_alarm`) if its confidence interval excludes 0. A rate well
    above 5% means the interval is too narrow, because a user's days are not independent. Each user
    is aggregated once, then assigned a variant in every split; each task shuffles only two rows
    per split.
    """
    user_metrics = (
        union_by_name(checkout_starters(events), fct_orders(events))
        .where(in_arm(CONTROL))
        .groupBy("user_id")
        .agg(
            count("event_day").alias("starters"),
            count_if("converted").alias("converters"),
            count("order_id").alias("orders"),
            count("revenue").alias("priced"),
            F.sum("revenue").alias("revenue"),
        )
    )
    split_ids = explode(sequence(lit(1), lit(num_splits)))
    experiment_key = concat(lit("aa_"), col("split").cast("string"))
    aov = safe_divide(F.sum("revenue").cast("double"), F.sum("priced"))
    arm_metrics = (
        assign_variant(user_metrics.withColumn("split", split_ids), experiment_key)
        .groupBy("split", "variant")
        .agg(
            *[total(column).alias(column) for column in COUNT_COLUMNS], aov.alias("aov")
        )
    )
    all_splits = create_single_row_df(events.sparkSession).withColumn(
        "split", split_ids
    )
    is_false_positive = coalesce((col("ci_low") > 0) | (col("ci_high") < 0), lit(False))
    return compute_decision(
        union_by_name(arm_metrics, all_splits), by=["split"]
    ).select(
        "split",
        *ARM_COUNT_COLUMNS,
        *EFFECT_COLUMNS,
        "aov_change",
        "decision",
        is_false_positive.alias("false_alarm"),
        avg(is_false_positive.cast("int"))
        .over(Window.partitionBy())
        .alias("false_alarm_rate"),
    )
