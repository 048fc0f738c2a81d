"""Payload validation against the tracking plan, and property profiling to detect schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    lit,
    regexp_replace,
    row_number,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from eventloom.functions.clock import utc_day
from eventloom.functions.formats import (
    are_snake_case,
    is_snake_case,
    parse_integer,
    parse_money,
)
from eventloom.functions.labels import blank_to_null, matching_labels
from eventloom.functions.payload import get_member, with_members
from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "s"


def _event_rules() -> dict[str, Column]:
    return {
        "name_style": ~is_snake_case(col("event_name")),
        "unknown_event": col("property").isNull(),
        "not_object": col("keys").isNull(),
    }


def _property_rule() -> Column:
    """Return the rule that the payload violates for the declared `property`, or null."""
    value = blank_to_null(get_member(col("property")))
    value_type = col("value_type")
    is_allowed = coalesce(array_contains("allowed_values", value), lit(False))
    return (
        when(
            value.isNull(),
            when(col("is_required") & col("keys").isNotNull(), "missing"),
        )
        .when((value_type == "numeric") & parse_money(value).isNull(), "bad_type")
        .when((value_type == "int") & parse_integer(value).isNull(), "bad_type")
        .when((value_type == "enum") & ~is_allowed, "bad_value")
    )


def _violation(rule: Column | str, key: Column | str) -> Column:
    return struct(lit(rule).alias("rule"), lit(key).alias("property"))


def tracking_violations(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per event, violated rule and property, with the event timestamp.

    Event-level rules: `name_style`, `unknown_event` and `not_object`. Property-level rules:
    `key_style`, `missing`, `bad_type` and `bad_value`. Undeclared keys only need to be snake case.
    """
    # An event joins to every declaration for its name, so only the first runs event-level checks.
    is_first = (
        row_number().over(Window.partitionBy("event_name").orderBy("property")) == 1
    )
    declarations = plan.withColumn("is_first", is_first)
    should_check_event = coalesce("is_first", lit(True))
    parsed_events = with_members(events, col("properties")).select(
        "event_id", "event_ts", "event_name", "keys", "values"
    )
    failed_event_rules = matching_labels(_event_rules())
    keys = coalesce("keys", array())
    # Higher-order functions are interpreted and slow, so pre-filter with a codegen predicate.
    may_have_violation = _property_rule().isNotNull() | (
        should_check_event & ((size(failed_event_rules) > 0) | ~are_snake_case(keys))
    )
    invalid_keys = array_distinct(F.filter(keys, lambda key: ~is_snake_case(key)))
    event_violations = concat(
        transform(failed_event_rules, lambda rule: _violation(rule, "")),
        transform(invalid_keys, lambda key: _violation("key_style", key)),
    )
    property_violations = array(_violation(_property_rule(), col("property")))
    violations = when(
        should_check_event, concat(event_violations, property_violations)
    ).otherwise(property_violations)
    return (
        lookup_join(parsed_events, declarations, "event_name")
        .where(may_have_violation)
        .withColumn("found", violations)
        .select("event_id", "event_ts", inline_outer("found"))
        .where(col("rule").isNotNull())
    )


def daily_violation_counts(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Count violations and affected events per day and rule, with the first-seen timestamp."""
    return (
        tracking_violations(events, plan)
        .groupBy(utc_day("event_ts").alias("day"), "rule")
        .agg(
            count("*").alias("violations"),
            count_distinct("event_id").alias("events"),
            F.min("event_ts").alias("first_seen_ts"),
        )
    )


def property_drift(events: DataFrame, plan: DataFrame) -> DataFrame:
    """Profile the frequency, JSON types and date range of each top-level key per event name."""
    # "1" and 1 are identical once parsed as text, so prefix every JSON string with a marker.
    marked_json = regexp_replace(
        "properties", JSON_STRING_PATTERN, f'"{STRING_MARKER}$1"'
    )
    # A null sentinel key counts every object, including empty ones, for the coverage denominator.
    keys = array_append(array_distinct("keys"), lit(None).cast("string"))
    first_character = col("first_character")
    is_string = first_character == STRING_MARKER
    is_other = first_character.isin("t", "f", "[", "{")
    profile = (
        with_members(events, marked_json)
        .withColumn("key", explode(keys))
        .withColumn("first_character", substring(get_member(col("key")), 1, 1))
        .groupBy("event_name", substr("key", lit(2)).alias("property"))
        .agg(
            count("*").alias("events"),
            count_if(is_string).alias("strings"),
            count_if(~is_string & ~is_other).alias("numbers"),
            count_if(first_character.isNull()).alias("nulls"),
            count_if(is_other).alias("others"),
            utc_day(F.min("event_ts")).alias("first_day"),
            utc_day(F.max("event_ts")).alias("last_day"),
        )
    )
    profile = materialize(profile, "property-profile")
    totals = profile.where(col("property").isNull())
    object_counts = totals.select("event_name", col("events").alias("objects"))
    declarations = plan.select(
        "event_name", "property", lit(True).alias("declared")
    ).distinct()
    return (
        lookup_join(
            profile.where(col("property").isNotNull()), object_counts, "event_name"
        )
        .withColumn("coverage", col("events") / col("objects"))
        .join(declarations, ["event_name", "property"], "left")
        .select(
            "event_name",
            "property",
            "events",
            "coverage",
            "strings",
            "numbers",
            "nulls",
            "others",
            "first_day",
            "last_day",
            col("declared").isNotNull().alias("declared"),
        )
    )
