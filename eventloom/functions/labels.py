"""Predicates and label expressions for the standard event columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, when

from eventloom.vocabulary import VARIANTS, UNKNOWN


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def has_event_name(*names: str) -> Column:
    """Check whether the event name exactly matches one of `names`."""
    return col("event_name").isin(*names)


def event_time_if_named(name: str) -> Column:
    """Return the event timestamp if the event name matches, otherwise null."""
    return when(has_event_name(name), col("event_ts"))


def in_arm(*variants: str) -> Column:
    """Check whether the variant exactly matches one of `variants` (default: control, treatment)."""
    return col("variant").isin(*(variants or VARIANTS))


def in_experiment() -> Column:
    """Check whether the row has an experiment key and is in the control or treatment variant."""
    return (col("experiment_key") != "") & in_arm()


def variant_label() -> Column:
    """Return the event's variant, mapping null and empty strings to unknown."""
    return coalesce(blank_to_null(col("variant")), lit(UNKNOWN))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")
