"""Data quality checks. Each returns its failures, so valid data gives an empty result.

Only `check_not_null` fails on nulls; every other check ignores them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from eventloom.frames import union_by_name
from eventloom.functions.labels import matching_labels
from eventloom.functions.stats import total
from eventloom.operators.joins import find_duplicate_candidates, salted_join
from eventloom.vocabulary import FAIL, PASS


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in `columns`, naming the column in `column_name`."""
    null_columns = matching_labels({column: col(column).isNull() for column in columns})
    return df.withColumn("column_name", explode(null_columns))


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("occurrences"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate `value` with its number of `occurrences`."""
    non_null_df = df.where(col(column).isNotNull())
    return _count_occurrences(non_null_df, column).where(col("occurrences") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence, where: Column | str = "true"
) -> DataFrame:
    """Return each `value` not in `values`, with its `occurrences` among rows matching `where`."""
    return _count_occurrences(df.where(where).where(~col(column).isin(*values)), column)


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose foreign key has no matching parent row."""
    non_null_df = child.where(col(column).isNotNull())
    parent_keys = parent.select(col(parent_column).alias(column)).distinct()
    return salted_join(non_null_df, parent_keys, column, "left_anti").select(
        *child.columns
    )


def check_expression(df: DataFrame, condition: Column | str) -> DataFrame:
    """Return the rows for which `condition`, a Column or SQL expression, is false."""
    return df.where(~(expr(condition) if isinstance(condition, str) else condition))


@dataclass(frozen=True, eq=False)
class Check:
    """A check on one column of one model, as configured in a suite."""

    model: str
    column: str
    name: ClassVar[str]

    @property
    def target(self) -> str:
        """The checked column as `model.column`."""
        return f"{self.model}.{self.column}"


@dataclass(frozen=True, eq=False)
class NotNull(Check):
    """Fails once per row in which the column is null."""

    name = "not_null"


@dataclass(frozen=True, eq=False)
class Unique(Check):
    """Fails once per duplicated value."""

    name = "unique"


@dataclass(frozen=True, eq=False)
class AcceptedValues(Check):
    """Fails once per distinct value not in `values`."""

    values: Sequence[str]
    name = "accepted_values"


@dataclass(frozen=True, eq=False)
class Relationship(Check):
    """Fails once per row whose value is missing from the same column of the parent model."""

    parent: str
    name = "relationships"


@dataclass(frozen=True, eq=False)
class Expression(Check):
    """Fails once per row for which the condition is false."""

    condition: Column
    name = "expression"


def _build_result_struct(check: Check, failure_count: Column) -> Column:
    return struct(
        lit(check.model).alias("model"),
        lit(check.column).alias("column_name"),
        lit(check.name).alias("check_name"),
        failure_count.alias("failures"),
    )


def _run_row_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run row-level checks in a single scan that keeps only failing rows.

    Failing rows are pre-aggregated by their unaccepted values, which leaves very few rows for the
    distinct counts to expand and shuffle.
    """
    failure_conditions = []
    invalid_values = []
    counts = [count("*")]
    results = []
    for index, check in enumerate(checks):
        value = col(check.column)
        alias = f"check_{index}"
        if isinstance(check, AcceptedValues):
            is_invalid = ~value.isin(*check.values)
            invalid_values.append(when(is_invalid, value).alias(alias))
            results.append(_build_result_struct(check, count_distinct(alias)))
        else:
            is_invalid = (
                ~check.condition if isinstance(check, Expression) else value.isNull()
            )
            counts.append(count_if(is_invalid).alias(alias))
            results.append(_build_result_struct(check, total(alias)))
        failure_conditions.append(is_invalid)
    invalid_df = df.where(reduce(or_, failure_conditions))
    summary = (
        invalid_df.groupBy(*invalid_values)
        .agg(*counts)
        .agg(array(*results).alias("results"))
    )
    return summary.select(inline("results"))


def _group_checks_by_scan(checks: Sequence[Check]) -> list[list[Check]]:
    """Give columns with only null checks a separate scan, so Parquet can skip reading their data."""
    value_columns = {check.column for check in checks if not isinstance(check, NotNull)}
    value_checks = [check for check in checks if check.column in value_columns]
    null_only_checks = [check for check in checks if check.column not in value_columns]
    return [group for group in (null_only_checks, value_checks) if group]


def _run_key_check(
    models: Mapping[str, DataFrame], check: Unique | Relationship
) -> DataFrame:
    df = models[check.model]
    if isinstance(check, Unique):
        candidates = find_duplicate_candidates(df.select(check.column), check.column)
        violations = check_unique(candidates, check.column)
        failure_count = count("*")
    else:
        key_counts = _count_occurrences(
            df.where(col(check.column).isNotNull()), check.column
        )
        parent_keys = (
            models[check.parent].select(col(check.column).alias("value")).distinct()
        )
        violations = key_counts.join(parent_keys, "value", "left_anti")
        failure_count = total("occurrences")
    return violations.agg(
        _build_result_struct(check, failure_count).alias("result")
    ).select("result.*")


def quality_suite(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run all checks and return one row per check with its failure count and PASS or FAIL."""
    key_checks = [check for check in checks if isinstance(check, Unique | Relationship)]
    results = [_run_key_check(models, check) for check in key_checks]
    for name, df in models.items():
        row_checks = [
            check for check in checks if check.model == name and check not in key_checks
        ]
        results += [
            _run_row_checks(df, group) for group in _group_checks_by_scan(row_checks)
        ]
    status = when(col("failures") == 0, PASS).otherwise(FAIL)
    return union_by_name(*results).withColumn("status", status)
