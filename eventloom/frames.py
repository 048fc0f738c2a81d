"""Helpers for creating and combining DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create one row with no columns, for selecting literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with null."""
    columns_by_name = {name: col(name) for name in df.columns}
    projection = [
        columns_by_name.get(field.name, lit(None)).cast(field.dataType)
        for field in schema
    ]
    return df.select(projection).toDF(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(create_single_row_df(spark).limit(0), schema)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation combines keyed or global results without a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Combine DataFrames with `union_by_name`, adding each one's label as the first column."""
    return union_by_name(
        *[
            df.select(lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        ]
    )
