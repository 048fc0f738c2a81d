"""Select, filter and deduplicate corpus rows, without shuffling the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from eventloom.operators.joins import fits_broadcast
from eventloom.sources.scratch import materialize


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select `doc_id`, `text` cleaned by `sanitize_text`, and any extra columns."""
    doc_id = col(id_column).cast("long").alias("doc_id")
    return docs.select(doc_id, sanitize_text(text_column).alias("text"), *extra_columns)


def _join_on_keys(
    df: DataFrame, key_column: str, keys: DataFrame, how: str
) -> DataFrame:
    lookup = keys.toDF("listed_key")
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    return df.join(lookup, df[key_column].eqNullSafe(lookup["listed_key"]), how)


def semi_join(df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in the single-column `keys`, which is broadcast if small enough."""
    return _join_on_keys(df, key_column, keys, "left_semi")


def anti_join(df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in `keys`, the complement of `semi_join`."""
    return _join_on_keys(df, key_column, keys, "left_anti")


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_columns` for each id.

    If there are no duplicates, the check reads only the id column.
    """
    rows_with_id = df.where(col(id_column).isNotNull())
    id_counts = rows_with_id.groupBy(col(id_column).alias("id")).count()
    duplicate_ids = materialize(
        id_counts.where(col("count") > 1).select("id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return rows_with_id
    deduplicated = (
        semi_join(rows_with_id, id_column, duplicate_ids)
        .groupBy(col(id_column).alias("id"))
        .agg(max_by(struct("*"), struct(*order_columns)).alias("row"))
    )
    return anti_join(rows_with_id, id_column, duplicate_ids).union(
        deduplicated.select("row.*")
    )
