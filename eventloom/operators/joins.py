"""Joins that keep partitions balanced when the join key is skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from eventloom.operators.merging import frequent_values

JoinKey = str | Sequence[str]

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_HASHED_ROW = 32
# Bitmap size in 64-bit words, small enough to broadcast.
BITMAP_WORDS = 2**19

# Minimum share of rows for a key to be hot, which caps the number of hot keys at 1,000.
HOT_KEY_SHARE = 0.001
# A single task can easily process a key with fewer rows than this, regardless of its share.
MIN_HOT_ROWS = 1000
MIN_SALT_BUCKETS = 32
UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast. Runs a Spark job to estimate its size."""
    row_bytes = octet_length(to_json(struct("*"))) + BYTES_PER_HASHED_ROW
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def find_hot_keys(rows: DataFrame, key: JoinKey) -> list[int]:
    """Return the hashes of keys, including null, that are too frequent for a single task.

    Uses a fixed-size sketch, in a job that scans the key without shuffling the input rows.
    """
    hashes = rows.select(
        lit(0).alias("all"), xxhash64(*_key_columns(key)).alias("hash")
    )
    frequent_hashes = frequent_values(hashes, "all", "hash", HOT_KEY_SHARE)
    return sorted(
        row.hash
        for row in frequent_hashes.where(col("occurrences") >= MIN_HOT_ROWS).collect()
    )


def _num_salt_buckets(rows: DataFrame) -> int:
    return max(
        MIN_SALT_BUCKETS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: JoinKey,
    how: str = "inner",
    hot_keys: list[int] | None = None,
) -> DataFrame:
    """Join `rows` to a table with few rows per key, salting hot keys to spread them across tasks.

    Only hot keys are salted, so few `lookup` rows are replicated. The salt hashes the row and its
    partition id, so exact duplicates are also spread out and task retries are deterministic.
    Pass `hot_keys` to reuse a `find_hot_keys` result. In a right join, a hot key also produces an
    unmatched row for each salt bucket in which it has no rows.
    """
    key_columns = _key_columns(key)
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(lookup, key_columns, how)
    num_buckets = when(
        xxhash64(*key_columns).isin(hot_keys), _num_salt_buckets(rows)
    ).otherwise(1)
    hashable_columns = [
        name for name, dtype in rows.dtypes if not UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    salted_rows = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_columns), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*key_columns, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Broadcast join to a typically small lookup table, or use a salted join if it is too large.

    The size check adds a scan of `lookup`, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `excluded`. Assumes few rows per key.

    If the keys are too large to broadcast, a bitmap of their hashes is broadcast as a Bloom filter
    instead. Only possible matches are shuffled and compared with the actual keys.
    """
    keys = excluded.select(key)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), key, "left_anti")
    word_index = pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))
    bit_index = pmod(xxhash64(key), lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    might_match = bit_get("_bits", bit_index).eqNullSafe(1)
    false_positives = probed.where(might_match).join(keys, key, "left_anti")
    return probed.where(~might_match).unionByName(false_positives).select(*rows.columns)


def with_duplicate_flag(
    rows: DataFrame, keys: Sequence[Column | str], unique: str
) -> DataFrame:
    """Add `is_repeated`, true if another row has the same keys. `unique` distinguishes such rows.

    To avoid skew, rows are first counted within salt buckets. Only one row per bucket then
    contributes to the total for its key.
    """
    salted_window = Window.partitionBy(
        *keys, pmod(F.hash(unique), lit(_num_salt_buckets(rows)))
    )
    non_first_row_id = when(
        col(unique) > F.min(unique).over(salted_window), col(unique)
    )
    key_window = Window.partitionBy(*keys, "_stays_behind")
    return (
        rows.withColumns(
            {
                "_copies": count("*").over(salted_window),
                "_stays_behind": non_first_row_id,
            }
        )
        .withColumn("is_repeated", F.sum("_copies").over(key_window) > 1)
        .drop("_copies", "_stays_behind")
    )


def find_duplicate_candidates(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Return all rows with duplicate keys, usually with few false positives, for an exact check.

    Only 64-bit hashes are shuffled. If there are too many duplicate hashes to broadcast, all rows
    are returned.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where(col("count") > 1).select("_hash")
    )
    num_duplicate_hashes = duplicate_hashes.count()
    if not num_duplicate_hashes:
        return rows.limit(0)
    if num_duplicate_hashes * BYTES_PER_HASHED_ROW > MAX_BROADCAST_BYTES:
        return rows
    return hashed.join(broadcast(duplicate_hashes), "_hash", "left_semi").drop("_hash")
