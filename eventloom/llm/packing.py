"""Pack token chunks into training sequences using bounded-space best-fit bin packing."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from eventloom.llm.tasks import Batches, map_partitions
from eventloom.sources.scratch import materialize

SEQUENCE_ID_BITS = 32


class BestFitPacker:
    """Online best-fit bin packer with at most `limit` open bins (Csirik and Johnson, 2001).

    Free space is tracked in a bitmask: bit `f` is set if an open bin has exactly `f` free slots.
    The best fit for a chunk is the lowest set bit at or above its length, and the fullest bin is
    the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int, first_bin_id: int = 0):
        self._capacity = capacity
        self._limit = limit
        self._next_number = first_bin_id
        self._open = 0
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        candidate_mask = self._spaces >> min_space
        free_space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop(), free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a bin and return the bin id and the chunk's offset in it.

        If no bin has room and the open-bin limit is reached, the fullest bin is closed permanently.
        """
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self._open == self._limit:
                self._take_tightest(0)
            bin_id = self._next_number
            free_space = self._capacity
            self._next_number += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space


def pack_sequences(
    chunks: DataFrame, capacity: int, open_bins: int = 4096
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, overwriting any columns with those names.

    The input requires `doc_id`, `piece` and a `length` between 1 and `capacity`; any other length
    raises ValueError. Other columns are passed through, and duplicate rows are packed separately.

    Chunks are hash-partitioned into shards of about `open_bins` sequences each. Each shard is
    packed independently in descending length order, so short chunks can fill the gaps left by
    long ones. The result does not depend on the input partitioning.
    """
    chunks_df = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    num_tokens, num_invalid = chunks_df.agg(
        F.sum("length"), count_if(~has_valid_length)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    num_shards = (num_tokens or 0) // (capacity * open_bins) + 1

    def pack_partition(batches: Batches) -> Batches:
        current_shard = packer = None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lengths = batch["row"].field("length").to_pylist()
            for i, shard in enumerate(batch["shard"].to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(
                        capacity, open_bins, shard << SEQUENCE_ID_BITS
                    )
                assignments[:, i] = packer.place(lengths[i])
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards))
    sharded_df = (
        chunks_df.select(shard.alias("shard"), struct("*").alias("row"))
        .repartition("shard")
        .sortWithinPartitions("shard", desc("row.length"), "row.doc_id", "row.piece")
    )
    schema = f"{sharded_df.select('row').schema.toDDL()}, sequence_id long, offset long"
    return map_partitions(sharded_df, pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
