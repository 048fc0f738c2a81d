"""Tests for the memory overhead of Python workers."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from eventloom.llm.queries import TOKENIZER_FILE
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import map_partitions
from eventloom.llm.tokens import CachingEncoder
from tests.support import collect_sorted_tuples


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_cache_miss_does_not_copy_word_cache():
    encoder = CachingEncoder(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text("utf-8")
    )
    for start in range(0, 200_000, 40_000):
        encoder.word_by_word(
            pa.array([" ".join(map(str, range(start, start + 40_000)))])
        )
    texts = pa.array(["199999 unseen 7", "", "80000 7"])
    token_ids, peak_bytes = measure_peak_memory(lambda: encoder.word_by_word(texts))
    assert list(map(list, token_ids)) == list(map(list, encoder.whole(texts)))
    assert peak_bytes < 1_000_000


def test_expand_peak_memory_is_proportional_to_output_size():
    lookup_table = RaggedArray.of_lengths(np.arange(16, dtype=np.uint32), [8, 0, 8])
    texts = RaggedArray.of_lengths(np.arange(600_000) % 3, [3, 0, 599_997])
    expanded, peak_bytes = measure_peak_memory(lambda: texts.expand(lookup_table))
    assert np.array_equal(expanded.values, np.tile(lookup_table.values, 200_000))
    assert expanded.bounds.tolist() == [0, 16, 16, 3_200_000]
    assert peak_bytes < 2.5 * expanded.values.nbytes


def test_tasks_use_system_allocator_for_arrow_and_numpy(spark):
    def get_allocator_name(batches):
        for _ in batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    result_df = map_partitions(spark.range(4), get_allocator_name, "name string")
    assert set(collect_sorted_tuples(result_df)) == {("system",)}
