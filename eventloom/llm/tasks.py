"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.files import resolve_hadoop_path
from eventloom.sources.scratch import scratch_path

Batches = Iterable[pa.RecordBatch]

# Working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 3 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file in the shared scratch directory."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file_system, path = resolve_hadoop_path(
        spark, scratch_path(spark, "library") + ".zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())


@cache
def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on executors.

    Spark's default limit allows Arrow batches of up to 64 MB, and a task holds several off-heap
    copies of each. The limit is lowered to `SLICE_BYTES` unless the session sets it explicitly.
    """
    _distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or binaries into slices of at most `max_bytes`, not counting each last value."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


@contextmanager
def lean_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy in a worker, and free unused memory on exit.

    Workers outlive their tasks, and separate allocators would each retain their peak allocation.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `work` to the batches of each partition."""
    prepare_session(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        with lean_memory():
            yield from work(batches)

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply `work` to batch slices, each limited to about `SLICE_BYTES` of the column `by`."""

    def process_slices(batches: Batches) -> Batches:
        return (
            work(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch[by])
        )

    return map_partitions(rows, process_slices, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply `work`, which returns a dict of columns, to each group. Callers must keep groups small."""
    prepare_session(rows.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(work(group.combine_chunks().to_batches()[0]))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)
