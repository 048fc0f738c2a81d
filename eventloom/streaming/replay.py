"""Replay stored data through a stream to backfill its tables or test restart recovery.

The data arrives in several batches. The stream is started for each batch and stops after processing
it, so every batch after the first resumes from persisted state alone.
"""

import re
from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from eventloom.sources.csv_files import write_lines_as_csv_files
from eventloom.sources.files import Folder
from eventloom.sources.scratch import scratch_path
from eventloom.streaming.runner import watch_parquet

DEFAULT_REPLAY_BATCHES = 3


def _new_replay_folders(df: DataFrame) -> tuple[Folder, Folder]:
    spark = df.sparkSession
    root = scratch_path(spark, "replay")
    return Folder(spark, f"{root}/waiting"), Folder(spark, f"{root}/inbox")


def _move_to_inbox(
    staging: Folder,
    inbox: Folder,
    start_query: Callable[[], StreamingQuery],
    num_batches: int,
) -> None:
    """Move staged entries to the inbox in numeric name order, running the query for each batch."""
    names = sorted(staging.names(), key=lambda name: int(re.search(r"-?\d+", name)[0]))
    batch_size = ceil(len(names) / num_batches)
    inbox.create()
    for batch_index in range(num_batches):
        for name in names[batch_index * batch_size : (batch_index + 1) * batch_size]:
            inbox.move_in(staging.path_of(name), name)
        start_query().awaitTermination()


def replay_rows(
    df: DataFrame,
    order_by: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay all rows in batches of roughly equal size, in ascending ranges of `order_by`."""
    staging, inbox = _new_replay_folders(df)
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    upper_bounds = df.agg(percentile_approx(order_by, quantiles, 100)).first()[0] or []
    batch_index = sum(
        ((order_by > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(staging.path)
    spark = df.sparkSession
    _move_to_inbox(
        staging,
        inbox,
        lambda: start_query(watch_parquet(spark, inbox.path, df.schema)),
        num_batches,
    )


def replay_csv_lines(
    lines: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay a table of CSV lines as files in a watched folder, in ascending file ID order."""
    staging, inbox = _new_replay_folders(lines)
    write_lines_as_csv_files(lines, staging.path)
    _move_to_inbox(staging, inbox, lambda: start_query(inbox.path), num_batches)
