"""Helpers for streaming queries that write through `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventloom.sources.files import FILE_STREAM_OPTIONS


def watch_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders."""
    return spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(path)


def start_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its idempotency token.

    After a crash Spark retries the last batch with the same token, so tables can skip writes they
    have already committed. The token includes the query ID, so a stream started with a new
    checkpoint is not mistaken for a retry.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
