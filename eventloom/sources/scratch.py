"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.files import resolve_hadoop_path


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="eventloom-")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave that setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _local_root()
    return (
        f"{root.rstrip('/')}/eventloom/{sc.applicationId}/{purpose}-{uuid4().hex[:12]}"
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared scratch directory and read them back to truncate their lineage."""
    return _write_and_reload(rows, scratch_path(rows.sparkSession, purpose))


@contextmanager
def briefly_staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the directory written by this call when the context exits."""
    path = scratch_path(rows.sparkSession, purpose)
    materialized = _write_and_reload(rows, path)
    try:
        yield materialized
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
