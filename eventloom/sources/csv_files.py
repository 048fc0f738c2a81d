"""Read event CSV files line by line from an inbox directory.

Each inbox entry is one delivered file. A large file may be delivered as a directory of part files,
each with its own header. The last number in the entry's name is its `file_id`, which determines
the load order.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    format_string,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from eventloom.frames import union_by_name
from eventloom.operators.joins import fits_broadcast
from eventloom.schemas import EVENT_COLUMNS
from eventloom.sources.files import FILE_STREAM_OPTIONS, Folder

HEADER = ",".join(EVENT_COLUMNS)
LAST_NUMBER_PATTERN = r"((?<==)-\d+|\d+)\D*\z"
SPLIT_KEYS = ["part", "split_start"]
LINES_PER_PART = 250_000


def _read_lines(reader: DataFrameReader | DataStreamReader, inbox: Folder) -> DataFrame:
    """Read lines as text, because Spark's CSV reader skips or repairs rows that must be rejected."""
    if not inbox.exists():
        raise FileNotFoundError(f"the input folder does not exist: {inbox.path}")
    depth = len([segment for segment in inbox.path.split("/") if segment])
    path = col("_metadata.file_path")
    entry_name = url_decode(replace(split(path, "/+")[depth], lit("+"), lit("%2B")))
    return reader.text(inbox.path, lineSep="\n", recursiveFileLookup=True).select(
        entry_name.alias("file"),
        regexp_extract(entry_name, LAST_NUMBER_PATTERN, 1)
        .try_cast("long")
        .alias("file_id"),
        path.alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def scan_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read all lines of all inbox files. Raise FileNotFoundError if the directory is missing."""
    return _read_lines(spark.read, Folder(spark, inbox))


def watch_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Streaming version of `scan_inbox`. Files must be added atomically, e.g. by a rename."""
    return _read_lines(
        spark.readStream.options(**FILE_STREAM_OPTIONS), Folder(spark, inbox)
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add the read order of freshly scanned lines as `position`. Write the result before use."""
    return lines.withColumn("position", monotonically_increasing_id())


def _header_line_count() -> Column:
    return (col("split_start") == 0).cast("int")


def compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return the first position and in-file record offset of each input split of the stored lines.

    Only these per-split rows are sorted, so even a very large file is numbered in parallel.
    """
    prior_splits = (
        Window.partitionBy("file")
        .orderBy(SPLIT_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    records_before = coalesce(
        F.sum(col("lines") - _header_line_count()).over(prior_splits), lit(0)
    )
    return (
        lines.groupBy("file", *SPLIT_KEYS)
        .agg(F.min("position").alias("first_position"), count("*").alias("lines"))
        .select(*SPLIT_KEYS, "first_position", records_before.alias("records_before"))
    )


def assign_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert stored positions to `line_no`. Headers are line 1; each file's records start at 2."""
    record_index = col("position") - col("first_position") - _header_line_count()
    return (
        lines.join(
            broadcast(offsets) if fits_broadcast(offsets) else offsets, SPLIT_KEYS
        )
        .withColumn(
            "line_no",
            when(record_index < 0, 1).otherwise(
                col("records_before") + record_index + 2
            ),
        )
        .drop(*SPLIT_KEYS, "position", "first_position", "records_before")
    )


def _write_parts(lines: DataFrame, output_path: str, lines_per_part: int) -> None:
    part_index = greatest(floor(col("line_no") / lines_per_part), lit(0))
    lines_with_part = lines.withColumn("part", format_string("%013d", part_index))
    # Replace embedded LF with CR so that the line stays a single record and is still rejected.
    records = lines_with_part.where(col("line_no") != 1).withColumn(
        "line_text", replace("line_text", lit("\n"), lit("\r"))
    )
    headers = (
        lines_with_part.select("file_id", "part")
        .distinct()
        .withColumn("line_text", lit(HEADER))
    )
    (
        union_by_name(headers, records)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .option("maxRecordsPerFile", 0)
        .text(output_path, lineSep="\r\n")
    )


def write_lines_as_csv_files(
    lines: DataFrame, inbox: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write a table of CSV lines as one file per `file_id`, named `file_id=<number>.csv`.

    A file with too many lines for a single task is written as a directory of part files.
    """
    spark = lines.sparkSession
    target_dir = Folder(spark, inbox)
    staging_dir = Folder(spark, f"{inbox}/_writing-{uuid4().hex[:8]}")
    _write_parts(lines, staging_dir.path, lines_per_part)
    for name in staging_dir.names():
        file_dir = Folder(spark, staging_dir.path_of(name))
        first_part, *other_parts = (
            Folder(spark, file_dir.path_of(part)) for part in file_dir.names()
        )
        target_dir.move_in(
            file_dir.path if other_parts else first_part.path_of(*first_part.names()),
            f"{name}.csv",
        )
