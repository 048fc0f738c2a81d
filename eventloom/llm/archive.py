"""A content-addressed archive of WARC records, stored as a directory with two Parquet tables.

`payloads` stores deduplicated payloads keyed by SHA-256. `headers` stores each record's exact
header bytes and payload digest. Joining them restores the records byte for byte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    raise_error,
    regexp_extract,
    sha2,
    when,
)

from eventloom.llm.warc import get_header_field
from eventloom.operators.joins import fits_broadcast, salted_join

HEADER_SCHEMA = "head binary, digest string, is_reference boolean"
PAYLOAD_SCHEMA = "digest string, content binary"
# Payloads are large, so keep row groups small enough to buffer in memory.
PAYLOAD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 1024 * 1024),
}


def _deduplicate_payloads(payloads: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate payloads by digest. If few digests repeat, only their payloads are shuffled."""
    digest_counts = headers.where(~col("is_reference")).groupBy("digest").count()
    duplicate_digests = digest_counts.where(col("count") > 1).select("digest")
    if not fits_broadcast(duplicate_digests):
        return payloads.dropDuplicates(["digest"])
    unique_payloads = payloads.join(broadcast(duplicate_digests), "digest", "left_anti")
    duplicate_payloads = payloads.join(
        broadcast(duplicate_digests), "digest", "left_semi"
    )
    return unique_payloads.union(duplicate_payloads.dropDuplicates(["digest"]))


def store_records(records: DataFrame, path: str) -> None:
    """Write records (`head`, `payload`) as a new archive.

    Digests are computed from the payload bytes. A payload that does not match its declared SHA-256
    raises an error. A revisit record that declares a SHA-256 is stored as a reference to that
    payload. Null payloads are treated as empty, and duplicate records are preserved.
    """
    content = coalesce("payload", lit(b""))
    declared_digest = regexp_extract(
        lower(get_header_field("WARC-Payload-Digest")), r"^sha256:(\w{64})$", 1
    )
    is_revisit = get_header_field("WARC-Type").eqNullSafe("revisit") & (
        length(content) == 0
    )
    metadata = records.select(
        "head",
        sha2(content, 256).alias("computed"),
        declared_digest.alias("declared"),
        is_revisit.alias("revisits"),
    )
    is_reference = col("revisits") & (col("declared") != "")
    error_message = concat(lit("a payload does not match its digest "), "declared")
    digest = (
        when(is_reference, col("declared"))
        .when(coalesce("declared", lit("")).isin("", col("computed")), col("computed"))
        .otherwise(raise_error(error_message))
    )
    reference_flag = coalesce(is_reference, lit(False)).alias("is_reference")
    metadata.select("head", digest.alias("digest"), reference_flag).write.parquet(
        f"{path}/headers"
    )

    headers = records.sparkSession.read.schema(HEADER_SCHEMA).parquet(f"{path}/headers")
    payloads = records.select(
        sha2(content, 256).alias("digest"), content.alias("content")
    )
    non_empty = payloads.where(length("content") > 0)
    _deduplicate_payloads(non_empty, headers).write.options(
        **PAYLOAD_WRITE_OPTIONS
    ).parquet(f"{path}/payloads")


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's original records (`head`, `payload`), with an extra `content` column.

    `content` equals `payload`, except for revisit records, where it is the referenced payload, or
    null if that is in another archive. Payloads are verified against their digests on read; a
    corrupt or missing payload raises an error. The join salts hot digests to avoid skew.
    """
    headers = spark.read.schema(HEADER_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    integrity_error = raise_error(
        concat(lit("the archive has no intact payload for "), "digest")
    )
    verified = when(sha2("content", 256) == col("digest"), col("content")).otherwise(
        integrity_error
    )
    content = coalesce(
        "content",
        when(col("digest") == sha2(lit(b""), 256), lit(b"")),
        when(~col("is_reference"), integrity_error),
    )
    payload = when(col("is_reference"), lit(b"")).otherwise(content)
    joined = salted_join(
        headers, payloads.withColumn("content", verified), "digest", "left"
    )
    return joined.select("head", payload.alias("payload"), content.alias("content"))
