"""Queries that run the ten corpus operators on full tables with production settings.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id,
embedding), `pages` (page_id, url, html) and `benchmark` (item_id, text).
"""

import os
import warnings
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from eventloom.llm.archive import restore_records, store_records
from eventloom.llm.boilerplate import drop_boilerplate
from eventloom.llm.decontamination import find_benchmark_matches, contamination_report
from eventloom.llm.entities import KINDS
from eventloom.llm.language import fit_language_model
from eventloom.llm.minhash import SimilarityConfig
from eventloom.llm.near_duplicates import find_near_duplicates
from eventloom.llm.neighbours import nearest_neighbours, select_valid_vectors
from eventloom.llm.packing import pack_sequences
from eventloom.llm.scoring import score_texts
from eventloom.llm.secrets import GENERIC_RULES, find_secrets
from eventloom.llm.surrogates import replace_personal_data
from eventloom.llm.tokens import tokenize_and_chunk
from eventloom.llm.warc import get_header_field, extract_page_id, build_page_records
from eventloom.sources.inputs import table_path
from eventloom.sources.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT_ID = 1
SEQUENCE_LENGTH = 4096
QUERY_ID_MODULUS = 100
SURROGATE_KEY_SETTING = "spark.eventloom.surrogate.secret"
TRIAL_SURROGATE_KEY = "a public key for trial runs"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum instead of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, END_OF_TEXT_ID, SEQUENCE_LENGTH, word_by_word=True
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens, splitting only longer documents."""
    return sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one with an id divisible by 100."""
    vectors = select_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(col("id") % QUERY_ID_MODULUS == 0))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, along with its best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(docs, find_benchmark_matches(docs, benchmark))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    prediction = fit_language_model(docs.where(~held_out)).predict(spark, "text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    return score_texts(read_corpus_table(spark, data_dir, "documents"), _in_fold(2, 7))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are common across documents from the same source."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate(docs, col("source"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag which ones to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_spans(secrets: Column) -> Column:
    spans = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's generic secret counts and span digest, plus all its secret spans."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(_format_spans(_filter_secrets_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch space as WARC records, then read back each record's metadata."""
    archive_path = scratch_path(spark, "archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    store_records(build_page_records(pages, datetime.now(UTC)), archive_path)
    return restore_records(spark, archive_path).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        length("content").cast("long").alias("payload_bytes"),
        sha2("content", 256).alias("payload_digest"),
        get_header_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replacements by kind.

    The key is read from the Spark config `spark.eventloom.surrogate.secret`. If unset, this warns
    and falls back to a publicly known key. That is fine for trial runs, but lets anyone verify
    guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    if key == TRIAL_SURROGATE_KEY:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set; using a public key", stacklevel=2
        )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    total = size("replaced").cast("long")
    return replace_personal_data(docs, key.encode()).select(
        "doc_id",
        "text",
        total.alias("n_replaced"),
        *[
            (total - size(array_remove("replaced", kind))).alias(f"n_{kind}")
            for kind in KINDS
        ],
    )
