"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from eventloom.llm.boilerplate import drop_boilerplate
from eventloom.llm.decontamination import find_benchmark_matches, drop_contaminated
from eventloom.llm.language import fit_language_model, filter_by_language_score
from eventloom.llm.near_duplicates import drop_near_duplicates
from eventloom.llm.queries import read_corpus_table, sequence_layout
from eventloom.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and keep the documents it can classify.

    Texts that are null or contain no letters are dropped. Labels are optional per document, but if
    none is labelled, all documents are dropped. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur frequently within a source and update `n_chars`.

    Documents left blank are dropped. Documents with no lines removed pass through unchanged, even
    if their text is null or empty. Documents with a null source are treated as one source.
    """
    nested_df = docs.select("text", struct("*").dropFields("text").alias("rest"))
    cleaned_df = drop_boilerplate(nested_df, col("rest.source"))
    is_unchanged = col("lines_dropped") == 0
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("rest.n_chars")).otherwise(length("text")),
    }
    return cleaned_df.where(is_unchanged | col("text").rlike(r"\S")).select(
        [
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at 0.8 similarity, keeping the smallest id per cluster.

    Texts with no words are all kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from `sf_dir`.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped
    together.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. Null or empty text yields a single end token."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
