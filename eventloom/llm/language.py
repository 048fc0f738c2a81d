"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from eventloom.llm.corpus import sanitize_text
from eventloom.llm.tasks import Batches, map_partitions, prepare_session, iter_slices
from eventloom.llm.words import GOLDEN_GAMMA, EncodedWords, characters_of, split_words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_MODEL_WEIGHTS = 2**24
# Use smaller slices here, since each distinct word expands to about four n-grams per character.
SLICE_BYTES = 1024 * 1024


def _hash_ngrams(
    words: EncodedWords, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the COO row and column indices of the sparse vocabulary-by-n-gram-bucket matrix.

    An n-gram is a sequence of letters and may include the word boundary on either side.
    """
    spellings = words.spellings()
    is_letter = characters_of("LM")[spellings.values]
    code_points = np.where(is_letter, spellings.values, ord(" ")).astype(np.uint64)
    word_indices = spellings.owners()
    rows, columns = [], []
    hashes = np.zeros(len(code_points), np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(code_points, -offset)) * GOLDEN_GAMMA
        if offset < 2:
            is_valid = is_letter | np.roll(is_letter, -offset)
        else:
            is_valid = np.all(
                [np.roll(is_letter, -i) for i in range(1, offset)], axis=0
            )
        rows.append(word_indices[is_valid])
        columns.append((hashes[is_valid] >> np.uint64(64 - bucket_bits)).view(np.int64))
    return np.concatenate(rows), np.concatenate(columns)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    bucket_bits: int

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        rows, columns = _hash_ngrams(words, self.bucket_bits)
        logits = np.empty((len(texts), len(self.languages)))
        for lang_index, weights in enumerate(self.log_probabilities):
            word_scores = np.bincount(rows, weights[columns], len(words.vocabulary))
            logits[:, lang_index] = (
                self.log_priors[lang_index] + words.spread(word_scores).sums()
            )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            valid_logits = logits[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                valid_logits.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                valid_logits - valid_logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of the full text's predicted `lang` and posterior probability `score`.

        Ties are broken by language name, ascending. Returns `und` with a score of 0 if the text is
        null or contains no letters, or if the model has no languages.
        """
        prepare_session(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            chunks = iter_slices(texts, SLICE_BYTES)
            return pa.concat_arrays(
                [broadcast_model.value._classify(texts[chunk]) for chunk in chunks]
            )

        return classify(sanitize_text(text))


def _count_ngrams_by_bucket(
    labelled_df: DataFrame, languages: list[str], bucket_bits: int
) -> np.ndarray:
    """Count n-grams by language and bucket, pre-aggregating each partition before the shuffle."""
    num_buckets = 1 << bucket_bits

    def count_partition(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(num_buckets))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_slices(texts, SLICE_BYTES):
                    words = split_words(texts[chunk])
                    rows, columns = _hash_ngrams(words, bucket_bits)
                    totals[language.as_py()] += np.bincount(
                        columns, words.counts()[rows], num_buckets
                    )
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            flat_indices = languages.index(language) * num_buckets + nonzero_buckets
            yield pa.record_batch(
                {"cell": flat_indices, "n": counts[nonzero_buckets].astype(np.int64)}
            )

    partial_counts_df = map_partitions(
        labelled_df, count_partition, "cell long, n long"
    )
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), num_buckets))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return counts


def fit_language_model(
    docs_df: DataFrame,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on the full text of every labelled row, without deduplicating rows.

    The model is broadcast, so its size is checked first: `MAX_MODEL_WEIGHTS` allows 128 languages
    with the default `bucket_bits`, and the limit doubles for each bit removed.
    """
    label = col(label_column).cast("string")
    labelled_df = docs_df.select(
        label.alias("lang"), sanitize_text(text_column).alias("text")
    ).dropna()
    max_languages = MAX_MODEL_WEIGHTS >> bucket_bits
    docs_per_lang = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(docs_per_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    counts = _count_ngrams_by_bucket(labelled_df, list(docs_per_lang), bucket_bits)
    # N-grams not observed in any language keep a weight of 0, so they do not affect predictions.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    weights = np.zeros(counts.shape, np.float32)
    weights[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(docs_per_lang.values()), float)
    return LanguageModel(
        list(docs_per_lang), np.log(doc_counts / doc_counts.sum()), weights, bucket_bits
    )


def filter_by_language_score(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose language is identified with at least `min_score`, unchanged."""
    prediction = model.predict(docs_df.sparkSession, text_column)
    return docs_df.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
