"""Score texts with a hidden Markov language model over the full corpus vocabulary.

Each state emits a symbol, and each symbol emits a word. The end-of-text token and the most frequent
words have dedicated symbols; all other words map to the symbol of their suffix bucket. Therefore

    P(word | state) = P(symbol | state) * (count of word + 1) / weight of symbol,

where a symbol's weight is the sum of count + 1 over its words, including one out-of-vocabulary word
per suffix bucket. Only the first factor is held in memory. Word counts stay in a DataFrame,
regardless of vocabulary size.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from eventloom.llm.corpus import select_texts
from eventloom.llm.hmm import SYMBOL_TYPE, HiddenMarkovModel, fit_hmm
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import map_slices
from eventloom.llm.words import EncodedWords, split_words, hash_strings
from eventloom.sources.scratch import materialize

# Symbol id order: suffix buckets, then end-of-text, then individual words.
NUM_SUFFIX_BUCKETS = 2048
END_SYMBOL = NUM_SUFFIX_BUCKETS
MAX_WORD_SYMBOLS = 2048
MIN_SYMBOL_COUNT = 20
SUFFIX_LENGTH = 3
# Common words have a relative frequency of at least 1 / MAX_COMMON_WORDS, which caps their number.
MAX_COMMON_WORDS = 2**21


@dataclass(frozen=True)
class Lexicon:
    """Size-bounded vocabulary subset broadcast to every task: the common words, sorted by hash."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    symbol_weights: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def _tokenize(batch: pa.RecordBatch) -> EncodedWords:
    return split_words(pc.ascii_lower(batch["text"]))


def _hash_suffixes(words: EncodedWords) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words.vocabulary, -SUFFIX_LENGTH)
    return (
        hash_strings(RaggedArray.of_binaries(suffixes, np.uint8)) % NUM_SUFFIX_BUCKETS
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(batch)
        columns = {
            "word": words.hashes(),
            "ending": _hash_suffixes(words),
            "n": words.counts(),
        }
        return pa.record_batch(columns).filter(columns["n"] > 0)

    partial_counts = map_slices(
        texts.select("text"), count_batch, "word long, ending long, n long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")
    )


def _build_lexicon(vocabulary: DataFrame, num_texts: int) -> Lexicon:
    suffix_totals = vocabulary.groupBy("ending").agg(F.sum("n"), count("*")).toArrow()
    buckets, token_counts, vocab_sizes = (
        column.to_numpy() for column in suffix_totals.columns
    )
    num_tokens = int(token_counts.sum()) + num_texts
    common_words = (
        vocabulary.where(col("n") >= num_tokens / MAX_COMMON_WORDS)
        .toArrow()
        .sort_by("word")
    )
    hashes, symbols, counts = (
        common_words[name].to_numpy().copy() for name in ("word", "ending", "n")
    )

    top_indices = np.argsort(-counts, kind="stable")[:MAX_WORD_SYMBOLS]
    top_indices = top_indices[counts[top_indices] >= MIN_SYMBOL_COUNT]
    weights = (
        np.concatenate(
            [np.zeros(NUM_SUFFIX_BUCKETS, np.int64), [num_texts], counts[top_indices]]
        )
        + 1
    )
    weights[buckets] += token_counts + vocab_sizes
    np.subtract.at(weights, symbols[top_indices], counts[top_indices] + 1)
    symbols[top_indices] = END_SYMBOL + 1 + np.arange(len(top_indices))
    return Lexicon(
        hashes,
        counts,
        symbols,
        weights,
        num_texts,
        num_tokens,
        int(vocab_sizes.sum()) + (num_texts > 0),
    )


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each text's symbols, its totals over common words and end-of-text, and its rare words."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lookup = broadcast_lexicon.value
        words = _tokenize(batch)
        hashes = words.hashes()
        symbols = _hash_suffixes(words).astype(SYMBOL_TYPE)
        indices = np.searchsorted(lookup.hashes, hashes)
        is_common = indices < len(lookup.hashes)
        is_common[is_common] = lookup.hashes[indices[is_common]] == hashes[is_common]
        counts = np.zeros(len(hashes))
        counts[is_common] = lookup.counts[indices[is_common]]
        symbols[is_common] = lookup.symbols[indices[is_common]]
        sequences = words.spread(symbols)
        symbols_with_eos = np.insert(sequences.values, sequences.bounds[1:], END_SYMBOL)
        rare_hashes = words.spread(hashes).where(words.spread(~is_common).values)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": sequences.lengths + 1,
                "n_known": sequences.lengths - rare_hashes.lengths + (lookup.texts > 0),
                "log_counts": words.spread(np.log10(counts + 1)).sums()
                + np.log10(lookup.texts + 1),
                "symbols": RaggedArray.of_lengths(
                    symbols_with_eos, sequences.lengths + 1
                ).to_binaries(),
                "rare": rare_hashes.to_lists(),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double,"
        " symbols binary, rare array<long>"
    )
    return map_slices(texts, encode_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _rare_word_sums(encoded_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Aggregate rare-word totals per row. Frequent words are excluded, so the join is not skewed."""
    return (
        encoded_df.select("row", explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_logs"),
        )
    )


def _with_forward_score(encoded_df: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.log10_likelihoods(
            RaggedArray.of_binaries(batch["symbols"], SYMBOL_TYPE)
        )
        return batch.drop_columns("symbols").append_column(
            "path_score", pa.array(scores)
        )

    schema = f"{encoded_df.drop('rare', 'symbols').schema.toDDL()}, path_score double"
    return map_slices(encoded_df.drop("rare"), score_batch, schema, by="symbols")


def score_texts(
    docs: DataFrame,
    held_out: Column,
    num_states: int = 8,
    iterations: int = 6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on rows where `held_out` is false or null, then score the full text of every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token;
    a null or empty text has only that token. Words are identified by a 64-bit hash. Returns per row:

    - `doc_id`, `held_out`, `n_tokens`, and `n_known`, the number of its tokens seen in training;
    - `train_tokens`, the total number of training tokens;
    - `base_score`, the log10 probability under a unigram model with add-one smoothing;
    - `score`, the exact log10 probability under the hidden Markov model.

    Rows with null or duplicate ids are counted and scored like any other. If the training set is
    empty, `base_score` is 0 and the model is uniform over all symbols.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = select_texts(docs, id_column, text_column, is_held_out)
    is_training = ~col("held_out")
    vocabulary = materialize(_count_words(texts.where(is_training)), "vocabulary")
    lexicon = _build_lexicon(vocabulary, texts.where(is_training).count())
    encoded_df = materialize(_encode_texts(texts, lexicon), "symbols")
    model = fit_hmm(
        encoded_df.where(is_training), lexicon.symbol_weights, num_states, iterations
    )
    scaled_model = replace(
        model, emissions=model.emissions / lexicon.symbol_weights[:, None]
    )

    log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
    log_total = log10(lit(lexicon.tokens + lexicon.distinct_tokens + 1))
    return (
        _with_forward_score(encoded_df, scaled_model)
        .join(_rare_word_sums(encoded_df, vocabulary), "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("path_score")).alias("score"),
        )
    )
