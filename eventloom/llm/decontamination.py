"""Detect exact and edited copies of benchmark items in training texts.

Rare word n-grams from the items are used as *seeds*. The passage around each seed in the corpus is
joined to the items containing that seed and aligned with them. The corpus is scanned twice and
never shuffled; only word counts and candidate passages are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    product,
    shiftright,
    size,
    struct,
)

from eventloom.llm.alignment import MATCH_SCORE, align
from eventloom.llm.corpus import anti_join, select_texts
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import map_slices
from eventloom.llm.words import hash_ngrams, hash_terms
from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

SLOTS_PER_KEY = 1024
MAX_PREFILTER_SLOTS = 2**24
SECOND_SLOT_SHIFT = 32
ALIGNMENT_SCHEMA = "doc_id long, item_id long, item_words long, points long, first_word long, end_word long"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark items and selecting seed n-grams.

    A match must score at least as high as an exact run of `min_share` of the item's words. Long
    items need only `sure_words`; short items need `min_words`, or all their words if fewer.

    An n-gram of `seed_words` words is rare if its expected number of random item matches per corpus
    word is at most `max_chance`, estimated from its words' corpus frequencies and the number of
    items containing it. The n-gram's own frequency is not used, because all n-grams of a widely
    copied item are frequent. The rarer half of an item's n-grams are always used as seeds.
    """

    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3
    max_chance: float = 1e-8

    def needed_points(self, item_length: Column) -> Column:
        """Return the minimum alignment score needed to match an item of `item_length` words."""
        capped_words = least(item_length * self.min_share, lit(self.sure_words))
        return MATCH_SCORE * least(
            item_length, greatest(capped_words, lit(self.min_words))
        )


def _build_prefilter(key_levels: DataFrame) -> Broadcast:
    """Broadcast a size-bounded, Bloom-style filter storing each `key`'s `level` in two slots.

    On a collision, a slot keeps the highest level. The filter is only an optimization: false
    positives are dropped by the subsequent join.
    """
    num_slots = min(
        MAX_PREFILTER_SLOTS, 1 << (key_levels.count() * SLOTS_PER_KEY).bit_length()
    )
    key_halves = explode(array("key", shiftright("key", SECOND_SLOT_SHIFT))).alias(
        "half"
    )
    slots = (
        key_levels.select(key_halves, "level")
        .groupBy(col("half").bitwiseAND(num_slots - 1).cast("int").alias("slot"))
        .agg(F.max("level").cast("byte").alias("level"))
        .toArrow()
    )
    table = np.zeros(num_slots, np.int8)
    table[slots["slot"].to_numpy()] = slots["level"].to_numpy()
    return key_levels.sparkSession.sparkContext.broadcast(table)


def _apply_prefilter(
    prefilter: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of keys that pass the prefilter, and upper bounds on their levels."""
    mask = len(prefilter) - 1
    positions = np.flatnonzero(prefilter[keys & mask])
    levels = prefilter[(keys[positions] >> SECOND_SLOT_SHIFT) & mask].astype(np.int64)
    return positions[levels > 0], levels[levels > 0]


def _prepare_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = hash_terms(batch["text"])
        ngrams = [hash_ngrams(words, config.seed_words) for words in terms]
        columns = [
            batch["doc_id"],
            terms.to_lists(),
            pa.array(ngrams, pa.list_(pa.int64())),
        ]
        return pa.record_batch(columns, ["item_id", "words", "ngrams"])

    texts = select_texts(benchmark, "item_id", "text").distinct()
    tokenized = map_slices(
        texts, tokenize_batch, "item_id long, words array<long>, ngrams array<long>"
    )
    return tokenized.withColumn("item", monotonically_increasing_id())


def _compute_word_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the relative corpus frequency of each word in the benchmark items."""
    vocabulary = items.select(
        explode("words").alias("key"), lit(1).alias("level")
    ).distinct()
    prefilter = _build_prefilter(vocabulary)

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_terms(batch["text"]).values
        hit_counts = pa.array(
            words[_apply_prefilter(prefilter.value, words)[0]]
        ).value_counts()
        # The row with a null word holds the total word count.
        word_keys = pa.concat_arrays(
            [hit_counts.field("values"), pa.nulls(1, pa.int64())]
        )
        return pa.record_batch(
            {"word": word_keys, "n": np.append(hit_counts.field("counts"), len(words))}
        )

    partial_counts = map_slices(texts.select("text"), count_words, "word long, n long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total_words = counts.agg(F.max("n")).first()[0] or 1
    return counts.dropna().select("word", (col("n") / total_words).alias("share"))


def _select_rare_seeds(
    items: DataFrame, word_frequencies: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each `item`'s seeds as `key`. A match lies within `2**level` words of its seed."""
    ngrams = items.select(
        "item", "words", posexplode("ngrams").alias("place", "key")
    ).select(
        "item",
        "place",
        "key",
        ceil(log2(2 * size("words"))).alias("level"),
        F.slice("words", col("place") + 1, config.seed_words).alias("words"),
    )
    shared_ngrams = (
        ngrams.select("key", "item")
        .distinct()
        .groupBy("key")
        .count()
        .where("count > 1")
    )
    ngram_words = ngrams.withColumn("word", explode("words")).drop("words")
    random_match_rates = (
        lookup_join(
            lookup_join(ngram_words, word_frequencies, "word"), shared_ngrams, "key"
        )
        .fillna({"share": 0.0, "count": 1})
        .groupBy("item", "place", "key", "level")
        .agg((product("share") * F.max("count")).cast("float").alias("chance"))
    )
    rank = percent_rank().over(Window.partitionBy("item").orderBy("chance"))
    return (
        random_match_rates.withColumn("rank", rank)
        .where((col("chance") <= config.max_chance) | (col("rank") <= 0.5))
        .select("item", "key", "level")
        .distinct()
    )


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Extract the passages around seed hits in the corpus. Nearby hits share a passage."""
    prefilter = _build_prefilter(seeds)

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = hash_terms(batch["text"])
        ngrams = hash_ngrams(terms.values, config.seed_words)
        hits, levels = _apply_prefilter(prefilter.value, ngrams)
        doc_indices = np.searchsorted(terms.bounds, hits, side="right") - 1
        hit_rows = np.column_stack(
            [
                doc_indices,
                levels,
                (hits - terms.bounds[doc_indices]) >> levels,
                ngrams[hits],
            ]
        )
        hit_rows = np.unique(
            hit_rows[hits + config.seed_words <= terms.bounds[doc_indices + 1]], axis=0
        )
        blocks, seeds_per_block = np.unique(hit_rows[:, :3], axis=0, return_counts=True)
        doc_indices, levels, block_indices = blocks.T
        starts = np.maximum(0, block_indices - 1) << levels
        ends = np.minimum(terms.lengths[doc_indices], (block_indices + 2) << levels)
        words = RaggedArray.of_ranges(
            terms.values, terms.bounds[doc_indices] + starts, ends - starts
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "words_before": starts,
                "passage_words": words.to_binaries(),
                "keys": RaggedArray.of_lengths(
                    hit_rows[:, 3].copy(), seeds_per_block
                ).to_lists(),
            }
        )

    schema = "doc_id long, words_before long, passage_words binary, keys array<long>"
    return map_slices(texts, extract_passages, schema).withColumn(
        "passage", monotonically_increasing_id()
    )


def _align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    items = RaggedArray.of_lists(batch["words"])
    passages = RaggedArray.of_binaries(batch["passage_words"], np.int64)
    scores, starts, ends = np.array(list(map(align, items, passages)), np.int64).T
    passage_offsets = batch["words_before"].to_numpy()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "item_id": batch["item_id"],
            "item_words": items.lengths,
            "points": scores,
            "first_word": passage_offsets + starts,
            "end_word": passage_offsets + ends,
        }
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find every matching pair of document and `benchmark` item (`item_id`, `text`).

    Returns one row per pair with `doc_id`, `item_id`, `score` (1 for a complete, exact copy) and
    the best match's span as `first_word` and `end_word`. Ties go to the last match. Words are runs
    of letters and digits, and matching ignores case, punctuation and whitespace. Texts and items
    that are null or shorter than a seed never match. Rows with the same id, including a null id,
    are reported as one.
    """
    texts = select_texts(docs, id_column, text_column)
    items = materialize(_prepare_benchmark_items(benchmark, config), "items")
    seeds = materialize(
        _select_rare_seeds(items, _compute_word_frequencies(texts, items), config),
        "seeds",
    )
    passages = materialize(
        _extract_candidate_passages(texts, seeds, config), "passages"
    )
    hits = passages.select("passage", explode("keys").alias("key"))
    candidates = (
        lookup_join(hits, seeds, "key", "inner").select("passage", "item").distinct()
    )
    candidate_items = lookup_join(candidates, items.drop("ngrams"), "item", "inner")
    pairs = passages.drop("keys").join(candidate_items, "passage")
    score = (col("points") / (MATCH_SCORE * col("item_words"))).alias("score")
    return (
        map_slices(pairs, _align_batch, ALIGNMENT_SCHEMA, by="passage_words")
        .where(col("points") >= config.needed_points(col("item_words")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(struct(score, "first_word", "end_word")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def contamination_report(
    docs: DataFrame, matches: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Report each row's `contaminated` flag, matched item count (`n_items`) and best match.

    Clean rows have a score of 0. Ties between items go to the highest item id.
    """
    best_match = F.max(struct("score", "item_id", "first_word", "end_word")).alias(
        "best"
    )
    match_summary = matches.groupBy(col("doc_id").alias("matched")).agg(
        count("*").alias("n_items"), best_match
    )
    return (
        docs.select(col(id_column).alias("doc_id"))
        .join(match_summary, col("doc_id").eqNullSafe(col("matched")), "left")
        .select(
            "doc_id", col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
        )
        .fillna({"n_items": 0, "score": 0.0})
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id appears in `matches`, leaving the rest unchanged."""
    return anti_join(
        docs,
        id_column,
        materialize(matches.select("doc_id").distinct(), "contaminated"),
    )
