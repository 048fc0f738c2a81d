"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventloom.llm.corpus import select_texts
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import map_slices, iter_slices
from eventloom.llm.words import split_words

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 48 * 1024 * 1024
WORDS_PER_PAGE = 32 * 1024
# Tokenizer output takes 100x the memory of its input; keep calls small so it fits in CPU cache.
BYTES_PER_CALL = 2048
SEPARATOR = "~"


class WordTokenCache:
    """Cache of token ids by word, paged so that an insert never copies more than one page."""

    def __init__(self):
        self._pages: list[tuple[pa.Array, RaggedArray]] = []

    @property
    def nbytes(self) -> int:
        """Total size of all pages in bytes."""
        return sum(
            words.nbytes + ids.values.nbytes + ids.bounds.nbytes
            for words, ids in self._pages
        )

    def add(self, words: pa.Array, ids: RaggedArray) -> None:
        """Add words and their token ids. The words must not already be cached."""
        if self._pages and len(self._pages[-1][0]) < WORDS_PER_PAGE:
            last_words, last_ids = self._pages.pop()
            words = pa.concat_arrays([last_words, words])
            ids = RaggedArray.joined([last_ids, ids])
        self._pages.append((words, ids))

    def recall(self, vocabulary: pa.Array) -> tuple[np.ndarray, list[RaggedArray]]:
        """Return the positions of cached words in `vocabulary` and their token ids in that order."""
        cached_words = pa.chunked_array(
            [words for words, _ in self._pages], pa.string()
        )
        positions = pc.index_in(cached_words, vocabulary)
        cached_ids = []
        start = 0
        for _, ids in self._pages:
            is_hit = positions[start : start + len(ids)].is_valid().to_numpy()
            cached_ids.append(ids.take(np.flatnonzero(is_hit)))
            start += len(ids)
        return positions.drop_null().to_numpy(), cached_ids


class CachingEncoder:
    """Tokenizer wrapper with a size-bounded cache of token ids by word."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self._each([SEPARATOR]).values
        self._memory = WordTokenCache()

    def _each(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return RaggedArray.of_lengths(ids, list(map(len, encodings)))

    def _as_one_text(self, words: list[str]) -> RaggedArray:
        """Return each word's token ids by encoding one separator-delimited string.

        This is much cheaper than encoding words separately, which is the fallback if the
        separator's id does not appear exactly once per word.
        """
        ids = self._each([f" {SEPARATOR} ".join([*words, ""])]).values
        is_sep = np.isin(ids, self._divider_ids)
        if is_sep.sum() != len(words):
            return self._each(words)
        return RaggedArray.of_lengths(
            ids[~is_sep], np.diff(np.flatnonzero(is_sep), prepend=-1) - 1
        )

    def whole(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as a whole, bypassing the cache."""
        slices = iter_slices(texts, BYTES_PER_CALL)
        return RaggedArray.joined([self._each(texts[s].to_pylist()) for s in slices])

    def word_by_word(self, texts: pa.Array) -> RaggedArray:
        """Encode each text by concatenating its words' token ids. Only cache misses are tokenized."""
        if self._memory.nbytes > MAX_REMEMBERED_BYTES:
            self._memory = WordTokenCache()
        words = split_words(texts.cast(pa.string()))
        hit_positions, cached_ids = self._memory.recall(words.vocabulary)
        lookup_indices = np.full(len(words.vocabulary), -1, np.int32)
        lookup_indices[hit_positions] = np.arange(len(hit_positions))
        new_words = words.vocabulary.filter(lookup_indices < 0)
        lookup_indices[lookup_indices < 0] = len(hit_positions) + np.arange(
            len(new_words)
        )
        slices = iter_slices(new_words, BYTES_PER_CALL)
        encoded = [self._as_one_text(new_words[s].to_pylist()) for s in slices]
        new_ids = RaggedArray.joined([self._each([]), *encoded])
        self._memory.add(new_words, new_ids)
        return words.spread(lookup_indices).expand(
            RaggedArray.joined([*cached_ids, new_ids])
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (packed little-endian uint32). A null or empty text yields one chunk with
    only `eos_id`. Each row is tokenized independently, even if its id is null or duplicated.

    `tokenizer_file` is a JSON file for the `tokenizers` library and is only needed on the driver.
    `word_by_word` is several times faster and gives identical ids for tokenizers that split on
    whitespace and discard it. It gives incorrect ids for those that include spaces in their tokens.
    """
    sc = docs.sparkSession.sparkContext
    # A worker reuses its copy, including the word cache, across tasks until it runs unrelated work.
    broadcast_encoder = sc.broadcast(
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = broadcast_encoder.value
        ids = (encoder.word_by_word if word_by_word else encoder.whole)(batch["text"])
        ids_with_eos = RaggedArray.of_lengths(
            np.insert(ids.values, ids.bounds[1:], eos_id), ids.lengths + 1
        )
        chunks = ids_with_eos.cut(max_length)
        doc_indices = (
            np.searchsorted(ids_with_eos.bounds, chunks.bounds[:-1], side="right") - 1
        )
        starts = chunks.bounds[:-1] - ids_with_eos.bounds[doc_indices]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (starts // max_length).astype(np.int32),
                "start": starts,
                "length": chunks.lengths,
                "ids": chunks.to_binaries(),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_texts(docs, id_column, text_column), tokenize_batch, schema
    )
