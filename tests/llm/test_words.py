"""Tests for the batch helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from eventloom.llm.corpus import deduplicate_by_id
from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import iter_slices
from eventloom.llm.words import split_words, hash_terms
from tests.llm.support import WORD_PATTERN
from tests.support import make_df, collect_sorted_tuples

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.text(" \t\n\x0b\x0c\r\x00\x1f abé😀", max_size=12), min_size=1, max_size=8
)


@hypothesis_settings
@given(texts)
def test_splits_words_on_ascii_whitespace(batch):
    words = split_words(pa.array(["left out", *batch])[1:])
    vocabulary = words.vocabulary.to_pylist()
    assert [[vocabulary[word_id] for word_id in text] for text in words.texts] == list(
        map(WORD_PATTERN.findall, batch)
    )
    assert len(set(words.hashes())) == len(vocabulary)


@hypothesis_settings
@given(texts, st.integers(1, 20))
def test_slices_cover_every_row_once(batch, target_bytes):
    chunks = [
        batch[row_slice] for row_slice in iter_slices(pa.array(batch), target_bytes)
    ]
    assert sum(chunks, []) == batch
    assert all(len("".join(chunk[:-1]).encode()) < target_bytes for chunk in chunks)


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=6), st.integers(1, 4))
def test_chunked_sequences_round_trip_through_binary(lengths, chunk_size):
    sequences = RaggedArray.of_lengths(np.arange(sum(lengths)), lengths)
    chunks = RaggedArray.of_binaries(sequences.cut(chunk_size).to_binaries(), np.int64)
    expected = [
        seq[i : i + chunk_size]
        for seq in sequences
        for i in range(0, len(seq), chunk_size)
    ]
    assert list(map(list, chunks)) == list(map(list, expected))


def test_term_hashes_ignore_case_punctuation_and_whitespace():
    equivalent_texts = [
        "Don't STOP,  élan—vital 日本",
        "don’t\nstop ÉLAN (vital) 日 本.",
    ]
    first, second, punctuation_only = hash_terms(pa.array([*equivalent_texts, "?!"]))
    assert (
        list(first) == list(second)
        and len(set(first)) == 7
        and len(punctuation_only) == 0
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
    ]
    deduplicated_df = deduplicate_by_id(
        make_df(spark, rows, "id long, text string, row long"), "id", "text"
    )
    assert collect_sorted_tuples(deduplicated_df) == [(1, "b", 2), (2, None, 4)]
