"""Tests for token chunking against the tokenizer, and bin packing against a list-based best fit."""

import gc
import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventloom.llm import queries, tokens
from eventloom.llm.packing import BestFitPacker, assemble_sequences, pack_sequences
from eventloom.llm.tasks import map_partitions
from eventloom.llm.tokens import tokenize_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_chunks(rows, chunk_size, filename=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), chunk_size):
            chunk = np.array(token_ids[start : start + chunk_size], "<u4")
            yield doc_id, start // chunk_size, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_df, capacity):
    layout = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    for _, chunks in groupby(layout, key=lambda row: row[0]):
        next_offset = 0
        for _, offset, length in chunks:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity
    return len({row[0] for row in layout})


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_bitset_best_fit_matches_linear_scan_of_open_bins(limit):
    rng, packer, open_loads, load_by_bin = (
        random.Random(limit),
        BestFitPacker(50, limit),
        [],
        {},
    )
    for length in (rng.randint(1, 50) for _ in range(3000)):
        candidate_loads = [load for load in open_loads if load + length <= 50]
        if candidate_loads or len(open_loads) == limit:
            open_loads.remove(max(candidate_loads or open_loads))
        bin_id, offset = packer.place(length)
        assert offset == max(candidate_loads, default=0) == load_by_bin.get(bin_id, 0)
        load_by_bin[bin_id] = offset + length
        open_loads += [load_by_bin[bin_id]] * (load_by_bin[bin_id] < 50)


def test_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, limit=2)
    assert [packer.place(length) for length in (8, 6, 5, 2)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 6),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_token_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 30_000),
        "a " * 63,
        "a " * 64,
        "~ a~ ~~ ~b",
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, texts))
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_file(name), 1, 64, word_by_word=name.startswith("word")
    )
    assert collect_sorted_tuples(chunks_df) == list(
        reference_token_chunks(enumerate(texts), 64, name)
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 3000)
    with open(tokenizer_file(), encoding="utf-8") as config_file:
        encoder = tokens.CachingEncoder(config_file.read())
    for seed in range(12):
        texts = make_arrow_table([(random_text(seed, 60, 300),), ("",)], "text string")[
            "text"
        ].chunk(0)
        assert list(map(list, encoder.word_by_word(texts))) == list(
            map(list, encoder.whole(texts))
        )


def test_workers_release_tokenizer_when_running_other_tasks(spark):
    def count_encoders(batches):
        for batch in batches:
            encoder_count = sum(
                type(obj) is tokens.CachingEncoder for obj in gc.get_objects()
            )
            yield batch.append_column("held", [encoder_count] * len(batch))

    docs_df = make_corpus_df(spark, ["some words"] * 32).repartition(16)
    assert tokenize_and_chunk(docs_df, tokenizer_file(), 1, 64).count() == 32
    result_df = map_partitions(
        docs_df.select("doc_id"), count_encoders, "doc_id long, held long"
    )
    assert set(collect_sorted_tuples(result_df, "held")) == {(0,)}


def test_packed_sequences_round_trip_to_chunks(spark):
    texts = [random_text(seed, seed % 23) for seed in range(80)]
    packed_df = pack_sequences(
        tokenize_and_chunk(make_corpus_df(spark, texts), tokenizer_file(), 1, 64), 64
    )
    actual = [
        (doc_id, chunk.tobytes())
        for row in collect_dicts(assemble_sequences(packed_df))
        for doc_id, chunk in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:]),
        )
    ]
    assert sorted(actual) == sorted(
        (row[0], row[4]) for row in reference_token_chunks(enumerate(texts), 64)
    )


def test_sharded_packing_is_dense_and_independent_of_input_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 60)) for doc_id in range(6000)]
    packed_df = pack_sequences(make_df(spark, rows, PIECES_SCHEMA), 100, open_bins=200)
    assert (
        count_gapless_sequences(packed_df, 100)
        < 1.01 * sum(row[2] for row in rows) / 100
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_sequences(make_df(spark, rows, PIECES_SCHEMA).repartition(7), 100, 200)
    )


def test_packing_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    chunks_df = with_conflicting_columns(
        make_df(spark, [(None, 0, 4), (1, 0, 3), (1, 0, 3)], PIECES_SCHEMA)
    )
    assert collect_sorted_tuples(pack_sequences(chunks_df, 10), "offset", "shard") == [
        (0, "mine"),
        (4, "mine"),
        (7, "mine"),
    ]


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_sequences(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_corpus_produces_no_chunks(spark):
    assert queries.sequence_layout(make_corpus_df(spark, [])).isEmpty()


def test_packs_full_corpus_with_minimal_padding(spark, shop_data):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shop_data, "documents")
    ]
    expected = sorted(
        (*row[:4], zlib.crc32(row[4])) for row in reference_token_chunks(docs, 4096)
    )
    packed_df = queries.packed_documents(spark, shop_data)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_gapless_sequences(packed_df, 4096)
        < sum(row[3] for row in expected) / 4096 + 2
    )
