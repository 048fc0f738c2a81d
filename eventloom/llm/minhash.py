"""Shingling, MinHash signatures and an inverted-index similarity join within a bounded cell."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventloom.llm.ragged import RaggedArray
from eventloom.llm.words import mix64, hash_ngrams, split_words

# Sized so that a batch of shingles across all signature coordinates fits in the CPU cache.
SHINGLE_BATCH_SIZE = 512


def _to_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _bitset_indices(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def _shared_shingle_bitsets(sets: RaggedArray) -> list[int]:
    """Encode each set as a bitset over the shingles that occur in more than one set."""
    _, shingle_ids, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(doc_freqs > 1)
    shared = sets.holding(bit_positions[shingle_ids]).where(doc_freqs[shingle_ids] > 1)
    return [_to_bitset(np.bincount(positions)) for positions in shared]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent` percent. The false negative probability is below `max_miss`
    for a pair exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    max_miss: float = 1e-7

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of matching coordinates for a pair to be verified on its full sets."""
        threshold = self.min_percent / 100
        n = self.coordinates
        pmf = (
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(cdf <= self.max_miss for cdf in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes. A short text yields one shingle."""
        words = split_words(pc.ascii_lower(texts))
        shingle_hashes = [
            np.sort(
                hash_ngrams(
                    word_hashes, max(1, min(len(word_hashes), self.shingle_words))
                )
            )
            for word_hashes in words.spread(words.hashes())
        ]
        shingles = RaggedArray.of_lengths(
            np.concatenate(shingle_hashes), [len(x) for x in shingle_hashes]
        )
        is_new = shingles.values != np.roll(shingles.values, 1)
        return shingles.where(is_new | (shingles.places() == 0))

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Compute each set's MinHash signature, using one 64-bit permutation per coordinate."""
        multipliers = (mix64(np.arange(self.coordinates)) | 1)[:, None]
        min_hashes = np.full((len(sets), self.coordinates), np.iinfo(np.int64).max)
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return RaggedArray.of_lengths(
            min_hashes.ravel(), np.full(len(sets), self.coordinates)
        )

    def connect(
        self, cell: pa.RecordBatch, groups: np.ndarray, met: np.ndarray
    ) -> np.ndarray:
        """Return, for each row, the lowest row index in its connected component of near duplicates.

        `cell` must have `prefix`, `signature` and `shingles` columns. Rows with the same `groups`
        value are already connected, and rows with the same `met` value have already been compared.

        Candidates for a row come only from the posting lists of its prefix. Its other, longer lists
        are not scanned: their collisions are counted only for those candidates, as in DivideSkip
        (Li, Lu and Lu, 2008). Candidates already in the same component are also skipped, so a
        cluster of near duplicates needs about one exact comparison per row.
        """
        sets = RaggedArray.of_lists(cell["shingles"])
        sizes = sets.lengths.tolist()
        bitsets = _shared_shingle_bitsets(sets)
        signatures = cell["signature"].flatten().to_numpy().reshape(len(cell), -1)
        _, first_rows, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        roots = first_rows[group_indices]
        postings = defaultdict(int)
        for row, prefix in enumerate(RaggedArray.of_lists(cell["prefix"])):
            candidate_bitset = 0
            for token in prefix.tolist():
                candidate_bitset |= postings[token]
                postings[token] |= 1 << row
            candidates = _bitset_indices(candidate_bitset)
            candidates = candidates[
                (roots[candidates] != roots[row]) & (met[candidates] != met[row])
            ]
            collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
            ranked_indices = np.argsort(-collisions)[
                : np.sum(collisions >= self.min_collisions)
            ]
            for candidate in candidates[ranked_indices].tolist():
                if roots[candidate] == roots[row]:
                    continue
                overlap = (bitsets[row] & bitsets[candidate]).bit_count()
                if 100 * overlap >= self.min_percent * (
                    sizes[row] + sizes[candidate] - overlap
                ):
                    min_root, max_root = sorted((roots[row], roots[candidate]))
                    roots[roots == max_root] = min_root
        return roots
