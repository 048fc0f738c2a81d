"""Word tokenization and 64-bit hashing for batches of text.

A batch has few distinct words relative to its size, so expensive operations are computed once per
distinct word and then looked up.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventloom.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
CODE_POINT_BITS = 21
# Kana and Han, which are written without spaces.
CJK_CODE_POINTS = range(0x3040, 0xA000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    bits = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_strings(strings: RaggedArray) -> np.ndarray:
    """Compute a tabulation hash of each sequence of bytes or code points."""
    positional_keys = (strings.places() << CODE_POINT_BITS) | strings.values
    return mix64(strings.holding(mix64(positional_keys)).sums())


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute an order-sensitive hash of each n-gram. Inputs shorter than `n` produce no hashes."""
    num_ngrams = max(0, len(hashes) - n + 1)
    combined = hashes[:num_ngrams]
    for offset in range(1, n):
        combined = (
            combined * GOLDEN_GAMMA.view(np.int64)
            + hashes[offset : offset + num_ngrams]
        )
    return mix64(combined)


@cache
def characters_of(categories: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with a letter in `categories`."""
    code_points = range(sys.maxunicode + 1)
    matches = (
        unicodedata.category(chr(code_point))[0] in categories
        for code_point in code_points
    )
    return np.fromiter(matches, bool, len(code_points))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts: a vocabulary of distinct words and each text's indices into it."""

    vocabulary: pa.Array
    texts: RaggedArray

    def spread(self, word_values: np.ndarray) -> RaggedArray:
        """Map each word in the texts to its entry in an array aligned with the vocabulary."""
        return self.texts.holding(word_values[self.texts.values])

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.texts.values, minlength=len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return the hash of each vocabulary word."""
        return hash_strings(RaggedArray.of_binaries(self.vocabulary, np.uint8))

    def spellings(self) -> RaggedArray:
        """Return each vocabulary word's lowercase code points, padded with a space on each side."""
        lowered = pc.utf8_lower(self.vocabulary).cast(pa.string())
        padded = pc.binary_join_element_wise("", lowered, "", " ")
        text = RaggedArray.of_binaries(padded, np.uint8).values.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        return RaggedArray.of_lengths(code_points, pc.utf8_length(padded).to_numpy())


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace (space, and tab through carriage return). Texts must be non-null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    empty_word_id = encoded.dictionary.index("").as_py()
    return EncodedWords(
        encoded.dictionary, word_ids.where(word_ids.values != empty_word_id)
    )


def hash_terms(texts: pa.Array) -> RaggedArray:
    """Tokenize each text into alphanumeric terms and return their case-insensitive hashes.

    Each Kana or Han character is a separate term, since these scripts are written without spaces.
    """
    words = split_words(texts)
    chars = words.spellings()
    is_term_char = characters_of("LMN")[chars.values]
    can_merge = is_term_char & (
        (chars.values < CJK_CODE_POINTS.start) | (chars.values >= CJK_CODE_POINTS.stop)
    )
    is_term_start = is_term_char & ~(can_merge & np.roll(can_merge, 1))
    term_chars = chars.values[is_term_char]
    terms = RaggedArray(
        term_chars,
        np.append(np.flatnonzero(is_term_start[is_term_char]), len(term_chars)),
    )
    hashes_by_word = RaggedArray.of_lengths(
        hash_strings(terms), chars.holding(is_term_start).sums()
    )
    return words.texts.expand(hashes_by_word)
