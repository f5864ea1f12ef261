"""Vectorised word tokenisation for batches of texts, with 64-bit hashes of words and word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.runtime import to_binary_array, buffers

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Words:
    """Texts tokenised on ASCII whitespace. Text i contains the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = buffers(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        words_and_separators = to_binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]


class RangeHasher:
    """Computes a polynomial hash over any range of a hash sequence in constant time."""

    def __init__(self, names: np.ndarray):
        self._sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(names * _powers(_GOLDEN, len(names)), out=self._sums[1:])
        self._shifts = _powers(pow(_GOLDEN, -1, 1 << 64), len(names))

    def of(self, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_SECOND_MIX)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * np.uint64(_GOLDEN) + second)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
