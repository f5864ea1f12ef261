"""Tokenize pages from one host into a single stream and find the blocks covered by repeated text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.html_pages import Page
from holdfast.llm.runtime import expand_counts, lengths_to_offsets
from holdfast.llm.suffix_array import covering_maximum, repeat_support, window_counts
from holdfast.llm.words import RangeHasher, mix64


class TokenStream:
    """Concatenated page tokens, with slot tokens around each block's words and a unique sentinel after each page.

    A window is ``window_size`` consecutive tokens within one page. A token's support is the maximum
    number of distinct pages that share a window containing it.
    """

    def __init__(self, pages: Sequence[Page], window_size: int):
        self._length = window_size
        blocks_per_page = np.array([len(page.texts) for page in pages])
        self._page_cuts = lengths_to_offsets(blocks_per_page)[1:-1]
        slots = np.array([slot for page in pages for slot in page.slots], np.int64)
        self.slots, self.block_slots = np.unique(slots, return_inverse=True)
        words = pc.split_pattern(
            pa.array(
                [text for page in pages for text in page.texts], pa.large_string()
            ),
            " ",
        )
        encoded_words = words.flatten().dictionary_encode()
        self._spellings = encoded_words.dictionary
        self._sizes = words.value_lengths().to_numpy() + 2
        self._offsets = lengths_to_offsets(self._sizes)
        block_tokens = np.repeat(len(self._spellings) + self.block_slots, self._sizes)
        is_word = np.ones(len(block_tokens), bool)
        is_word[self._offsets[:-1]] = is_word[self._offsets[1:] - 1] = False
        block_tokens[is_word] = encoded_words.indices.to_numpy()
        page_indices = np.repeat(expand_counts(blocks_per_page)[0], self._sizes)
        self._pages = np.repeat(
            np.arange(len(pages)), np.bincount(page_indices, minlength=len(pages)) + 1
        )
        self._tokens = len(self._spellings) + len(self.slots) + self._pages
        self._places = np.arange(len(block_tokens)) + page_indices
        self._tokens[self._places] = block_tokens
        self._window_starts = np.flatnonzero(
            self._pages[window_size:] == self._pages[:-window_size]
        )

    def window_counts(self) -> np.ndarray:
        """Return the number of pages containing each window at its first occurrence, and 0 at later occurrences."""
        return window_counts(self._tokens, self._pages, self._length)[
            self._window_starts
        ]

    def window_names(self) -> np.ndarray:
        """Return a 64-bit hash of each window that is stable across streams."""
        vocabulary = self._spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        sentinel_hashes = np.zeros(self._pages[-1] + 1, np.uint64)
        token_hashes = np.concatenate(
            [word_hashes, mix64(self.slots.astype(np.uint64)), sentinel_hashes]
        )
        return RangeHasher(token_hashes[self._tokens]).of(
            self._window_starts, self._length
        )

    def own_support(self) -> np.ndarray:
        """Compute each block token's support, assuming the pages are distinct and make up the entire host."""
        return repeat_support(self._tokens, self._pages, self._length)[self._places]

    def support_from(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each block token's support from the hashes and page counts of repeated windows."""
        match_indices = pc.index_in(
            pa.array(self.window_names()), pa.array(hashes)
        ).fill_null(len(hashes))
        window_support = np.ones(len(self._tokens), np.int64)
        window_support[self._window_starts] = np.append(counts.astype(np.int64), 1)[
            match_indices.to_numpy()
        ]
        return covering_maximum(window_support, self._length)[self._places]

    def blocks_with(self, token_mask: np.ndarray, min_fraction: float) -> np.ndarray:
        """Return a mask of blocks with at least ``min_fraction`` of their tokens set in ``token_mask``."""
        return (
            np.add.reduceat(token_mask, self._offsets[:-1], dtype=int)
            >= min_fraction * self._sizes
        )

    def tokens_by_slot(self, block_mask: np.ndarray) -> np.ndarray:
        """Count the tokens in the blocks selected by ``block_mask`` for each slot in ``slots``."""
        return np.bincount(self.block_slots, self._sizes * block_mask).astype(np.int64)

    def by_page(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-block values into one array per page."""
        return np.split(values, self._page_cuts)
