"""Recompression: a locally consistent parsing that maps equal passages to the same symbols at any position.

Each level first replaces every run of a symbol with a new symbol. It then partitions the alphabet into
left and right symbols and replaces every left-right pair (Jeż, 2015). Symbol ids and sides are content
hashes, so all tasks agree on them without a shared dictionary. Level k only merges symbols of at most
k words (Kociumaka, Radoszewski, Rytter and Waleń, 2024), so each step depends on at most k words
on either side. Beyond the sum of those margins, a passage is parsed identically in every context.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.words import RangeHasher, combine_hashes, mix64

_LENGTH_BITS = 6


def recompress(symbols: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``levels`` rounds of recompression and return the symbols and their starting word positions."""
    num_words = len(symbols)
    starts = np.arange(len(symbols))
    for level in range(1, levels + 1):
        is_short = np.diff(starts, append=num_words) <= level
        keep_idx = np.flatnonzero(
            np.r_[True, (symbols[1:] != symbols[:-1]) | ~is_short[1:]]
        )
        run_lengths = np.diff(keep_idx, append=len(symbols))
        symbols = symbols[keep_idx]
        starts = starts[keep_idx]
        run_idx = np.flatnonzero(run_lengths > 1)
        symbols[run_idx] = combine_hashes(
            symbols[run_idx], run_lengths[run_idx].astype(np.uint64)
        )

        is_short = np.diff(starts, append=num_words) <= level
        is_left = mix64(symbols + np.uint64(level)).view(np.int64) < 0
        is_pair_start = (is_short & is_left)[:-1] & (is_short & ~is_left)[1:]
        pair_idx = np.flatnonzero(is_pair_start)
        keep_idx = np.flatnonzero(np.r_[True, ~is_pair_start])
        symbols[pair_idx] = combine_hashes(symbols[pair_idx], symbols[pair_idx + 1])
        symbols = symbols[keep_idx]
        starts = starts[keep_idx]
    return symbols, starts


def context_margin(levels: int) -> int:
    """Return the number of words on either side that determine whether a symbol starts at a position."""
    return levels * (levels + 1)


def compute_anchors(
    word_hashes: np.ndarray, hasher: RangeHasher, window: int
) -> np.ndarray:
    """Return each word window's anchor: its longest interior symbol, hashed with the context that determines it.

    An anchor depends only on the words in its window, so equal windows always have equal anchors, and
    adjacent windows usually share one. The input must contain at least ``window`` words.
    """
    levels = 0
    while (
        _context_length(levels + 1) <= 0.6 * window
        and _max_pair_length(levels + 1) < 1 << _LENGTH_BITS
    ):
        levels += 1
    symbols, starts = recompress(word_hashes, levels)
    lengths = np.diff(starts, append=len(word_hashes))
    context_length = _context_length(levels)
    num_positions = len(word_hashes) - _context_length(levels) + 1
    context_hashes = hasher.of(np.arange(num_positions), context_length)

    # Positions with no symbol (e.g. inside a long run) rank lowest and use only their context hash.
    ranks = context_hashes >> np.uint64(_LENGTH_BITS)
    positions = starts - context_margin(levels)
    is_stable = (
        (lengths <= _max_pair_length(levels))
        & (positions >= 0)
        & (positions < num_positions)
    )
    positions = positions[is_stable]
    priority = lengths[is_stable].astype(np.uint64) << np.uint64(64 - _LENGTH_BITS)
    ranks[positions] = priority | combine_hashes(
        symbols[is_stable], context_hashes[positions]
    ) >> np.uint64(_LENGTH_BITS)
    return _sliding_maximum(ranks, window - context_length + 1)


def _max_pair_length(levels: int) -> int:
    return max(1, 2 * levels)


def _context_length(levels: int) -> int:
    """Return the number of words that determine a symbol: its own plus a margin on each side."""
    return _max_pair_length(levels) + 2 * context_margin(levels)


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.maximum(values[:-step], values[step:])
        covered = covered + step
    return values
