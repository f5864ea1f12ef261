"""Suffix array construction and repeated substring detection over concatenated token streams."""

from __future__ import annotations

import numpy as np

from holdfast.llm.runtime import run_starts


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the sorted start positions and a mask of the suffixes whose longest common prefix (LCP) with
    the previous suffix is shorter than ``depth``. Tokens must be non-negative integers. Sorting deeper
    would only reorder occurrences of the same repeat.
    """
    # Pack as many tokens as fit into the initial sort key; 0 is the end-of-stream sentinel.
    symbols = tokens.astype(np.int64) + 1
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    keys = symbols.copy()
    prefix_length = min(depth, 63 // symbol_bits)
    for offset in range(1, prefix_length):
        keys <<= symbol_bits
        keys[:-offset] += symbols[offset:]
    while True:
        suffix_array = np.argsort(keys)
        is_new_prefix = run_starts(keys[suffix_array])
        if prefix_length == depth or is_new_prefix.all():
            return suffix_array, is_new_prefix
        ranks = np.empty(len(keys), np.int64)
        ranks[suffix_array] = np.cumsum(is_new_prefix)
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step


def repeat_support(tokens: np.ndarray, page_ids: np.ndarray, length: int) -> np.ndarray:
    """Return, per token, the maximum distinct page count of any covering substring of at least ``length`` tokens.

    ``page_ids`` holds each token's zero-based page index. Every page must end with a unique sentinel token.
    """
    suffix_array, interval_ids, page_counts = _count_pages_per_interval(
        tokens, page_ids, length
    )
    counts_by_start = np.empty(len(tokens), np.int64)
    counts_by_start[suffix_array] = page_counts[interval_ids]
    return covering_maximum(counts_by_start, length)


def window_counts(tokens: np.ndarray, page_ids: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct page count of each ``length``-token substring at its first occurrence, and 0 elsewhere."""
    suffix_array, interval_ids, page_counts = _count_pages_per_interval(
        tokens, page_ids, length
    )
    counts_by_start = np.zeros(len(tokens), np.uint32)
    counts_by_start[
        np.minimum.reduceat(suffix_array, np.flatnonzero(run_starts(interval_ids)))
    ] = page_counts
    return counts_by_start


def covering_maximum(values_by_start: np.ndarray, length: int) -> np.ndarray:
    """Return, per token, the maximum value over the ``length``-token substrings that cover it."""
    maxima = values_by_start.copy()
    for offset in range(1, length):
        np.maximum(maxima[offset:], values_by_start[:-offset], out=maxima[offset:])
    return maxima


def _count_pages_per_interval(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array, each suffix's common-prefix interval, and the distinct page count per interval."""
    suffix_array, is_new_prefix = build_suffix_array(tokens, length)
    interval_ids = np.cumsum(is_new_prefix) - 1
    num_pages = page_ids.max() + 1
    interval_page_keys = np.sort(interval_ids * num_pages + page_ids[suffix_array])
    return (
        suffix_array,
        interval_ids,
        np.bincount(interval_page_keys[run_starts(interval_page_keys)] // num_pages),
    )
