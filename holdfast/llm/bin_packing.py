"""Best-fit decreasing bin packing, with lower bounds for estimating the optimality gap."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_ROUNDING_LEVELS = 20


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in the bin. Equal-sized items are placed in input order."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r free space, so the best fit is the lowest set bit >= size.
    free_space_mask = bin_count = 0
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_index = bin_count
            free_space = capacity
            bin_count = bin_count + 1
        bins[item_index], offsets[item_index] = bin_index, capacity - free_space
        if remaining := free_space - size:
            bins_by_free_space[remaining].append(bin_index)
            free_space_mask |= 1 << remaining
    return bins, offsets


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function transforms sizes so that items which fit in a bin still do, so the transformed
    total, measured in bins, is a lower bound. Each function is also combined with every threshold e,
    ignoring items below e and counting those above capacity - e as full bins.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    thresholds = np.arange(1, max(1, capacity // 2) + 1)
    full_bins = len(sizes) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for values in _dual_feasible_functions(capacity):
        prefix_sums = np.cumsum(counts * values)
        range_sums = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        best_bound = max(
            best_bound, int((full_bins - (-range_sums // values[capacity])).max())
        )
    return best_bound


def _dual_feasible_functions(capacity: int) -> Iterator[np.ndarray]:
    """Yield integer-scaled lookup tables for sizes 0 to capacity: the identity, then step functions with k + 1 steps."""
    sizes = np.arange(capacity + 1)
    yield sizes
    for k in range(1, _ROUNDING_LEVELS + 1):
        step, remainder = np.divmod((k + 1) * sizes, capacity)
        yield np.where(remainder == 0, k * sizes, step * capacity)
