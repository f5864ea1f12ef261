"""Length-limited canonical Huffman coding with vectorized encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from holdfast.llm.runtime import lengths_to_offsets, run_starts

# Bounds the size of the decoding table, which has 2 ** (longest code length) entries.
MAX_CODE_LENGTH = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Unused symbols get length 0.

    Uses package-merge (Larmore and Hirschberg, 1990): each level merges the symbols with pairs of items from
    the level below. A symbol's length is its number of occurrences in the top level's 2n - 2 lowest-weight items.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_LENGTH}, and enough to tell {len(used_symbols)} symbols apart"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate(
            [counts[used_symbols], weights[0:-1:2] + weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_symbols))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(used_symbols) - 2)
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[used_symbols[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codewords ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._patterns = 1 << (self._width - lengths[self._symbols].astype(np.int64))

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bit stream (MSB first, padded to a multiple of 32 bits) and each block's bit offset."""
        if not (lengths := self.lengths[symbols]).all():
            raise ValueError("a symbol has no code")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        # Each code fits in the 64-bit window at its first 32-bit word. Codes never overlap, so adding acts as a bitwise OR.
        group_starts = np.flatnonzero(run_starts(starts >> 5))
        windows = np.add.reduceat(
            self._words[symbols] >> (starts & 31).view(np.uint64), group_starts
        )
        stream = np.zeros(len(windows) + 1, np.uint32)
        stream[:-1] = windows >> np.uint64(32)
        stream[1:] |= windows.astype(np.uint32)
        return (
            stream[: (offsets[-1] + 31) // 32].astype(">u4").tobytes(),
            starts[::block_size].copy(),
        )

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols per bit offset, vectorized across blocks. Symbols past the end are undefined."""
        words = np.frombuffer(
            bytes(stream) + bytes(4 * (block_size + 2)), ">u4"
        ).astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        symbol_table, length_table = self._table
        positions = block_offsets.astype(np.int64)
        symbols = np.empty((block_size, len(positions)), np.uint32)
        for step in range(block_size):
            lookahead = windows[positions >> 5] << (positions & 31).view(np.uint64)
            pattern = (lookahead >> np.uint64(64 - self._width)).view(np.int64)
            symbols[step] = symbol_table[pattern]
            positions += length_table[pattern]
        return symbols.T.ravel()

    @cached_property
    def _words(self) -> np.ndarray:
        """Each symbol's codeword, left-aligned in a 64-bit integer."""
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._symbols] = lengths_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codewords

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables that map each bit pattern to the symbol and length of its leading codeword."""
        symbols = np.resize(
            np.repeat(self._symbols.astype(np.uint32), self._patterns), 1 << self._width
        )
        return symbols, self.lengths[symbols]
