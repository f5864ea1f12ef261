"""Shingle sets and their MinHash signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from holdfast.llm.runtime import (
    expand_counts,
    map_batches,
    lengths_to_offsets,
    run_starts,
)
from holdfast.llm.words import RangeHasher, Words, mix64

HASH_BYTES = 4

_SHINGLE_BATCH_SIZE = 512
_NEGLIGIBLE_PROBABILITY = 1e-7


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash and the LSH forest.

    Two sets are linked if their Jaccard similarity is at least ``similarity``. Each of the ``trees`` uses
    ``root_depth`` hashes as its root. Two sets of similarity s share no root with probability
    (1 - s ** root_depth) ** trees. With the defaults, that is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    trees: int = 32
    root_depth: int = 4

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.trees, self.root_depth) < 1
        ):
            raise ValueError(
                "similarity must be above 0 and at most 1, and the other settings positive"
            )

    @property
    def hashes(self) -> int:
        return self.trees * self.root_depth

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching hashes for a candidate pair, with a false negative rate of at most 1e-7."""
        cdf, s = 0.0, self.similarity
        for matches in range(self.hashes):
            cdf += (
                math.comb(self.hashes, matches)
                * s**matches
                * (1 - s) ** (self.hashes - matches)
            )
            if cdf > _NEGLIGIBLE_PROBABILITY:
                return matches
        return self.hashes

    def are_linked(self, intersection_size, total_size):
        """Check the exact Jaccard threshold on columns or arrays. ``total_size`` is the sum of both set sizes."""
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return (
            intersection_size * threshold.denominator
            >= (total_size - intersection_size) * threshold.numerator
        )


def compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each text's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``signature``."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        sets = _hash_shingles(batch["text"], settings.shingle_words)
        multipliers = mix64(np.arange(1, settings.hashes + 1, dtype=np.uint64))[
            :, None
        ] | np.uint64(1)
        signatures = [_compute_signature(shingles, multipliers) for shingles in sets]
        return [
            batch["doc_id"],
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            signatures,
        ]

    return map_batches(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def compute_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each text's ``doc_id`` and the 64-bit hashes of its distinct ``shingles``."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        sets = _hash_shingles(batch["text"], settings.shingle_words)
        return [batch["doc_id"], [shingles.view(np.int64) for shingles in sets]]

    return map_batches(texts, hash_batch, "doc_id long, shingles array<long>")


def _hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    doc_indices, positions = expand_counts(counts)
    hashes = RangeHasher(words.names()).of(
        words.offsets[doc_indices] + positions,
        np.minimum(words.counts, shingle_size)[doc_indices],
    )
    return [
        shingles[run_starts(shingles)]
        for shingles in map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
    ]


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
        )
    # The high-order bits of a minimum are mostly zero, so keep lower-order bits instead.
    return (min_hashes >> np.uint64(8)).astype(f"<u{HASH_BYTES}").tobytes()
