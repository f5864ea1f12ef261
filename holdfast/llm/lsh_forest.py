"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, implemented as sorted tables.

Each tree sorts the signatures by a different rotation of their hashes. Signatures that share a tree's
leading hashes (the root) form a bucket. Within a bucket, the depth adapts to the density: an entry's
prefix is extended until few enough entries share it, and those are its neighbours. The sorted entries
are range-partitioned, so even a skewed bucket with a third of all entries is spread over many tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.minhash import HASH_BYTES, MinHashSettings
from holdfast.llm.runtime import (
    to_binary_array,
    buffers,
    expand_counts,
    map_batches,
    run_starts,
)
from holdfast.workspace import ScratchSpace

LEAF_SIZE = 4

_NUM_NEIGHBOURS = 3


def roots(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one row per sketch and tree, replacing the signature with the bucket key ``root``."""
    return (
        _pieces(sketches, settings.trees, settings.root_depth)
        .withColumnRenamed("piece", "root")
        .drop("signature")
    )


def drop_isolated_sketches(
    sketches: DataFrame, settings: MinHashSettings, scratch: ScratchSpace
) -> DataFrame:
    """Drop sketches that share no bucket with another sketch, then those with too many unshared hashes.

    This keeps documents that only share a common passage from inflating the forest's buckets.
    """
    filter_specs = [
        (settings.trees, settings.root_depth, 1),
        (settings.hashes, 1, settings.least_agreement),
    ]
    for count, width, min_shared in filter_specs:
        band_counts = (
            _pieces(sketches, count, width)
            .groupBy("piece")
            .agg(F.count("*"), F.min("doc_id"))
        )
        unshared_counts = (
            band_counts.toDF("piece", "holders", "doc_id")
            .filter("holders = 1")
            .groupBy("doc_id")
            .count()
        )
        sketches = scratch.table(
            sketches.join(
                unshared_counts.filter(F.col("count") > count - min_shared),
                "doc_id",
                "left_anti",
            )
        )
    return sketches


def candidates(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) matching each sketch to its most similar neighbours across all trees."""
    bands = _pieces(
        sketches.select("doc_id", "signature"), settings.trees, settings.root_depth
    )
    entries = map_batches(
        bands,
        partial(_build_index_entries, settings=settings),
        "root long, label binary, doc_id long",
    )
    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    pairs = map_batches(
        sorted_entries,
        partial(_find_candidate_pairs, settings=settings),
        "a long, b long, agreement int",
    )
    nearest = F.slice(
        F.sort_array(F.collect_set(F.struct("agreement", "b")), asc=False),
        1,
        _NUM_NEIGHBOURS,
    )
    return (
        pairs.groupBy("a")
        .agg(nearest.alias("nearest"))
        .select("a", F.explode("nearest.b").alias("b"))
    )


def find_leaf_neighbours(
    prefix_lengths: np.ndarray, leaf_size: int = LEAF_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of neighbouring entries in sorted order.

    ``prefix_lengths`` holds the common prefix length of each entry and the next, or -1 at bucket boundaries.
    An entry's leaf is the first node on its path with at most ``leaf_size`` entries. Entries in the
    same leaf are paired, as are adjacent entries in a bucket, which connects the bucket's leaves.
    """
    padded = np.pad(prefix_lengths, leaf_size, constant_values=-1)
    overflow_depths = sliding_window_view(
        sliding_window_view(padded, leaf_size).min(axis=1), leaf_size + 1
    ).max(axis=1)
    left_indices = [np.flatnonzero(prefix_lengths >= 0)]
    gaps = [1]
    shared_lengths = prefix_lengths
    for gap in range(2, min(leaf_size, len(overflow_depths))):
        shared_lengths = np.minimum(shared_lengths[:-1], prefix_lengths[gap - 1 :])
        left_indices.append(np.flatnonzero(shared_lengths > overflow_depths[:-gap]))
        gaps.append(gap)
    return np.concatenate(left_indices), np.concatenate(
        [left + gap for left, gap in zip(left_indices, gaps)]
    )


def _pieces(sketches: DataFrame, count: int, width: int) -> DataFrame:
    """Split each signature into ``count`` bands of ``width`` hashes, and hash each with its ``number`` into ``piece``."""
    exploded = sketches.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    band = F.substring(
        "signature", F.col("number") * (width * HASH_BYTES) + 1, width * HASH_BYTES
    )
    return exploded.withColumn("piece", F.xxhash64("number", band))


def _build_index_entries(batch: pa.RecordBatch, settings: MinHashSettings) -> list:
    """Build entries labelled by their rotated signature. Below the root, one byte per hash is enough to sort them."""
    digits = buffers(batch["signature"])[0].reshape(len(batch), -1)[:, ::HASH_BYTES]
    rotations = batch["number"].to_numpy()[:, None] * settings.root_depth
    labels = np.take_along_axis(
        digits, (rotations + np.arange(settings.hashes)) % settings.hashes, axis=1
    ).ravel()
    return [
        batch["piece"],
        to_binary_array(labels, np.arange(len(batch) + 1) * settings.hashes),
        batch["doc_id"],
    ]


def _find_candidate_pairs(batch: pa.RecordBatch, settings: MinHashSettings) -> list:
    labels = buffers(batch["label"])[0].reshape(len(batch), -1)
    is_bucket_start = run_starts(batch["root"].to_numpy())
    prefix_lengths = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
        axis=1
    )
    left, right = find_leaf_neighbours(
        np.where(is_bucket_start[1:], -1, prefix_lengths)
    )
    members, centres = _pair_with_centres(labels, np.flatnonzero(is_bucket_start))
    a = np.concatenate([left, right, members])
    b = np.concatenate([right, left, centres])
    agreement = (labels[a] == labels[b]).sum(axis=1)
    is_candidate = (agreement >= settings.least_agreement) & (a != b)
    return [
        batch["doc_id"].take(a[is_candidate]),
        batch["doc_id"].take(b[is_candidate]),
        agreement[is_candidate],
    ]


def _pair_with_centres(
    labels: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each member of an oversized bucket with its medoid, since edited copies are closest to their original."""
    sizes = np.diff(starts, append=len(labels))
    starts = starts[sizes > LEAF_SIZE]
    sizes = sizes[sizes > LEAF_SIZE]
    centres = starts.copy()
    for bucket, (start, size) in enumerate(zip(starts, sizes)):
        digits = labels[start : start + size] + 256 * np.arange(labels.shape[1])
        centres[bucket] += np.bincount(digits.ravel())[digits].sum(axis=1).argmax()
    bucket_indices, offsets = expand_counts(sizes)
    return starts[bucket_indices] + offsets, centres[bucket_indices]
