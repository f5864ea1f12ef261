"""Train shallow random forests on large tables using packed blocks of binned rows and bootstrap counts.

MLlib keeps several objects per row and iterates over them for every tree. Here, a row takes a few dozen bytes in a
block. At each tree level, tasks build histograms by node, bin and class, and Spark sums them. The split thresholds,
bootstrap samples and candidate feature slots come from MLlib, so the trees are identical to those it would train.

Functions that run in tasks are nested so that executors do not need this package installed.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models import unpruned
from holdfast.operators.preparation import Preparation
from holdfast.workspace import ScratchSpace, cached

# Session config: the minimum training row count for packing into blocks. It never affects the trained forest.
MIN_ROWS_TO_PACK_KEY = "spark.holdfast.minRowsToPack"

_DEFAULT_MIN_ROWS_TO_PACK = 200_000
_DEEPEST_TREE = 6
_ROWS_PER_BLOCK = 65_536
_BLOCKS_PER_TASK = 8
# Partition sizes vary slightly between similarly sized tables, so draw counts for a few extra rows to allow reuse.
_DRAW_HEADROOM_FACTOR = 1.02

_bootstrap_cache: ContextVar[_BootstrapCache | None] = ContextVar(
    "shared_draws", default=None
)


def should_pack(
    estimator: RandomForestClassifier, preparation: Preparation, row_count: int
) -> bool:
    """Return whether the table is large enough to pack and the forest supports block-based training."""
    min_rows = int(
        preparation.categories.sparkSession.conf.get(
            MIN_ROWS_TO_PACK_KEY, str(_DEFAULT_MIN_ROWS_TO_PACK)
        )
    )
    supported = (
        estimator.getMaxDepth() <= _DEEPEST_TREE
        and estimator.getImpurity() == "gini"
        and preparation.is_dense
    )
    return supported and row_count >= min_rows


@contextmanager
def shared_draws(spark: SparkSession) -> Iterator[_BootstrapCache]:
    """Share bootstrap counts across fits in this context. The counts depend on row position, not row values."""
    if bootstrap_cache := _bootstrap_cache.get():
        yield bootstrap_cache
        return
    with ExitStack() as cleanup:
        cleanup.callback(
            _bootstrap_cache.reset,
            _bootstrap_cache.set(_BootstrapCache(spark, cleanup)),
        )
        yield _bootstrap_cache.get()


@dataclass(frozen=True)
class Blocks:
    """Packed training rows, reusable by any forest with the same sampling parameters on any subset of the features.

    Attributes:
        rows: One row per block, with ``codes`` (bin and class, by feature and row) and ``draws`` (by tree and row).
        thresholds: The split thresholds for each slot of each feature in ``codes``.
        bin_count: The maximum number of bins in any feature. A categorical feature has one bin per slot.
    """

    rows: DataFrame
    thresholds: dict[str, list[list[float]]]
    bin_count: int
    class_count: int
    row_count: int

    @classmethod
    @contextmanager
    def of(
        cls,
        encoded_df: DataFrame,
        preparation: Preparation,
        estimator: RandomForestClassifier,
        class_count: int,
    ) -> Iterator[Blocks]:
        """Pack encoded rows in their existing partition order and cache the blocks until the context exits."""
        spark = encoded_df.sparkSession
        label_col = estimator.getLabelCol()
        columns = preparation.encoded_columns
        with shared_draws(spark) as bootstrap_cache, ExitStack() as cleanup:
            with cached(encoded_df.select(label_col, *columns)) as rows:
                sizes_df = rows.groupBy(F.spark_partition_id().alias("part")).count()
                num_partitions, max_rows, row_count = sizes_df.agg(
                    F.max("part") + 1, F.max("count"), F.sum("count")
                ).first()
                slot_thresholds = unpruned.find_thresholds(
                    rows, preparation, estimator, class_count, row_count
                )
                thresholds = {
                    name: slot_thresholds[span.start : span.stop]
                    for name, span in preparation.slots.items()
                    if span
                }
                bin_edges = [
                    per_slot[0] if name in preparation.medians else range(len(per_slot))
                    for name, per_slot in thresholds.items()
                ]

                def encode_block(block: pa.Table) -> np.ndarray:
                    bins = [
                        np.searchsorted(edges, block[name].to_numpy())
                        for name, edges in zip(columns, bin_edges)
                    ]
                    return np.stack(bins) * class_count + block[label_col].to_numpy()

                draws_df = bootstrap_cache.covering(estimator, num_partitions, max_rows)
                blocks_df = _pack_blocks(rows, "codes", encode_block).join(
                    draws_df.hint("merge"), ["part", "block"]
                )
                cores = spark.sparkContext.defaultParallelism
                num_tasks = cores * math.ceil(
                    row_count / (cores * _BLOCKS_PER_TASK * _ROWS_PER_BLOCK)
                )
                repartitioned_df = blocks_df.repartitionById(
                    num_tasks, F.col("block") * num_partitions + F.col("part")
                )
                blocks_df = cleanup.enter_context(
                    cached(repartitioned_df.select("codes", "draws"))
                )
                blocks_df.count()
            yield cls(
                blocks_df,
                thresholds,
                max(map(len, bin_edges)) + 1,
                class_count,
                row_count,
            )

    def grow(
        self, estimator: RandomForestClassifier, preparation: Preparation
    ) -> list[dict]:
        """Grow the trees on the features of ``preparation`` and return their root nodes.

        Every node has ``classes`` (sampled row counts per class) and ``impurity``. Internal nodes also have
        a ``slot``, a ``threshold``, a ``gain`` and two ``children``.
        """
        features = list(self.thresholds)
        slots = [
            _FeatureSlot(
                features.index(name),
                None if name in preparation.medians else offset,
                self.thresholds[name][offset],
            )
            for name, span in preparation.slots.items()
            for offset in range(len(span))
        ]
        thresholds = [slot.thresholds for slot in slots]
        sample_features = unpruned.make_feature_sampler(
            self.rows.sparkSession, estimator, thresholds, self.class_count
        )
        roots = [{} for _ in range(estimator.getNumTrees())]
        frontier = [_FrontierNode(tree, (), root) for tree, root in enumerate(roots)]
        while frontier:
            sampled = sample_features([node.tree for node in frontier])
            candidates = {
                frontier[i]: [slot for slot in subset if thresholds[slot]]
                for i, subset in sampled.items()
            }
            frontier = [node for node in frontier if node not in candidates]
            node_features = {
                node: sorted({slots[slot].feature for slot in subset}) or [0]
                for node, subset in candidates.items()
            }
            for node, counts in zip(node_features, self._count(node_features)):
                frontier += self._split(
                    node,
                    {slot: slots[slot] for slot in candidates[node]},
                    counts,
                    estimator,
                )
        return roots

    def _count(
        self, wanted: dict[_FrontierNode, list[int]]
    ) -> list[dict[int, np.ndarray]]:
        """Compute a histogram of sampled rows by bin and class for each requested node and feature."""
        class_count, num_cells, nodes_by_tree, num_histograms = (
            self.class_count,
            self.bin_count * self.class_count,
            {},
            0,
        )
        for node, features in wanted.items():
            nodes_by_tree.setdefault(node.tree, []).append(
                (node.path, list(enumerate(features, num_histograms)))
            )
            num_histograms += len(features)

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            def unpack(packed: pa.Scalar) -> np.ndarray:
                with pa.input_stream(packed.as_buffer(), compression="zstd") as stream:
                    return pa.ipc.read_tensor(pa.BufferReader(stream.read())).to_numpy()

            def get_row_indices(path: tuple) -> np.ndarray:
                if path not in indices_by_path:
                    parent_indices, (feature, low, high, is_right) = (
                        get_row_indices(path[:-1]),
                        path[-1],
                    )
                    values = codes[feature].take(parent_indices)
                    right_mask = (values >= low * class_count) & (
                        values <= high * class_count - 1
                    )
                    indices_by_path[path] = parent_indices.compress(
                        right_mask if is_right else ~right_mask
                    )
                return indices_by_path[path]

            totals = np.zeros((num_histograms, num_cells))
            for block in (block for batch in batches for block in zip(*batch.columns)):
                codes, draws = map(unpack, block)
                for tree, nodes in nodes_by_tree.items():
                    indices_by_path = {
                        (): np.flatnonzero(draws[tree, : codes.shape[1]] > 0)
                    }
                    for path, features in nodes:
                        row_indices = get_row_indices(path)
                        weights = draws[tree].take(row_indices).astype(float)
                        for i, feature in features:
                            totals[i] += np.bincount(
                                codes[feature].take(row_indices), weights, num_cells
                            )
            nonzero_cells = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_cells, "rows": totals.take(nonzero_cells)}
            )

        partial_counts_df = self.rows.mapInArrow(
            build_histograms, "cell bigint, rows double"
        )
        sums = (
            partial_counts_df.groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow()
        )
        dense = np.bincount(
            sums["cell"].to_numpy(), sums["rows"].to_numpy(), num_histograms * num_cells
        ).astype(float)
        histograms = iter(dense.reshape(num_histograms, self.bin_count, class_count))
        return [
            {feature: next(histograms) for feature in features}
            for features in wanted.values()
        ]

    def _split(
        self,
        parent: _FrontierNode,
        candidates: dict[int, _FeatureSlot],
        counts: dict[int, np.ndarray],
        estimator: RandomForestClassifier,
    ) -> list[_FrontierNode]:
        """Apply the best valid split, if any, taking the first on ties. Return the children that can split further."""
        class_totals = next(iter(counts.values())).sum(axis=0)
        # MLlib marks a node that has no valid split with an impurity of -1.
        parent.node.update(classes=class_totals.tolist(), impurity=-1.0)
        if not candidates:
            return []
        splits = [
            (slot_idx, threshold_idx)
            for slot_idx, slot in candidates.items()
            for threshold_idx in range(len(slot.thresholds))
        ]
        left_counts = np.concatenate(
            [slot.left_of(counts[slot.feature]) for slot in candidates.values()]
        )
        child_counts = np.stack([left_counts, class_totals - left_counts])
        child_sizes = child_counts.sum(axis=-1)
        child_impurities = _gini(child_counts)
        impurity = float(_gini(class_totals))
        weighted_impurities = (
            child_sizes / max(class_totals.sum(), 1) * child_impurities
        )
        gains = impurity - weighted_impurities[0] - weighted_impurities[1]
        min_size = max(
            estimator.getMinInstancesPerNode(),
            estimator.getMinWeightFractionPerNode() * self.row_count,
        )
        is_valid = (child_sizes.min(axis=0) >= min_size) & (
            gains >= estimator.getMinInfoGain()
        )
        if not is_valid.any():
            return []
        parent.node.update(impurity=impurity)
        best = np.where(is_valid, gains, -1).argmax()
        if gains[best] <= 0:
            return []
        slot_idx, threshold_idx = splits[best]
        slot = candidates[slot_idx]
        children = [
            {"classes": totals.tolist(), "impurity": float(_gini(totals))}
            for totals in child_counts[:, best]
        ]
        parent.node.update(
            slot=slot_idx,
            threshold=slot.thresholds[threshold_idx],
            gain=float(gains[best]),
            children=children,
        )
        right_bins = (
            (threshold_idx + 1, self.bin_count)
            if slot.category is None
            else (slot.category, slot.category + 1)
        )
        return [
            _FrontierNode(
                parent.tree,
                (*parent.path, (slot.feature, *right_bins, is_right)),
                child,
            )
            for is_right, child in enumerate(children)
            if len(parent.path) + 1 < estimator.getMaxDepth() and child["impurity"] > 0
        ]


@dataclass(frozen=True)
class _FeatureSlot:
    """A position in the feature vector: a numeric feature, or one category of a categorical feature."""

    feature: int
    category: int | None
    thresholds: Sequence[float]

    def left_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the left child's class counts at each threshold, given the feature's histogram by bin and class."""
        if self.category is None:
            return counts.cumsum(axis=0)[: len(self.thresholds)]
        return counts.sum(axis=0, keepdims=True) - counts[self.category]


@dataclass(frozen=True, eq=False)
class _FrontierNode:
    """A node that may still split. Each path step is a feature, the right child's bin range, and the branch taken."""

    tree: int
    path: tuple[tuple[int, int, int, int], ...]
    node: dict


class _BootstrapCache:
    """A cache of packed bootstrap count tables, which are deleted when ``cleanup`` exits."""

    def __init__(self, spark: SparkSession, cleanup: ExitStack):
        self._spark = spark
        self._cleanup = cleanup
        self._lock = threading.Lock()
        self._tables = {}

    def covering(
        self, estimator: RandomForestClassifier, parts: int, rows_per_partition: int
    ) -> DataFrame:
        cache_key = (
            estimator.getSeed(),
            estimator.getNumTrees(),
            estimator.getBootstrap(),
            estimator.getSubsamplingRate(),
        )
        with self._lock:
            cached_partitions, cached_rows, draws_df = self._tables.get(
                cache_key, (0, 0, None)
            )
            if cached_partitions < parts or cached_rows < rows_per_partition:
                cached_rows = math.ceil(rows_per_partition * _DRAW_HEADROOM_FACTOR)
                counts_df = unpruned.bootstrap_counts(
                    self._spark, estimator, parts, cached_rows
                )

                def transpose_counts(block: pa.Table) -> np.ndarray:
                    return (
                        block[0]
                        .combine_chunks()
                        .flatten()
                        .to_numpy()
                        .reshape(len(block), -1)
                        .T
                    )

                draws_df = self._cleanup.enter_context(ScratchSpace(self._spark)).table(
                    _pack_blocks(counts_df, "draws", transpose_counts)
                )
                self._tables[cache_key] = parts, cached_rows, draws_df
            return draws_df


def _pack_blocks(
    rows: DataFrame, output_col: str, to_matrix: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Split each partition into numbered blocks, each holding a compressed matrix of small non-negative integers."""
    block_size = _ROWS_PER_BLOCK

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_blocks() -> Iterator[pa.Table]:
            buffered = []
            for batch in batches:
                table = pa.Table.from_batches([*buffered, batch])
                aligned_end = len(table) - len(table) % block_size
                yield from (
                    table.slice(start, block_size)
                    for start in range(0, aligned_end, block_size)
                )
                buffered = (
                    table.slice(aligned_end).to_batches()
                    if aligned_end < len(table)
                    else []
                )
            if buffered:
                yield pa.Table.from_batches(buffered)

        for block_id, block in enumerate(iter_blocks()):
            values = to_matrix(block)
            sink = pa.BufferOutputStream()
            pa.ipc.write_tensor(
                pa.Tensor.from_numpy(
                    values.astype(np.min_scalar_type(values.max()), "C")
                ),
                sink,
            )
            data = pa.compress(sink.getvalue(), "zstd", asbytes=True)
            partition_id = block["part"][:1].combine_chunks()
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "block": pa.array([block_id], pa.int32()),
                    output_col: [data],
                }
            )

    return rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        pack_partition, f"part int, block int, {output_col} binary"
    )


def _gini(counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity over the last axis. Class terms are subtracted sequentially to match MLlib's rounding."""
    proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return np.subtract.reduce(proportions * proportions, axis=-1, initial=1.0)
