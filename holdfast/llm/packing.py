"""Bin packing of documents into fixed-length sequences, with optimality bounds for each partition.

Pieces are hashed into partitions of bounded size, each packed with best-fit decreasing. A partition
that meets its lower bound is optimal and is never repacked. The others are paired. Each pair pools
and repacks the pieces of its partially filled sequences. If that saves a sequence, the result is kept
and the sequences are redistributed across the pair, so that later rounds see a different mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.bin_packing import best_fit_decreasing, lower_bound
from holdfast.llm.documents import (
    deduplicate_by_id,
    repartition_if_single_file,
    estimate_num_partitions,
    texts,
)
from holdfast.llm.runtime import (
    to_binary_array,
    expand_counts,
    map_batches,
    lengths_to_offsets,
    ship_library,
    steps,
)
from holdfast.llm.tokenizing import TOKENIZING_BATCH_BYTES, Tokenizer
from holdfast.operators.ordering import Slices, with_position
from holdfast.workspace import materialize

_PIECE_KEYS = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, partition long, bin long, offset long, sequences long, lower_bound long"
_PLACEMENT_ROW_BYTES = 72


def tokenize_and_split(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter. Columns: ``doc_id``; ``piece``, a zero-based index; ``start``,
    the token offset in the document; ``length``; and ``ids`` as little-endian unsigned 32-bit integers.
    A null or empty text yields only ``end_id``. Rows with a null id are dropped, and for
    duplicate ids the row with the greatest text is used.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        token_counts = np.diff(offsets)
        doc_indices, piece_indices = expand_counts(-(-token_counts // capacity))
        ends = (token_counts[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        pieces = to_binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
        )
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            pieces,
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        repartition_if_single_file(texts(deduplicate_by_id(documents))),
        tokenize_batch,
        schema,
        TOKENIZING_BATCH_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 100_000,
    max_rounds: int = 3,
) -> DataFrame:
    """Assign pieces, unique by ``doc_id`` and ``piece``, to sequences. Each ``length`` must be from 1 to ``capacity``.

    Returns those three columns, ``sequence_id``, ``offset``, and the piece's ``partition`` with its
    number of ``sequences`` and their ``lower_bound``. Ties in length are broken by key, so the result
    does not depend on the input's order or partitioning. Repacking runs for up to ``max_rounds``
    rounds and stops early when a round saves no sequences.
    """
    spark = pieces.sparkSession
    ship_library(spark)
    with steps(spark) as scratch:
        items = scratch.table(pieces.select(*_PIECE_KEYS, "length"))
        num_items = items.count()
        num_partitions = max(1, math.ceil(num_items / pieces_per_partition))
        num_tasks = estimate_num_partitions(items, num_items * _PLACEMENT_ROW_BYTES)
        partitioned = items.withColumn(
            "partition", F.pmod(F.xxhash64(*_PIECE_KEYS), num_partitions)
        )
        placements = scratch.table(
            _apply_per_group(
                partitioned,
                "partition",
                num_tasks,
                partial(_pack_partition, capacity=capacity),
            )
        )
        prev_num_sequences = math.inf
        for round_index in range(max_rounds if num_partitions > 1 else 0):
            summary = scratch.table(summarize_optimality_gaps(placements))
            num_sequences, num_with_gaps = summary.agg(
                F.sum("sequences"), F.count_if(F.col("gap") > 0)
            ).first()
            if num_with_gaps < 2 or num_sequences == prev_num_sequences:
                break
            prev_num_sequences = num_sequences
            pairs = _pair_partitions(
                summary.where("gap > 0"), num_with_gaps, round_index
            )
            repacked = _apply_per_group(
                placements.join(pairs, "partition"),
                "pair",
                num_tasks,
                partial(_repack_pair, capacity=capacity),
            )
            placements = scratch.table(
                placements.where("sequences = lower_bound").unionByName(repacked)
            )
        sequence_id = (F.col("bin") * num_partitions + F.col("partition")).alias(
            "sequence_id"
        )
        optimality_columns = ["partition", "sequences", "lower_bound"]
        return materialize(
            placements.select(
                *_PIECE_KEYS, "length", sequence_id, "offset", *optimality_columns
            )
        )


def summarize_optimality_gaps(placements: DataFrame) -> DataFrame:
    """Return one row per partition, where ``gap`` is an upper bound on the sequences a better packing could save."""
    summary = placements.select("partition", "sequences", "lower_bound").distinct()
    return summary.withColumn("gap", F.col("sequences") - F.col("lower_bound"))


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    placed_pieces = pieces.select(*_PIECE_KEYS, "ids").join(
        placements.select(*_PIECE_KEYS, "sequence_id", "offset"), _PIECE_KEYS
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _apply_per_group(
    df: DataFrame,
    key: str,
    num_tasks: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    return (
        df.repartition(num_tasks, key)
        .groupBy(key)
        .applyInPandas(lambda group: func(group), _PLACEMENT_SCHEMA)
    )


def _pair_partitions(
    partitions: DataFrame, num_partitions: int, round_index: int
) -> DataFrame:
    """Pair partitions pseudo-randomly, seeded by the round. If the count is odd, one is left unpaired."""
    hashed = partitions.select(
        "partition", F.xxhash64("partition", F.lit(round_index)).alias("lot")
    )
    ranked = with_position(
        hashed, Slices.sample(hashed, [], ["lot", "partition"], num_partitions)
    )
    return ranked.select("partition", F.shiftright("position", 1).alias("pair"))


def _pack_partition(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    if not items["length"].between(1, capacity).all():
        raise ValueError(f"every length must be from 1 to {capacity}")
    return _with_packing_bounds(_assign_bins(items, capacity), capacity)


def _repack_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    partition_ids = np.unique(pair["partition"])
    items = pair.drop(columns="pair").assign(
        bin=2 * pair["bin"] + (pair["partition"] != partition_ids[0])
    )
    is_full = items.groupby("bin")["length"].transform("sum") == capacity
    repacked = _assign_bins(items[~is_full], capacity)
    if repacked["bin"].nunique() < items["bin"][~is_full].nunique():
        items = pd.concat(
            [
                items[is_full],
                repacked.assign(bin=repacked["bin"] + items["bin"].max() + 1),
            ]
        )
        items["partition"] = partition_ids[
            np.unique(items["bin"], return_inverse=True)[1] % len(partition_ids)
        ]
    return pd.concat(
        [
            _with_packing_bounds(group, capacity)
            for _, group in items.groupby("partition")
        ]
    )


def _assign_bins(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    items = items.sort_values(_PIECE_KEYS)
    bins, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return items.assign(bin=bins, offset=offsets)


def _with_packing_bounds(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    used_bins, bins = np.unique(items["bin"], return_inverse=True)
    return items.assign(
        bin=bins,
        sequences=len(used_bins),
        lower_bound=lower_bound(items["length"].to_numpy(), capacity),
    )
