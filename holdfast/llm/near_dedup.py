"""Near-duplicate detection that clusters documents by shingle set similarity using an LSH forest.

1. Identical sets are deduplicated, so exact duplicates add no further cost.
2. The forest generates a few candidates per set. These are verified against the full sets and merged
   into connected components, which handles a cluster of near duplicates in time linear in its size.
3. An LSH bucket that still contains several components is resolved exactly: its members outside the
   largest component are compared with all others, in tiles of bounded size that return only a
   spanning forest. No link within a bucket is missed, and the pairs are never materialized.
4. Documents generated from one template inflate a bucket without being linked. Before tiling an oversized
   bucket, comparisons are pruned using the number of shingles each member shares with other components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import lsh_forest
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.documents import (
    deduplicate_by_id,
    repartition_if_single_file,
    estimate_num_partitions,
    texts,
)
from holdfast.llm.minhash import MinHashSettings, compute_shingle_sets, compute_sketches
from holdfast.llm.runtime import expand_counts, steps
from holdfast.workspace import ScratchSpace, materialize

# Approximate number of sets per tile side. A side holds fewer if the sets each have more shingles than this.
SETS_PER_TILE = 1_024

_CENTRAL_PART = 16
_MAX_MATRIX_CELLS = 1 << 22


def find_near_duplicates(
    documents: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept`` flag.

    Shingles are word n-grams with ASCII letters lowercased; a text with too few words is a single shingle.
    Null texts and texts without words never match. Rows with a null id are dropped, and for
    duplicate ids the row with the greatest text is used.
    """
    return _find_near_duplicates(deduplicate_by_id(documents), settings, tile_sets)


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns."""
    documents = deduplicate_by_id(documents)
    duplicates = (
        _find_near_duplicates(documents, settings, SETS_PER_TILE)
        .filter("NOT kept")
        .select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings, tile_sets: int
) -> DataFrame:
    doc_texts = repartition_if_single_file(texts(documents))
    with steps(documents.sparkSession) as scratch:
        sketches = scratch.table(compute_sketches(doc_texts, settings))
        min_aggs = (
            F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
        )
        distinct_sketches = scratch.table(
            sketches.filter("n_shingles > 0").groupBy("digest").agg(*min_aggs)
        )
        candidates = lsh_forest.drop_isolated_sketches(
            distinct_sketches.drop("digest"), settings, scratch
        )
        sets = scratch.table(
            compute_shingle_sets(
                doc_texts.join(candidates, "doc_id", "left_semi"), settings
            )
        )

        initial_labels = connected_components(
            _verify_candidate_pairs(
                lsh_forest.candidates(candidates, settings), sets, settings
            ),
            scratch,
        )
        labelled = _with_component(candidates, initial_labels).withColumn(
            "load", F.greatest("n_shingles", F.lit(tile_sets))
        )
        unresolved = _find_unresolved_areas(scratch.table(labelled), settings, scratch)
        tiles = _assign_tiles(
            _with_comparison_group(unresolved, sets, settings, tile_sets, scratch),
            tile_sets,
            scratch,
        )
        final_labels = connected_components(
            initial_labels.toDF("a", "b").union(_links_within(tiles, sets, settings)),
            scratch,
        )

        digest_components = _with_component(
            distinct_sketches.select("digest", "doc_id"), final_labels
        ).drop("doc_id")
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        clustered = sketches.join(digest_components, "digest", "left").select(
            "doc_id", "n_shingles", component_id
        )
        return materialize(
            clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = rows.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    pairs_with_sets = pairs.join(sets.toDF("a", "first"), "a").join(
        sets.toDF("b", "second"), "b"
    )
    intersection_size = F.size(F.array_intersect("first", "second")).cast("long")
    return pairs_with_sets.filter(
        settings.are_linked(intersection_size, F.size("first") + F.size("second"))
    )


def _find_unresolved_areas(
    sketches: DataFrame, settings: MinHashSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of multi-component buckets, with one row per ``area`` they must be compared in.

    A cluster of duplicates fills a bucket in every tree. To avoid repeating comparisons, buckets with a significant
    share of the same largest component are merged into one area, as are buckets with identical members.
    """
    members = lsh_forest.roots(sketches, settings)
    component_loads = sketches.groupBy(F.col("component").alias("whole")).agg(
        F.sum("load").alias("total")
    )
    buckets = (
        _summarize_components(members, "root")
        .filter("rest > 0")
        .join(component_loads, F.col("largest.component") == F.col("whole"))
    )
    has_large_share = F.col("largest.load") * _CENTRAL_PART >= F.col("total")
    area = F.when(has_large_share, F.array("whole")).otherwise(
        F.array("whole", "rest", "members")
    )
    area_members = members.join(
        scratch.table(buckets.select("root", area.alias("area"))), "root"
    )
    return scratch.table(
        area_members.select(
            "area", "doc_id", "component", "n_shingles", "load"
        ).distinct()
    )


def _summarize_components(members: DataFrame, key: str) -> DataFrame:
    """Return each key's ``largest`` component and its load, the remaining load (``rest``) and a hash of its ``members``."""
    component_stats = members.groupBy(key, "component").agg(
        F.sum("load").alias("load"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    return component_stats.groupBy(key).agg(
        F.max(F.struct("load", "component")).alias("largest"),
        (F.sum("load") - F.max("load")).alias("rest"),
        F.bit_xor("members").alias("members"),
    )


def _with_comparison_group(
    members: DataFrame,
    sets: DataFrame,
    settings: MinHashSettings,
    tile_sets: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep the members that could still match and add ``party``, a group that needs no internal comparisons.

    ``party`` is the member's component, or null for the low-overlap sets of an oversized area. Sets from different
    components share at most the mean of their ``common`` counts (shingles found in several components).
    A low-overlap set misses the threshold against a set with the same counts, so no two such sets can match.
    """
    component = F.col("component")
    num_common = F.col("common")
    num_shingles = F.col("n_shingles")
    oversized_areas = (
        _summarize_components(members, "area")
        .filter(F.col("rest") > tile_sets**2)
        .select("area")
    )
    if oversized_areas.isEmpty():
        return members.withColumn("party", component)
    oversized_areas = scratch.table(oversized_areas)
    oversized_members, other_members = (
        members.join(oversized_areas, "area", how) for how in ("left_semi", "left_anti")
    )
    shared_counts = _count_shared_shingles(
        sets.join(oversized_members.select("doc_id", "component").distinct(), "doc_id"),
        scratch,
    )
    # Prune by an upper bound on similarity: a set's best possible match contains only its common shingles.
    candidates = oversized_members.join(shared_counts, "doc_id").filter(
        settings.are_linked(num_common, num_shingles + num_common)
    )
    grouped = candidates.withColumn(
        "party", F.when(settings.are_linked(num_common, 2 * num_shingles), component)
    ).drop("common")
    return scratch.table(
        other_members.withColumn("party", component).unionByName(grouped)
    )


def _count_shared_shingles(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Count each set's shingles that also occur in another component, omitting sets with none.

    The shared shingles are materialized first so that Spark can split skewed join keys (shingles in nearly all sets).
    """
    doc_shingles = sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = scratch.table(shingle_flags.filter("several").select("shingle"))
    return (
        doc_shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(F.count("*").alias("common"))
    )


def _assign_tiles(
    members: DataFrame, tile_sets: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each area's members into blocks, and replicate each block to the tiles that need it.

    If an area needs several blocks, those of its largest ``party`` come last and are not compared with each other.
    """

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / tile_sets**2)

    rest_load = F.col("rest")
    largest_load = F.col("largest.load")
    doc_hash = F.xxhash64("doc_id")
    is_split = count_blocks(rest_load + largest_load) > 1
    num_rest_blocks = count_blocks(rest_load)
    num_largest_blocks = F.when(is_split, count_blocks(largest_load)).otherwise(0)
    in_largest = is_split & F.col("party").eqNullSafe(F.col("largest.component"))
    block = F.when(
        in_largest, num_rest_blocks + F.pmod(doc_hash, num_largest_blocks)
    ).otherwise(F.pmod(doc_hash, num_rest_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, num_rest_blocks).otherwise(
            num_rest_blocks + num_largest_blocks
        )
        - 1,
    )
    area_stats = _summarize_components(
        members.withColumn("component", F.col("party")), "area"
    )
    return (
        members.join(scratch.table(area_stats.filter("rest > 0")), "area")
        .select(
            "area",
            "doc_id",
            "component",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .select(
            F.struct(
                "area", F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            (F.col("block") <= F.col("partner")).alias("is_row"),
            (F.col("block") >= F.col("partner")).alias("is_column"),
            "doc_id",
            "component",
        )
    )


def _links_within(
    tiles: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges between components that form a spanning forest of the matches in each tile."""

    def resolve_tile(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        component = tile["component"].to_numpy()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        rows, columns = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
        )
        intersection_sizes = _compute_intersection_sizes(
            shingles.flatten().to_numpy(), sizes, rows, columns
        )
        a, b = np.nonzero(
            settings.are_linked(intersection_sizes, sizes[rows, None] + sizes[columns])
        )
        return pa.table(
            local_connected_components(component[rows[a]], component[columns[b]]),
            names=["a", "b"],
        )

    tiles_with_sets = tiles.join(sets, "doc_id").repartition(
        estimate_num_partitions(tiles), "tile"
    )
    return tiles_with_sets.groupBy("tile").applyInArrow(resolve_tile, "a long, b long")


def _compute_intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using blockwise products of their incidence matrix."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    set_indices = expand_counts(sizes)[0][is_shared[shingle_ids]]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
    num_shared = int(is_shared.sum())
    block_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, num_shared, block_width):
        in_block = (shingle_ids >= start) & (shingle_ids < start + block_width)
        block = np.zeros((len(sizes), min(block_width, num_shared - start)), np.float32)
        block[set_indices[in_block], shingle_ids[in_block] - start] = 1
        intersection_sizes += (block[rows] @ block[columns].T).astype(np.int64)
    return intersection_sizes
