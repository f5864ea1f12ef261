"""Explainability for saved models: tree node inspection and per-prediction feature contributions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.forest import LEAVES, VECTOR
from holdfast.models.store import Run
from holdfast.operators.joins import lookup_join
from holdfast.workspace import small_table


@dataclass(frozen=True)
class Node:
    """A tree node. The root is 1; node k sends rows with ``slot`` value <= ``threshold`` to 2k, others to 2k + 1."""

    tree: int
    number: int
    slot: int | None
    threshold: float | None
    class_weights: Sequence[float]


def load_nodes(run: Run) -> Iterator[Node]:
    """Yield the nodes in MLlib's storage order: tree by tree, in pre-order."""
    node_rows = run.table("model/forest/data").select("treeID", "nodeData.*").collect()
    for tree_id, rows in groupby(
        sorted(node_rows, key=lambda row: (row.treeID, row.id)), lambda row: row.treeID
    ):
        node_numbers = {0: 1}
        for row in rows:
            node_number = node_numbers[row.id]
            slot = None
            threshold = None
            if row.leftChild >= 0:
                slot, (threshold,), category_count = row.split
                children = [row.leftChild, row.rightChild]
                # MLlib treats 0/1 slots of sparse vectors as categorical and stores the category that goes left.
                if category_count > 0:
                    threshold, children = 0.5, children[::-1] if threshold else children
                node_numbers |= dict(
                    zip(children, (2 * node_number, 2 * node_number + 1))
                )
            yield Node(tree_id, node_number, slot, threshold, row.impurityStats)


def build_node_table(run: Run) -> DataFrame:
    """Return one row per node. ``class_counts`` come from the tree's sample, scaled by any class weights."""
    rows = [
        (
            node.tree,
            node.number,
            node.slot,
            node.threshold,
            [round(weight) for weight in node.class_weights],
        )
        for node in load_nodes(run)
    ]
    schema = "tree_no int, node_no int, split_slot int, threshold double, class_counts array<bigint>"
    return small_table(run.folder.spark, rows, schema)


def explain(
    run: Run, df: DataFrame, keys: Sequence[str], class_index: int = 1
) -> DataFrame:
    """Decompose each row's class ``probability`` into a ``baseline`` and per-feature ``contributions``.

    The change in class probability at each split on a row's decision path is attributed to the split feature.
    Contributions depend only on the leaf, so they are precomputed per leaf and joined in. ``keys`` must be unique.
    """
    model = run.model()
    feature_by_slot = {
        slot: model.features.index(name)
        for name, slots in model.preparation.slots.items()
        for slot in slots
    }
    leaf_rows, root_probs = [], []
    for tree_id, nodes in groupby(load_nodes(run), lambda node: node.tree):
        node_stats, leaf_stats = {}, []
        for node in nodes:
            prob = node.class_weights[class_index] / sum(node.class_weights)
            contribs = np.zeros(len(model.features))
            if node.number > 1:
                slot, parent_prob, parent_contribs = node_stats[node.number // 2]
                contribs += parent_contribs
                contribs[feature_by_slot[slot]] += prob - parent_prob
            node_stats[node.number] = (node.slot, prob, contribs)
            if node.slot is None:
                leaf_stats.append((prob, contribs.tolist()))
        root_probs.append(node_stats[1][1])
        leaf_rows += [
            (tree_id, leaf_index, *stats) for leaf_index, stats in enumerate(leaf_stats)
        ]

    features_df = model.preparation.with_ml_vector(model.preparation.encode(df), VECTOR)
    leaves_df = model.forest.with_leaves(features_df, keys).select(
        *keys, F.posexplode(LEAVES).alias("_tree", "_leaf")
    )
    lookup_df = small_table(
        df.sparkSession,
        leaf_rows,
        "tree int, leaf int, _share double, _credits array<double>",
    )
    mean_contribs = (
        F.avg(F.get("_credits", feature_index))
        for feature_index in range(len(model.features))
    )
    return (
        lookup_join(leaves_df, ["_tree", "_leaf"], lookup_df, ["tree", "leaf"])
        .groupBy(*keys)
        .agg(
            F.avg("_share").alias("probability"),
            F.lit(fmean(root_probs)).alias("baseline"),
            F.array(*mean_contribs).alias("contributions"),
        )
    )
