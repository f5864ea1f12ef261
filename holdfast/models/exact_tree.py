"""An interpretable decision tree for binary classification, with exact splits.

Forests split at binned thresholds. This tree evaluates the midpoint between every pair of adjacent
values, level by level, using running totals over the value counts of each node and feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.literals import literal_map
from holdfast.functions.missing import as_number
from holdfast.operators.ordering import cached_slices, running_totals
from holdfast.operators.preparation import learn_medians
from holdfast.workspace import cached, small_table

# Splits whose impurities differ by no more than this are tied.
_TIE_TOLERANCE = 1e-12


@dataclass
class _Node:
    rows: int
    positives: int
    feature: int | None = None
    threshold: float | None = None


def fit_exact_tree(
    df: DataFrame, features: Sequence[str], label: str, max_depth: int
) -> DataFrame:
    """Fit a Gini tree for a 0/1 label, imputing missing values with the median, and return one row per node.

    Node 1 is the root; rows at or below node k's threshold go to node 2k and the others to 2k + 1.
    Ties are broken by the earlier feature, then by the lower threshold.
    """
    is_positive = F.col(label) == 1
    nodes = {1: _Node(*df.agg(F.count("*"), F.count_if(is_positive)).first())}
    median_stats = learn_medians(df, features, nodes[1].rows)
    medians = {
        name: median.value
        for name, median in median_stats.items()
        if median.value_count
    }
    feature_columns = [
        F.coalesce(as_number(name), F.lit(median)) for name, median in medians.items()
    ]

    for depth in range(max_depth if feature_columns else 0):
        impure_ids = [
            node_id
            for node_id, node in nodes.items()
            if node_id >> depth == 1 and 0 < node.positives < node.rows
        ]
        if not impure_ids:
            break
        exploded_df = df.select(
            _route_to_leaf(nodes, feature_columns).alias("node"),
            is_positive.alias("positive"),
            F.posexplode(F.array(*feature_columns)).alias("feature", "value"),
        )
        max_node_rows = max(nodes[node_id].rows for node_id in impure_ids)
        for split in _find_best_splits(
            exploded_df.filter(F.col("node").isin(impure_ids)), max_node_rows
        ):
            parent = nodes[split.node]
            parent.feature, parent.threshold = split.feature, split.threshold
            nodes[2 * split.node] = _Node(split.rows_before, split.positives_before)
            nodes[2 * split.node + 1] = _Node(
                parent.rows - split.rows_before,
                parent.positives - split.positives_before,
            )

    feature_names = dict(enumerate(medians))
    rows = [
        (
            node_id,
            node_id.bit_length() - 1,
            node.rows,
            node.positives,
            feature_names.get(node.feature),
            node.threshold,
        )
        for node_id, node in sorted(nodes.items())
    ]
    schema = "node_no int, depth int, row_count bigint, positives bigint, split_feature string, threshold double"
    return small_table(df.sparkSession, rows, schema)


def _route_to_leaf(
    nodes: Mapping[int, _Node], values: Sequence[Column], node_id: int = 1
) -> Column:
    """Build an expression for the ID of the leaf that a row reaches from ``node_id``."""
    node = nodes[node_id]
    if node.feature is None:
        return F.lit(node_id)
    left = _route_to_leaf(nodes, values, 2 * node_id)
    right = _route_to_leaf(nodes, values, 2 * node_id + 1)
    return F.when(values[node.feature] <= node.threshold, left).otherwise(right)


def _find_best_splits(exploded_df: DataFrame, max_node_rows: int) -> list[Row]:
    """Return each node's best feature and threshold, with the left child's row and positive counts."""
    counts_df = exploded_df.groupBy("node", "feature", "value").agg(
        F.count("*").alias("rows"), F.count_if("positive").alias("positives")
    )
    with (
        cached_slices(
            counts_df, ["node", "feature"], ["value"], max_node_rows
        ) as slices,
        cached(
            _candidate_splits(
                running_totals(counts_df, slices, ["rows", "positives"], ["value"])
            )
        ) as candidates_df,
    ):
        min_impurity = dict(
            candidates_df.groupBy("node").agg(F.min("impurity")).collect()
        )
        if not min_impurity:
            return []
        tied_df = candidates_df.filter(
            F.col("impurity")
            <= literal_map(min_impurity)[F.col("node")] + _TIE_TOLERANCE
        )
        best_split = F.min(
            F.struct("feature", "threshold", "rows_before", "positives_before")
        ).alias("best")
        return (
            tied_df.groupBy("node").agg(best_split).select("node", "best.*").collect()
        )


def _candidate_splits(totals_df: DataFrame) -> DataFrame:
    """Return a split between each value and its predecessor, with the weighted mean impurity of its children."""
    lower = F.col("value_previous")
    upper = F.col("value")
    midpoint = lower / 2 + upper / 2
    left = F.col("rows_before"), F.col("positives_before")
    right = F.col("rows_total") - left[0], F.col("positives_total") - left[1]
    return totals_df.filter(lower.isNotNull()).select(
        "node",
        "feature",
        # The midpoint of adjacent doubles can round to the upper value, which must go to the right child.
        F.when(midpoint < upper, midpoint).otherwise(lower).alias("threshold"),
        ((_weighted_gini(*left) + _weighted_gini(*right)) / F.col("rows_total")).alias(
            "impurity"
        ),
        *left,
    )


def _weighted_gini(row_count: Column, positive_count: Column) -> Column:
    """Return a child's Gini impurity multiplied by its row count."""
    return F.try_divide(2.0 * positive_count * (row_count - positive_count), row_count)
