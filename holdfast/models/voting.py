"""Vectorized batch scoring for shallow forests, without building a feature vector per row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.operators.preparation import Preparation


def batch_probabilities(roots: Sequence[dict], preparation: Preparation) -> Column:
    """Return class probabilities for encoded rows. Votes are summed in MLlib's order to match it bit for bit."""
    feature_specs = [
        (name in preparation.medians, len(slots))
        for name, slots in preparation.slots.items()
        if slots
    ]
    class_count = len(roots[0]["classes"])

    def predict_batch(*columns: pa.Array) -> pa.Array:
        feature_arrays, row_count = [], len(columns[0])
        for column, (is_numeric, slot_count) in zip(columns, feature_specs):
            values = column.fill_null(-1).to_numpy()
            feature_arrays += (
                [values]
                if is_numeric
                else [values == category for category in range(slot_count)]
            )

        def find_leaf_indices(node: dict, leaves: list) -> np.ndarray:
            if "children" not in node:
                leaves.append(node["classes"])
                return np.uint8(len(leaves) - 1)
            left, right = (
                find_leaf_indices(child, leaves) for child in node["children"]
            )
            values = feature_arrays[node["slot"]]
            return left + (
                values if values.dtype == bool else values > node["threshold"]
            ) * (right - left)

        votes = np.zeros((row_count, class_count))
        for root in roots:
            leaves = []
            leaf_indices = find_leaf_indices(root, leaves)
            counts = np.array(leaves)
            votes += (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).take(
                leaf_indices, axis=0
            )
        votes /= sum(votes.T)[:, None]
        return pa.ListArray.from_arrays(
            np.arange(row_count + 1, dtype=np.int32) * class_count, votes.ravel()
        )

    return F.arrow_udf(predict_batch, "array<double>")(*preparation.encoded_columns)
