"""MLlib random forests, configured with scikit-learn-style hyperparameters."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.packed import Blocks, should_pack
from holdfast.models.unpruned import fit_unpruned, build_mllib_model
from holdfast.operators.preparation import Preparation

VECTOR = "_vector"
CLASS_NO = "class_no"
PROBABILITIES = "probabilities"
LEAVES = "leaves"

_log = logging.getLogger(__name__)

_WEIGHT, _OUTPUT = "_weight", "_output"
_DEEPEST_TREE = 30
# Sums of multiples of 2**-16 are exact, so weighted trees do not depend on task order.
_WEIGHT_STEPS = 1 << 16


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Integers are counts; floats are fractions of the rows or feature slots.

    Attributes:
        max_depth: None uses MLlib's maximum depth of 30. A model records
            how many of its trees reached that limit.
        max_features: The slots considered at each node: ``auto`` or ``sqrt``, ``log2``, a number, or None for all.
        max_samples: The expected size of each tree's bootstrap sample; None uses the training row count.
        class_weight: ``balanced`` to give all classes the same total weight, or a weight per class.
        max_bins: The maximum number of quantile bins per numeric feature. MLlib estimates them from a sample.
        min_impurity_decrease: The minimum impurity decrease for a split, weighted by its node's fraction of the rows.
        n_jobs: Ignored, like ``verbose``. Both are accepted for compatibility with common config files.
    """

    n_estimators: int = 100
    max_depth: int | None = 4
    min_samples_leaf: int | float = 1
    max_features: str | int | float | None = "auto"
    random_state: int = 42
    criterion: str = "gini"
    bootstrap: bool = True
    max_samples: int | float | None = None
    min_weight_fraction_leaf: float = 0.0
    class_weight: str | Mapping[Any, float] | None = None
    max_bins: int = 32
    min_impurity_decrease: float = 0.0
    n_jobs: int | None = None
    verbose: int = 0

    def __post_init__(self):
        weights = self.class_weight
        checks = {
            "n_estimators": _is_positive_int(self.n_estimators),
            "max_depth": self.max_depth is None
            or _is_positive_int(self.max_depth)
            and self.max_depth <= _DEEPEST_TREE,
            "min_samples_leaf": _is_count_or_fraction(self.min_samples_leaf),
            "max_features": self.max_features in (None, "auto", "sqrt", "log2")
            or _is_count_or_fraction(self.max_features),
            "random_state": type(self.random_state) is int,
            "criterion": self.criterion in ("gini", "entropy"),
            "bootstrap": type(self.bootstrap) is bool,
            "max_samples": self.max_samples is None
            or self.bootstrap
            and _is_count_or_fraction(self.max_samples),
            "min_weight_fraction_leaf": 0 <= self.min_weight_fraction_leaf < 0.5,
            "class_weight": weights in (None, "balanced")
            or isinstance(weights, Mapping)
            and all(weight > 0 for weight in weights.values()),
            "max_bins": _is_positive_int(self.max_bins) and self.max_bins >= 2,
            "min_impurity_decrease": self.min_impurity_decrease >= 0,
        }
        unsupported = {
            name: getattr(self, name)
            for name, is_valid in checks.items()
            if not is_valid
        }
        if unsupported:
            raise ValueError(f"unsupported forest settings: {unsupported}")

    def candidates_per_node(self, width: int) -> int:
        """Resolve ``max_features`` to a count, since MLlib's own ``auto`` and ``sqrt`` round up instead of down."""
        presets = {
            None: width,
            "auto": math.isqrt(width),
            "sqrt": math.isqrt(width),
            "log2": width.bit_length() - 1,
        }
        count = presets.get(self.max_features, self.max_features)
        if count > width:
            raise ValueError(
                f"max_features is {count}, but the features have only {width} slots"
            )
        return max(1, int(count * width) if isinstance(count, float) else count)

    def class_weights(self, class_sizes: Mapping[Any, int]) -> dict[Any, float]:
        if self.class_weight == "balanced":
            total = sum(class_sizes.values())
            return {
                label: total / (len(class_sizes) * size)
                for label, size in class_sizes.items()
            }
        # Match class labels as strings, since keys in a JSON config file are always strings.
        configured_weights = {
            str(label): weight for label, weight in (self.class_weight or {}).items()
        }
        unknown_labels = set(configured_weights) - set(map(str, class_sizes))
        if unknown_labels:
            raise ValueError(
                f"class_weight names classes that the training rows lack: {sorted(unknown_labels)}"
            )
        return {
            label: float(configured_weights.get(str(label), 1)) for label in class_sizes
        }


@dataclass(frozen=True)
class TreeShape:
    depth: int
    node_count: int
    root_slot: int | None


@dataclass(frozen=True)
class Forest:
    """A fitted forest that predicts probabilities by averaging the class distributions of a row's leaves.

    Attributes:
        roots: For a forest trained on ``Blocks``, its trees as plain dicts, used for vectorised batch scoring.
    """

    model: RandomForestClassificationModel
    trees_at_depth_limit: int = 0
    roots: Sequence[dict] = ()

    @staticmethod
    def packing(
        encoded_df: DataFrame,
        preparation: Preparation,
        class_sizes: Mapping[Any, int],
        settings: ForestSettings,
    ) -> AbstractContextManager[Blocks | None]:
        """Pack encoded rows with ``CLASS_NO`` for ``grow_packed``. The context yields None if ``grow`` is preferred."""
        row_count = sum(class_sizes.values())
        estimator = _build_estimator(settings, preparation.width, row_count)
        supports_packing = not (settings.class_weight or settings.min_impurity_decrease)
        if supports_packing and should_pack(estimator, preparation, row_count):
            return Blocks.of(encoded_df, preparation, estimator, len(class_sizes))
        return nullcontext()

    @classmethod
    def grow_packed(
        cls, blocks: Blocks, preparation: Preparation, settings: ForestSettings
    ) -> Forest:
        """Fit a forest on packed blocks, equivalent to calling ``grow`` on the same rows."""
        estimator = _build_estimator(settings, preparation.width, blocks.row_count)
        roots = blocks.grow(estimator, preparation)
        return cls(
            build_mllib_model(
                blocks.rows.sparkSession,
                estimator,
                roots,
                preparation.width,
                blocks.class_count,
            ),
            0,
            roots,
        )

    @classmethod
    def grow(
        cls,
        train_df: DataFrame,
        width: int,
        class_sizes: Mapping[Any, int],
        grid: Sequence[ForestSettings],
    ) -> list[Forest]:
        """Fit on ``VECTOR`` and ``CLASS_NO``, which indexes the classes in the order of ``class_sizes``.

        Returns one forest per entry in ``grid``. Entries may differ only in depth and leaf size.
        """
        base_settings, *other_settings = (
            replace(settings, max_depth=None, min_samples_leaf=1) for settings in grid
        )
        if any(other != base_settings for other in other_settings):
            raise ValueError(
                "forests that are grown together may differ only in max_depth and min_samples_leaf"
            )
        estimators = [
            _build_estimator(settings, width, sum(class_sizes.values()))
            for settings in grid
        ]
        if base_settings.class_weight:
            weights = base_settings.class_weights(class_sizes).values()
            rounded_weights = [
                round(weight / min(weights) * _WEIGHT_STEPS) / _WEIGHT_STEPS
                for weight in weights
            ]
            train_df = train_df.withColumn(
                _WEIGHT, F.get(F.lit(rounded_weights), CLASS_NO)
            )
            estimators = [estimator.setWeightCol(_WEIGHT) for estimator in estimators]
        forests = []
        for settings, model in zip(
            grid, fit_unpruned(estimators, train_df, len(class_sizes))
        ):
            capped_count = (
                0
                if settings.max_depth
                else sum(tree.depth == _DEEPEST_TREE for tree in model.trees)
            )
            if capped_count:
                _log.warning(
                    "max_depth is unlimited, but %d trees were stopped at depth %d",
                    capped_count,
                    _DEEPEST_TREE,
                )
            forests.append(cls(model, capped_count))
        return forests

    @classmethod
    def load(
        cls, path: str, trees_at_depth_limit: int, roots: Sequence[dict] = ()
    ) -> Forest:
        return cls(
            RandomForestClassificationModel.load(path), trees_at_depth_limit, roots
        )

    def with_probabilities(
        self, features_df: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        return self.model.transform(features_df).select(
            *keep, vector_to_array(F.col(_OUTPUT)).alias(PROBABILITIES)
        )

    def with_leaves(self, features_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each row's leaf index in every tree, zero-based in MLlib's storage order."""
        leaves_df = self.model.transform(features_df, {self.model.leafCol: LEAVES})
        return leaves_df.select(
            *keep, vector_to_array(F.col(LEAVES)).cast("array<int>").alias(LEAVES)
        )

    def slot_importances(self) -> list[float]:
        """Return each slot's normalised impurity decrease, averaged over trees with at least one split."""
        return self.model.featureImportances.toArray().tolist()

    def tree_shapes(self) -> list[TreeShape]:
        shapes = []
        for tree in self.model.trees:
            root_split = re.search(r"If \(feature (\d+)", tree.toDebugString)
            shapes.append(
                TreeShape(
                    tree.depth,
                    tree.numNodes,
                    int(root_split[1]) if root_split else None,
                )
            )
        return shapes


def _build_estimator(
    settings: ForestSettings, width: int, row_count: int
) -> RandomForestClassifier:
    min_leaf_size = settings.min_samples_leaf
    max_samples = settings.max_samples or 1.0
    if max_samples > row_count:
        raise ValueError(
            f"max_samples is {max_samples}, but there are only {row_count} training rows"
        )
    return RandomForestClassifier(
        probabilityCol=_OUTPUT,
        rawPredictionCol="",
        predictionCol="",
        impurity=settings.criterion,
        minInfoGain=settings.min_impurity_decrease,
        featuresCol=VECTOR,
        labelCol=CLASS_NO,
        numTrees=settings.n_estimators,
        maxDepth=settings.max_depth or _DEEPEST_TREE,
        maxBins=settings.max_bins,
        minInstancesPerNode=(
            math.ceil(min_leaf_size * row_count)
            if isinstance(min_leaf_size, float)
            else min_leaf_size
        ),
        minWeightFractionPerNode=settings.min_weight_fraction_leaf,
        featureSubsetStrategy=str(settings.candidates_per_node(width)),
        bootstrap=settings.bootstrap,
        subsamplingRate=(
            max_samples if isinstance(max_samples, float) else max_samples / row_count
        ),
        seed=settings.random_state,
    )


def _is_positive_int(value: object) -> bool:
    return type(value) is int and value > 0


def _is_count_or_fraction(value: object) -> bool:
    return _is_positive_int(value) or type(value) is float and 0 < value <= 1
