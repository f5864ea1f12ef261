"""An end-to-end classifier that bundles feature lookups, preprocessing and a random forest."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.scores import argmax_class
from holdfast.models.forest import (
    CLASS_NO,
    PROBABILITIES,
    VECTOR,
    Forest,
    ForestSettings,
)
from holdfast.models.packed import Blocks
from holdfast.models.voting import batch_probabilities
from holdfast.operators.columns import FeatureRoles, require_columns
from holdfast.operators.lookups import Lookup
from holdfast.operators.preparation import Preparation
from holdfast.operators.splits import MAX_CLASSES, get_max_classes
from holdfast.sources.files import Folder
from holdfast.workspace import run_in_parallel, small_table

_ROWS_PER_TASK = 250_000
# Small training sets are still split into a few partitions so that training uses multiple cores.
_FEW_TASKS, _FEWEST_ROWS_PER_TASK = 8, 5_000
# Fits that saturate the cluster run one at a time; concurrent fits would only evict each other's cached data.
_LARGE_FIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Target:
    """The training columns: ``features`` predict ``label``, and ``keys`` identify each row."""

    keys: Sequence[str]
    features: Sequence[str]
    label: str

    def check(self, schema: StructType) -> None:
        require_columns(schema, self.columns)
        leaked_columns = sorted({self.label, *self.keys} & set(self.features))
        if leaked_columns:
            raise ValueError(f"keys and the label cannot be features: {leaked_columns}")
        FeatureRoles.of(schema, self.features)

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.features, self.label]


@dataclass(frozen=True)
class Classifier:
    """A fitted model.

    Attributes:
        schema: The training schema, with the features first and the label last.
        class_sizes: The training row count per class, in the same order as the probabilities.
        lookups: The lookups for features that the scoring input may omit.
        feature_database: The folder of the ``FeatureStore`` that holds the lookup tables.
    """

    schema: StructType
    class_sizes: dict[Any, int]
    settings: ForestSettings
    preparation: Preparation
    forest: Forest
    lookups: Sequence[Lookup] = ()
    feature_database: str | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, target: Target, settings: ForestSettings = ForestSettings()
    ) -> Classifier:
        """Fit the preprocessing and the forest using only ``df``."""
        return Trainer.on(df, target).fit(settings)

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        metadata = folder.read_json("model.json")
        return cls(
            schema=StructType.fromJson(metadata["schema"]),
            class_sizes=dict(metadata["class_sizes"]),
            settings=ForestSettings(**metadata["settings"]),
            preparation=Preparation.load(folder / "preparation"),
            forest=Forest.load(
                (folder / "forest").path,
                metadata["trees_at_depth_limit"],
                metadata.get("roots", ()),
            ),
            lookups=tuple(Lookup(**fields) for fields in metadata["lookups"]),
            feature_database=metadata["feature_database"],
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder. Metadata is written last, so a partially written model cannot be loaded."""
        save_tasks = [
            partial(self.forest.model.save, (folder / "forest").path),
            partial(self.preparation.save, folder / "preparation"),
        ]
        run_in_parallel(folder.spark, save_tasks)
        metadata = {
            "schema": self.schema.jsonValue(),
            "class_sizes": list(self.class_sizes.items()),
            "settings": asdict(self.settings),
            "trees_at_depth_limit": self.forest.trees_at_depth_limit,
            "roots": self.forest.roots,
            "lookups": [asdict(lookup) for lookup in self.lookups],
            "feature_database": self.feature_database,
        }
        folder.write_json("model.json", metadata)

    @property
    def features(self) -> list[str]:
        return self.schema.names[:-1]

    @property
    def label(self) -> str:
        return self.schema.names[-1]

    @property
    def classes(self) -> list:
        return list(self.class_sizes)

    @property
    def training_rows(self) -> int:
        return sum(self.class_sizes.values())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``prediction``, the most probable class (the first one on ties).

        A binary model also adds ``probability`` for the class with the greater label. Supports both batch and
        streaming DataFrames, and rejects input with a missing feature or an incompatible feature type.
        """
        encoded_df = self.preparation.encode(df)
        if self.forest.roots:
            probabilities = batch_probabilities(self.forest.roots, self.preparation)
            scored_df = encoded_df.select(
                *df.columns, probabilities.alias(PROBABILITIES)
            )
        else:
            scored_df = self.forest.with_probabilities(
                self.preparation.with_ml_vector(encoded_df, VECTOR), df.columns
            )
        outputs = {
            "prediction": F.get(
                _class_array(self.schema, self.classes),
                argmax_class(F.col(PROBABILITIES)),
            )
        }
        if len(self.classes) == 2:
            outputs = {"probability": F.get(PROBABILITIES, 1), **outputs}
        return scored_df.withColumns(outputs)

    def outcomes(
        self, df: DataFrame, group_columns: Sequence[str | Column]
    ) -> DataFrame:
        """Score labelled rows and return the metric inputs: group columns, class index and probabilities."""
        return self.score(df).select(
            *group_columns, _encode_label(self.schema, self.classes), PROBABILITIES
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease, summed over its one-hot slots."""
        by_slot = self.forest.slot_importances()
        return {
            name: math.fsum(by_slot[slots.start : slots.stop])
            for name, slots in self.preparation.slots.items()
        }

    def describe_features(self) -> DataFrame:
        slots = self.preparation.slots
        rows = [
            (name, len(slots[name]), importance)
            for name, importance in self.importances().items()
        ]
        return small_table(
            self._spark, rows, "feature string, slot_count int, importance double"
        )

    def describe_trees(self) -> DataFrame:
        width = self.preparation.width
        feature_by_slot = {
            slot: name
            for name, slots in self.preparation.slots.items()
            for slot in slots
        }
        common = (self.training_rows, width, self.settings.candidates_per_node(width))
        rows = [
            (
                i,
                *common,
                tree.depth,
                (tree.node_count + 1) // 2,
                tree.node_count,
                feature_by_slot.get(tree.root_slot),
            )
            for i, tree in enumerate(self.forest.tree_shapes())
        ]
        schema = (
            "tree_no int, training_rows bigint, width int, candidates_per_node int, "
            "depth int, leaf_count int, node_count int, root_feature string"
        )
        return small_table(self._spark, rows, schema)

    @property
    def _spark(self) -> SparkSession:
        return self.preparation.categories.sparkSession


@dataclass(frozen=True)
class Trainer:
    """Training data with its class counts and fitted preprocessing, reusable across forest fits."""

    rows: DataFrame
    target: Target
    class_sizes: dict[Any, int]
    preparation: Preparation
    packed: tuple[ForestSettings, Blocks | None] | None = None

    @classmethod
    def on(
        cls, df: DataFrame, target: Target, class_sizes: Mapping[Any, int] | None = None
    ) -> Trainer:
        """Create a trainer for ``df``. Pass ``class_sizes``, if known from a split, to skip counting rows."""
        target.check(df.schema)
        sizes = dict(
            sorted((class_sizes or _count_rows_per_class(df, target.label)).items())
        )
        return cls(
            df,
            target,
            sizes,
            Preparation.fit(df, target.features, row_count=sum(sizes.values())),
        )

    def keeping(self, features: Sequence[str]) -> Trainer:
        return replace(
            self,
            target=replace(self.target, features=features),
            preparation=self.preparation.keeping(features),
        )

    @contextmanager
    def ready_for(self, settings: ForestSettings) -> Iterator[Trainer]:
        """Yield a trainer that packs a large table once for all fits with these settings, even on feature subsets."""
        if self.packed and self.packed[0] == settings:
            yield self
            return
        with Forest.packing(
            self._laid_out, self.preparation, self.class_sizes, settings
        ) as blocks:
            yield replace(self, packed=(settings, blocks))

    def fit(self, settings: ForestSettings = ForestSettings()) -> Classifier:
        """Fit a forest that is deterministic given the training data and the seed."""
        with self.ready_for(settings) as trainer:
            _, blocks = trainer.packed
            if not (blocks and self.preparation.width):
                return self.fit_grid([settings])[0]
            forest = Forest.grow_packed(blocks, self.preparation, settings)
        return Classifier(
            self._schema, self.class_sizes, settings, self.preparation, forest
        )

    def fit_grid(self, grid: Sequence[ForestSettings]) -> list[Classifier]:
        """Fit each grid entry as ``fit`` would, sharing common work. Only depth and leaf size may vary."""
        schema = self._schema
        preparation = self.preparation
        num_partitions = _estimate_num_partitions(sum(self.class_sizes.values()))
        train_df = preparation.with_ml_vector(self._laid_out, VECTOR).select(
            CLASS_NO, VECTOR
        )
        with (
            _LARGE_FIT_LOCK
            if num_partitions > self.rows.sparkSession.sparkContext.defaultParallelism
            else nullcontext()
        ):
            forests = Forest.grow(train_df, preparation.width, self.class_sizes, grid)
        return [
            Classifier(schema, self.class_sizes, settings, preparation, forest)
            for settings, forest in zip(grid, forests)
        ]

    @cached_property
    def _schema(self) -> StructType:
        return self.rows.select(*self.target.features, self.target.label).schema

    @cached_property
    def _laid_out(self) -> DataFrame:
        """The encoded rows with their class indices, partitioned and sorted by key.

        MLlib draws bootstrap samples by position within partitions. For reproducibility, the row order
        therefore depends on the keys, and the partition count on the row count rather than the cluster size.
        """
        if not self.preparation.width:
            raise ValueError("no feature has a value in the training rows")
        keys = self.target.keys
        preparation = self.preparation
        return (
            preparation.encode(self.rows)
            .select(
                *keys,
                _encode_label(self._schema, list(self.class_sizes)),
                *preparation.encoded_columns,
            )
            .repartition(
                _estimate_num_partitions(sum(self.class_sizes.values())), *keys
            )
            .sortWithinPartitions(*keys)
        )


def _estimate_num_partitions(row_count: int) -> int:
    return max(
        math.ceil(row_count / _ROWS_PER_TASK),
        min(_FEW_TASKS, math.ceil(row_count / _FEWEST_ROWS_PER_TASK)),
    )


def _count_rows_per_class(df: DataFrame, label: str) -> dict[Any, int]:
    max_classes = get_max_classes(df.sparkSession)
    class_sizes = dict(
        df.groupBy(label).agg(F.count("*")).limit(max_classes + 1).collect()
    )
    if any(value is None or value != value for value in class_sizes):
        raise ValueError(f"label {label} is missing in some rows; set them aside first")
    if not 2 <= len(class_sizes) <= max_classes:
        raise ValueError(
            f"training needs between 2 and {max_classes} classes of {label}; {MAX_CLASSES} sets the limit"
        )
    return class_sizes


def _class_array(schema: StructType, classes: list) -> Column:
    return F.array(*(F.lit(value).cast(schema[-1].dataType) for value in classes))


def _encode_label(schema: StructType, classes: list) -> Column:
    position = F.array_position(
        _class_array(schema, classes), F.col(schema[-1].name)
    ).cast("int")
    unseen_label_error = F.raise_error(
        F.lit(f"label {schema[-1].name} holds a class that the training rows lack")
    )
    return (
        F.when(position > 0, position - 1).otherwise(unseen_label_error).alias(CLASS_NO)
    )
