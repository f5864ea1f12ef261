"""Fit median imputation and one-hot encoding on training data, and apply them to any DataFrame.

A feature vector holds the numeric features first, with missing values imputed with the training
median, followed by one 0/1 slot per training category. A numeric feature with no training values
gets no slot, and an unseen category is encoded as all zeros.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, StructField

from holdfast.functions.literals import literal_from_json, literal_map
from holdfast.functions.missing import as_category, as_number, unless_infinite
from holdfast.functions.reshape import explode_records, record
from holdfast.operators.columns import FeatureRoles
from holdfast.operators.joins import lookup_join, total_bytes
from holdfast.operators.ordering import cached_slices, running_totals, with_position
from holdfast.sources.files import Folder
from holdfast.workspace import run_in_parallel, materialize, small_table

_CATEGORY_SCHEMA = "feature string, slot int, category string, row_count bigint"
# Vocabularies up to this size are inlined as literals in the plan; larger ones use a lookup join.
_MAX_INLINE_CATEGORIES = 64
# Sample size for bracketing the medians, and the minimum row count at which sampling is worthwhile.
_GUESSING_ROWS = 20_000
_FEWEST_ROWS_TO_GUESS = 200_000
_MEDIAN_BRACKET_QUANTILES = [0.48, 0.52]


@dataclass(frozen=True)
class Median:
    value_count: int = 0
    value: float | None = None


@dataclass(frozen=True)
class Vocabulary:
    """A categorical feature's cardinality, ordered categories (if few enough to inline) and size in bytes."""

    size: int = 0
    values: Sequence[str | None] | None = ()
    size_in_bytes: int = 0


def learn_medians(
    rows: DataFrame, features: Sequence[str], row_count: int | None = None
) -> dict[str, Median]:
    """Compute exact medians for all features at once, ignoring null and NaN and failing on infinity.

    Values are counted before the shuffle, and running totals over the counts locate the middle
    ranks. Spark's built-in ``median`` would hold all of a column's distinct values in one task.
    Passing ``row_count`` skips a step for small tables. For large tables, it enables sampling to bracket
    each median: only values inside the bracket are ranked, and the rest are counted as below or above it.
    If a median falls outside its bracket, this falls back to ranking all values.
    """
    if not features:
        return {}
    rows = rows.select(*_finite_numbers(features)).toDF(
        *(f"number{i}" for i in range(len(features)))
    )

    def compute_medians(numbers: Sequence[Column]) -> dict[str, Median]:
        with _middle_values(rows, numbers, [], row_count) as middle_values_df:
            return _build_medians(features, middle_values_df.collect())

    numbers = [F.col(name) for name in rows.columns]
    if row_count and row_count >= _FEWEST_ROWS_TO_GUESS:
        medians = compute_medians(
            _near_middle(rows.sample(_GUESSING_ROWS / row_count, seed=1), numbers)
        )
        if all(
            median.value is None or math.isfinite(median.value)
            for median in medians.values()
        ):
            return medians
    return compute_medians(numbers)


def fit_category_index(
    rows: DataFrame,
    features: Sequence[str],
    row_count: int | None = None,
    path: str | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Materialize and return each feature's distinct values, indexed in code point order with nulls last."""
    if not features:
        ddl_fields = [
            *(rows.select(name).schema.toDDL() for name in groups),
            _CATEGORY_SCHEMA,
        ]
        return small_table(rows.sparkSession, [], ", ".join(ddl_fields))
    # Aggregate dates in their native type so that only distinct values are converted to strings.
    date_cols = [name for name, dtype in rows.dtypes if dtype == "date"]
    feature_values = explode_records(
        {
            "feature": name,
            "text": None if name in date_cols else F.col(name),
            "day": F.col(name) if name in date_cols else None,
        }
        for name in features
    )
    category = F.coalesce(as_category("text"), as_category("day")).alias("category")
    counts_df = (
        rows.select(*groups, feature_values)
        .groupBy(*groups, "feature", "text", "day")
        .agg(F.count("*").alias("row_count"))
        .select(*groups, "feature", category, "row_count")
        .withColumn("is_null", F.col("category").isNull())
    )
    with cached_slices(
        counts_df, [*groups, "feature"], ["is_null", "category"], row_count
    ) as slices:
        indexed_df = with_position(counts_df, slices, "slot")
        return materialize(
            indexed_df.select(
                *groups, "feature", F.col("slot").cast("int"), "category", "row_count"
            ),
            path,
        )


def fit_preparation_per_group(
    rows: DataFrame, group_col: str, roles: FeatureRoles
) -> tuple[DataFrame, DataFrame]:
    """Compute the inputs to ``Preparation.of_group`` in two scans: a summary row per group and all categories."""
    with _middle_values(
        rows, _finite_numbers(roles.numeric), [group_col]
    ) as middle_values_df:
        middle_value = F.struct("feature", "value", "rows_total")
        medians_df = materialize(
            middle_values_df.groupBy(group_col).agg(
                F.collect_list(middle_value).alias("middles")
            )
        )
    categories_df = fit_category_index(rows, roles.categorical, groups=[group_col])
    summary = F.struct("feature", "size", "leading", "size_in_bytes")
    summaries_df = (
        _summarise_categories(categories_df, [group_col])
        .groupBy(group_col)
        .agg(F.collect_list(summary).alias("summaries"))
    )
    return medians_df.join(summaries_df, group_col, "full"), categories_df


@dataclass(frozen=True)
class Preparation:
    """Imputation medians and category vocabularies fitted on the training data.

    ``encode`` adds one column per feature, holding an imputed value or a category index. The methods
    that follow it assemble those columns into vectors.
    """

    medians: dict[str, Median]
    vocabularies: dict[str, Vocabulary]
    categories: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], row_count: int | None = None
    ) -> Preparation:
        roles = FeatureRoles.of(rows.schema, features)
        steps = [
            partial(learn_medians, rows, roles.numeric, row_count),
            partial(_fit_vocabularies, rows, roles.categorical, row_count),
        ]
        medians, (vocabularies, categories_df) = run_in_parallel(
            rows.sparkSession, steps
        )
        return cls(medians, vocabularies, categories_df)

    @classmethod
    def of_group(
        cls, group_summary: Row, roles: FeatureRoles, categories_df: DataFrame
    ) -> Preparation:
        """Build one group's preparation from its ``fit_preparation_per_group`` row and its own categories."""
        medians = _build_medians(roles.numeric, group_summary.middles or [])
        return cls(
            medians,
            _build_vocabularies(roles.categorical, group_summary.summaries or []),
            categories_df,
        )

    @classmethod
    def load(cls, folder: Folder) -> Preparation:
        metadata = folder.read_json("features.json")
        return cls(
            {name: Median(**fields) for name, fields in metadata["medians"].items()},
            {
                name: Vocabulary(**fields)
                for name, fields in metadata["vocabularies"].items()
            },
            folder.spark.read.schema(_CATEGORY_SCHEMA).parquet(
                (folder / "categories").path
            ),
        )

    def save(self, folder: Folder) -> None:
        """Write the medians, vocabularies and feature offsets, plus each category's vector position and slot name."""
        offsets = {name: slots.start for name, slots in self.slots.items() if slots}
        offset = literal_map(offsets).cast("map<string, int>")[F.col("feature")]
        slot_name = F.coalesce(
            F.concat("feature", F.lit("="), "category"),
            F.concat("feature", F.lit(" is null")),
        )
        slots_df = self.categories.withColumns(
            {"position": offset + F.col("slot"), "slot_name": slot_name}
        )
        slots_df.filter(offset.isNotNull()).write.parquet((folder / "categories").path)
        metadata = {
            "medians": {name: asdict(median) for name, median in self.medians.items()},
            "vocabularies": {
                name: asdict(vocabulary)
                for name, vocabulary in self.vocabularies.items()
            },
            "first_positions": offsets,
        }
        folder.write_json("features.json", metadata)

    def keeping(self, features: Sequence[str]) -> Preparation:
        """Return a copy restricted to the given features, without refitting."""
        return replace(
            self,
            medians={
                name: median
                for name, median in self.medians.items()
                if name in features
            },
            vocabularies={
                name: vocabulary
                for name, vocabulary in self.vocabularies.items()
                if name in features
            },
        )

    @property
    def slots(self) -> dict[str, range]:
        """Each feature's index range in the vector."""
        sizes = {
            name: int(median.value is not None) for name, median in self.medians.items()
        }
        sizes |= {
            name: vocabulary.size for name, vocabulary in self.vocabularies.items()
        }
        return {
            name: range(end - sizes[name], end)
            for name, end in zip(sizes, accumulate(sizes.values()))
        }

    @property
    def width(self) -> int:
        return sum(map(len, self.slots.values()))

    @property
    def is_dense(self) -> bool:
        """Whether all vocabularies are small enough to use dense vectors."""
        return all(
            vocabulary.size <= _MAX_INLINE_CATEGORIES
            for vocabulary in self.vocabularies.values()
        )

    @property
    def encoded_columns(self) -> list[str]:
        return [
            _encoded_column_name(name) for name, slots in self.slots.items() if slots
        ]

    def filled(self, name: str) -> Column:
        """Impute a raw numeric feature with its median; the result is all null if it had no training values."""
        median = self.medians[name].value
        imputed = (
            F.lit(None).cast("double")
            if median is None
            else F.coalesce(as_number(name), F.lit(median))
        )
        return unless_infinite(name, imputed)

    def unless_infinite(self, result: Column) -> Column:
        """Wrap ``result`` to fail the job on infinity in features that have no slot, which ``encode`` skips."""
        for name in self.medians.keys() - self._numbers:
            result = unless_infinite(name, result)
        return result

    def encode(self, rows: DataFrame) -> DataFrame:
        """Validate that every feature is present with the same role as in training, then add ``encoded_columns``."""
        mismatched_features = set(
            FeatureRoles.of(rows.schema, list(self.slots)).numeric
        ) ^ set(self.medians)
        if mismatched_features:
            raise TypeError(
                f"these features changed between numeric and categorical since training: {sorted(mismatched_features)}"
            )
        inline_exprs = {
            _encoded_column_name(name): self.filled(name) for name in self._numbers
        }
        for name, vocabulary in self.vocabularies.items():
            if vocabulary.values is None:
                rows = self._join_slots(rows, name)
            elif vocabulary.values:
                inline_exprs[_encoded_column_name(name)] = _category_index(
                    rows.schema[name], vocabulary.values
                )
        return rows.withColumns(inline_exprs)

    def one_hot(self, name: str, kind: DataType = IntegerType()) -> Column:
        """Return the one-hot array for a categorical feature."""
        size = self.vocabularies[name].size
        slot = F.col(_encoded_column_name(name))
        zeros = partial(F.array_repeat, F.lit(0).cast(kind))
        if not size:
            return zeros(0)
        if size > _MAX_INLINE_CATEGORIES:
            one_hot_array = F.concat(
                zeros(slot), F.array(F.lit(1).cast(kind)), zeros(size - 1 - slot)
            )
        else:
            identity = [
                [int(row == column) for column in range(size)] for row in range(size)
            ]
            one_hot_array = F.get(
                literal_from_json(json.dumps(identity), ArrayType(ArrayType(kind))),
                slot,
            )
        return F.coalesce(one_hot_array, zeros(size))

    def dense_vector(self) -> Column:
        """Return the feature vector as a dense array of doubles."""
        numeric_values = F.array(*map(_encoded_column_name, self._numbers)).cast(
            "array<double>"
        )
        return F.concat(
            numeric_values,
            *(self.one_hot(name, DoubleType()) for name in self.vocabularies),
        )

    def sparse_vector(self) -> Column:
        """Return the non-zero ``(slot, value)`` structs in slot order; the cost is independent of vector width."""
        entries = [
            (
                record(slot=slots.start, value=F.col(_encoded_column_name(name)))
                if name in self.medians
                else record(
                    slot=slots.start + F.col(_encoded_column_name(name)), value=1.0
                )
            )
            for name, slots in self.slots.items()
            if slots
        ]
        entry_array = F.array(*entries).cast("array<struct<slot int, value double>>")
        return F.filter(
            entry_array, lambda entry: entry["slot"].isNotNull() & (entry["value"] != 0)
        )

    def with_ml_vector(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add an MLlib vector column: dense, which is fastest for tree models, or sparse if any vocabulary is large."""
        if self.is_dense:
            return encoded_df.withColumn(
                output_col, array_to_vector(self.dense_vector())
            )
        # Unseen categories map to an extra index, which the encoder drops. The size metadata avoids a scan in fit.
        index_exprs = [
            F.coalesce(_encoded_column_name(name), F.lit(vocabulary.size)).alias(
                f"_index_{name}",
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": vocabulary.size + 1}
                },
            )
            for name, vocabulary in self.vocabularies.items()
        ]
        indexed_df = encoded_df.select("*", *index_exprs)
        one_hot_cols = [f"_block_{name}" for name in self.vocabularies]
        stages = [
            OneHotEncoder(
                inputCols=indexed_df.columns[-len(one_hot_cols) :],
                outputCols=one_hot_cols,
                dropLast=True,
            ),
            VectorAssembler(
                inputCols=[*map(_encoded_column_name, self._numbers), *one_hot_cols],
                outputCol=output_col,
            ),
        ]
        return (
            Pipeline(stages=stages)
            .fit(indexed_df)
            .transform(indexed_df)
            .select(*encoded_df.columns, output_col)
        )

    @property
    def _numbers(self) -> list[str]:
        return [
            name for name, median in self.medians.items() if median.value is not None
        ]

    def _join_slots(self, rows: DataFrame, name: str) -> DataFrame:
        lookup_df = self.categories.filter(F.col("feature") == name).select(
            "category", F.col("slot").alias(_encoded_column_name(name))
        )
        keyed_df = rows.withColumn("_category", as_category(name))
        size_in_bytes = self.vocabularies[name].size_in_bytes
        return lookup_join(
            keyed_df,
            ["_category"],
            lookup_df,
            ["category"],
            size_in_bytes,
            match_nulls=True,
        ).drop("_category")


def _fit_vocabularies(
    rows: DataFrame, features: Sequence[str], row_count: int | None
) -> tuple[dict[str, Vocabulary], DataFrame]:
    categories_df = fit_category_index(rows, features, row_count)
    return (
        _build_vocabularies(
            features, _summarise_categories(categories_df, []).collect()
        ),
        categories_df,
    )


def _finite_numbers(features: Sequence[str]) -> list[Column]:
    return [unless_infinite(name, as_number(name)) for name in features]


def _near_middle(sample: DataFrame, numbers: Sequence[Column]) -> list[Column]:
    """Replace values below or above a quantile bracket around the sample median with -inf or +inf, respectively."""
    brackets = sample.agg(
        *(
            F.percentile_approx(value, _MEDIAN_BRACKET_QUANTILES, 1_000)
            for value in numbers
        )
    ).first()
    return [
        (
            F.when(value < bracket[0], -math.inf)
            .when(value > bracket[1], math.inf)
            .otherwise(value)
            if bracket
            else value
        )
        for value, bracket in zip(numbers, brackets)
    ]


@contextmanager
def _middle_values(
    rows: DataFrame,
    numbers: Sequence[Column],
    groups: Sequence[str],
    row_count: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the one or two middle values per group and feature, identifying features by their index."""
    value_array = F.array(*numbers).cast("array<double>")
    values_df = rows.select(
        *groups, F.posexplode(value_array).alias("feature", "value")
    ).filter(F.col("value").isNotNull())
    counts_df = values_df.groupBy(*groups, "feature", "value").agg(
        F.count("*").alias("rows")
    )
    rows_before = F.col("rows_before")
    is_middle_value = F.col("rows_total").between(
        2 * rows_before, 2 * (rows_before + F.col("rows"))
    )
    with cached_slices(counts_df, [*groups, "feature"], ["value"], row_count) as slices:
        yield running_totals(counts_df, slices, sums=["rows"], keep=is_middle_value)


def _build_medians(
    features: Sequence[str], middle_rows: Sequence[Row]
) -> dict[str, Median]:
    medians = dict.fromkeys(features, Median())
    for index, name in enumerate(features):
        if feature_rows := [row for row in middle_rows if row.feature == index]:
            medians[name] = Median(
                feature_rows[0].rows_total,
                sum(row.value / len(feature_rows) for row in feature_rows),
            )
    return medians


def _summarise_categories(categories_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    inline_categories = F.collect_list(
        F.when(F.col("slot") < _MAX_INLINE_CATEGORIES, F.struct("slot", "category"))
    )
    return categories_df.groupBy(*groups, "feature").agg(
        F.count("*").alias("size"),
        F.sort_array(inline_categories)["category"].alias("leading"),
        total_bytes(categories_df.drop(*groups).schema).alias("size_in_bytes"),
    )


def _build_vocabularies(
    features: Sequence[str], summaries: Sequence[Row]
) -> dict[str, Vocabulary]:
    vocabularies = dict.fromkeys(features, Vocabulary())
    for name, size, values, size_in_bytes in summaries:
        vocabularies[name] = Vocabulary(
            size, values if size <= _MAX_INLINE_CATEGORIES else None, size_in_bytes
        )
    return vocabularies


def _category_index(feature: StructField, categories: Sequence[str | None]) -> Column:
    map_keys = [category for category in categories if category is not None]
    index_map = F.map_from_arrays(
        F.lit(map_keys).cast(ArrayType(feature.dataType)),
        F.lit(list(range(len(map_keys)))),
    )
    value = F.col(feature.name)
    return (
        F.when(value.isNull(), len(map_keys) if None in categories else None)
        .otherwise(index_map[value])
        .cast("int")
    )


def _encoded_column_name(name: str) -> str:
    return f"_encoded_{name}"
