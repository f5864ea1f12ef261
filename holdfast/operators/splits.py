"""Seeded, stratified splits that avoid a full table shuffle.

Each row gets a sampling key (``_ticket``) by hashing its key with the seed, and each class is split
in sampling key order. Only the split boundaries need to be computed: a histogram identifies the
bucket (``band``) containing each boundary, and only those buckets are ranked. Rows are then assigned
by comparison with a few literals, so the result is independent of the table's physical layout.
"""

from __future__ import annotations

import math
import operator
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.reshape import record
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import Slices, running_totals, with_position
from holdfast.workspace import materialize

SPLIT = "split_name"
TRAINING = "training"
TEST = "test"

# Session config for the maximum number of label classes. Catches an ID or amount used as a label by mistake.
MAX_CLASSES = "spark.holdfast.maxClasses"

_DEFAULT_MAX_CLASSES = 100
_BAND_BITS = 10
_BANDS = 1 << _BAND_BITS
_DUPLICATE_KEYS_ERROR = (
    "the split cannot have exact sizes, because its keys do not identify a row"
)


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings. ``test_size`` is a fraction between 0 and 1, or an absolute row count."""

    test_size: float | int = 0.25
    random_state: int = 42

    def __post_init__(self):
        size = self.test_size
        if not (type(size) is int and size > 0 or type(size) is float and 0 < size < 1):
            raise ValueError(
                f"test_size must be a share between 0 and 1 or a positive row count, not {size!r}"
            )

    def test_rows(self, row_count: int) -> int:
        return (
            self.test_size
            if isinstance(self.test_size, int)
            else math.ceil(self.test_size * row_count)
        )


def get_max_classes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_CLASSES, str(_DEFAULT_MAX_CLASSES)))


def training_quotas(
    class_sizes: Mapping[Any, int], settings: SplitSettings
) -> dict[Any, int]:
    """Allocate training row counts to classes proportionally, using the largest remainder method."""
    total = sum(class_sizes.values())
    train_count = total - settings.test_rows(total)
    if not class_sizes:
        raise ValueError("there are no labelled rows to split")
    if min(class_sizes.values()) < 2:
        raise ValueError("every class needs at least two rows to be split")
    if min(train_count, total - train_count) < len(class_sizes):
        raise ValueError(
            f"each side of the split needs at least {len(class_sizes)} rows, one per class"
        )
    quotas = {label: size * train_count // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * train_count % total), label),
    )
    for label in by_remainder[: train_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Add ``split_name``, assigning rows to exact-size training and test sets that preserve class proportions.

    ``keys`` must be unique: duplicates at a split boundary raise an error. Labels must not be missing.
    """
    return split_with_quotas(rows, keys, label, settings)[0]


def split_with_quotas(
    rows: DataFrame, keys: Sequence[str], label: str, settings: SplitSettings
) -> tuple[DataFrame, dict[Any, int]]:
    """Return the ``stratified_split`` result and the training row count per class."""
    histogram = _SamplingHistogram(rows, keys, label, settings.random_state)
    quotas = training_quotas(histogram.class_sizes, settings)
    split_index = histogram.deal({value: [quota] for value, quota in quotas.items()})
    return (
        rows.withColumn(SPLIT, F.when(split_index == 0, TRAINING).otherwise(TEST)),
        quotas,
    )


def stratified_split_by_group(
    rows: DataFrame,
    group: str,
    keys: Sequence[str],
    label: str,
    settings: SplitSettings,
) -> DataFrame:
    """Compute ``stratified_split`` per group. Ranks rows, as there may be too many groups for literal boundaries."""
    size = F.col("size").cast("decimal(19)")
    group_window = Window.partitionBy(group)
    total = F.sum("size").over(group_window)
    test_count = (
        settings.test_size
        if isinstance(settings.test_size, int)
        else F.ceil(total * settings.test_size)
    )
    train_count = total - test_count
    allocations = (
        rows.groupBy(group, label)
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "wanted": train_count,
                "share": F.call_function("div", size * train_count, total),
                "rest": size * train_count % total,
            }
        )
    )
    remainder_rank = F.row_number().over(group_window.orderBy(F.desc("rest"), label))
    quota = F.col("share") + (
        remainder_rank <= F.col("wanted") - F.sum("share").over(group_window)
    ).cast("int")
    quotas = materialize(allocations.select(group, label, quota.alias("_quota")))

    joined = lookup_join(rows, [group, label], quotas, [group, label])
    ranked = _rank_by_sampling_key(
        joined.withColumn("_ticket", _ticket(keys, settings.random_state)),
        [group, label],
    )
    position = F.col("_rows_before")
    test_start = F.col("_quota")
    split_name = F.when(
        (position == test_start) & F.col("_tied"), F.raise_error(_DUPLICATE_KEYS_ERROR)
    )
    return ranked.select(
        *rows.columns,
        split_name.when(position < test_start, TRAINING).otherwise(TEST).alias(SPLIT),
    )


def train_test_split(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    settings: SplitSettings = SplitSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames from ``stratified_split``."""
    split_df = stratified_split(rows, keys, label, settings)
    return side(split_df, TRAINING).drop(SPLIT), side(split_df, TEST).drop(SPLIT)


def stratified_folds(
    rows: DataFrame, keys: Sequence[str], label: str, folds: int, seed: int
) -> DataFrame:
    """Add a 1-based ``fold`` column. Each class is distributed evenly, with any remainder in the first folds."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    histogram = _SamplingHistogram(rows, keys, label, seed)
    quotas = {
        value: [size // folds + (fold < size % folds) for fold in range(folds - 1)]
        for value, size in histogram.class_sizes.items()
    }
    return rows.withColumn("fold", histogram.deal(quotas) + 1)


def stable_split(
    rows: DataFrame, keys: Sequence[str], settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split_name`` by hashing each row's key. Sizes are approximate, but a row's assignment never changes."""
    if isinstance(settings.test_size, int):
        raise ValueError("a stable split takes test_size as a share")
    is_test = _ticket(keys, settings.random_state)["high"] >= int(
        (0.5 - settings.test_size) * 2**64
    )
    return rows.withColumn(SPLIT, F.when(is_test, TEST).otherwise(TRAINING))


def side(rows: DataFrame, split_name: str) -> DataFrame:
    """Return the training or test rows of a split."""
    return rows.filter(F.col(SPLIT) == split_name)


def count_rows_by_split(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the training and test rows, optionally per group."""
    return rows.groupBy(*group_cols).agg(
        F.count_if(F.col(SPLIT) == TRAINING).alias("train_count"),
        F.count_if(F.col(SPLIT) == TEST).alias("test_count"),
    )


def with_shuffled_position(
    rows: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Add ``position``, a 0-based row index in reproducible pseudo-random order."""
    hashed = rows.withColumn("_ticket", _ticket(keys, seed))
    return with_position(hashed, Slices.sample(hashed, [], ["_ticket"])).drop("_ticket")


def _ticket(keys: Sequence[str], seed: int) -> Column:
    """Build the sampling key: a seeded 128-bit hash, wide enough to make collisions negligible."""
    # xxhash64 skips nulls, so interleave the column indexes to keep (1, null) and (null, 1) from colliding.
    hash_inputs = [
        expr for index, key in enumerate(keys) for expr in (F.lit(index), F.col(key))
    ]
    return record(
        high=F.xxhash64(F.lit(seed), *hash_inputs),
        low=F.xxhash64(F.lit(~seed), *hash_inputs),
    )


def _rank_by_sampling_key(
    df: DataFrame, group_cols: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Add ``_rows_before`` in ``_ticket`` order, and ``_tied`` to flag a sampling key equal to the previous one."""
    slices = Slices.sample(df, group_cols, ["_ticket"], max_group_size)
    ranked = running_totals(
        df.withColumn("_rows", F.lit(1)), slices, sums=["_rows"], previous=["_ticket"]
    )
    return ranked.withColumn("_tied", F.col("_ticket") == F.col("_ticket_previous"))


class _SamplingHistogram:
    """Per-class histograms of a labelled table's sampling keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], label: str, seed: int):
        self._label = F.col(label)
        self._ticket = _ticket(keys, seed)
        bucket = F.shiftright(self._ticket["high"], 64 - _BAND_BITS) + _BANDS // 2
        self._tickets = rows.select(
            self._label.alias("label"),
            bucket.alias("band"),
            self._ticket.alias("_ticket"),
        )
        self._histograms: dict[Any, list[int]] = defaultdict(lambda: [0] * _BANDS)
        max_classes = get_max_classes(rows.sparkSession)
        bucket_counts = (
            self._tickets.groupBy("label", "band")
            .count()
            .limit(max_classes * _BANDS + 1)
        )
        for value, bucket, count in bucket_counts.collect():
            if value is None or value != value:
                raise ValueError(
                    f"label {label} is missing in some rows; set them aside first"
                )
            self._histograms[value][bucket] = count
            if len(self._histograms) > max_classes:
                raise ValueError(
                    f"label {label} has more than {max_classes} classes; {MAX_CLASSES} sets the limit"
                )
        self.class_sizes = {
            value: sum(counts) for value, counts in self._histograms.items()
        }

    def deal(self, quotas: Mapping[Any, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, given per-class row counts for every split but the last."""
        boundaries = [
            self._locate(value, rank)
            for value, sizes in quotas.items()
            for rank in accumulate(sizes)
            if rank < self.class_sizes[value]
        ]
        cutoffs = self._tickets_at(boundaries) if boundaries else {}
        indicators = (
            ((self._label == boundary[0]) & (self._ticket >= cutoffs[boundary])).cast(
                "int"
            )
            for boundary in boundaries
        )
        return sum(indicators, F.lit(0))

    def _locate(self, value: Any, rank: int) -> tuple[Any, int, int]:
        """Convert a rank within a class to a (class, bucket, offset within bucket) location."""
        cumulative_counts = list(accumulate(self._histograms[value]))
        bucket = bisect_right(cumulative_counts, rank)
        return (
            value,
            bucket,
            rank - (cumulative_counts[bucket] - self._histograms[value][bucket]),
        )

    def _tickets_at(
        self, locations: Sequence[tuple[Any, int, int]]
    ) -> dict[tuple, Column]:
        bucket_filters = [
            (F.col("label") == value) & (F.col("band") == bucket)
            for value, bucket, _ in locations
        ]
        row_filters = [
            in_bucket & (F.col("_rows_before") == location[2])
            for in_bucket, location in zip(bucket_filters, locations)
        ]
        candidates = self._tickets.filter(reduce(operator.or_, bucket_filters))
        max_bucket_size = max(
            self._histograms[value][bucket] for value, bucket, _ in locations
        )
        ranked = _rank_by_sampling_key(
            candidates, ["label", "band"], max_bucket_size
        ).filter(reduce(operator.or_, row_filters))
        sampling_keys = {}
        for *location, (high, low), tied in ranked.select(
            "label", "band", "_rows_before", "_ticket", "_tied"
        ).collect():
            if tied:
                raise ValueError(_DUPLICATE_KEYS_ERROR)
            sampling_keys[tuple(location)] = record(
                high=F.lit(high).cast("bigint"), low=F.lit(low).cast("bigint")
            )
        return sampling_keys
