"""Ranks and running totals over groups that are too large for one task.

A window partitioned by model, class or customer sorts each group in a single task. This module
detects large groups by sampling and range-partitions them into slices. Windows then run per
slice, and one summary row per slice propagates totals across slice boundaries. Sampling only
affects load balancing: results are exact for any boundaries. The boundaries are embedded in the
query plan as literals, so slice assignment is deterministic across task retries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from holdfast.functions.literals import to_lossless_json, literal_from_json
from holdfast.workspace import cached

SLICE = "_slice"

# Session config key for the approximate minimum number of rows per slice.
ROWS_PER_SLICE = "spark.holdfast.rowsPerSlice"

_DEFAULT_ROWS_PER_SLICE = 8_192
# A group that would fill fewer slices than this is not worth splitting.
_MIN_SLICES = 6
_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 16_384


@dataclass(frozen=True)
class Slices:
    """Up to 16,384 range boundaries over ``groups + order``, sorted ascending with nulls first."""

    groups: tuple[str, ...]
    order: tuple[str, ...]
    key_type: StructType
    cuts: tuple[str, ...] = ()

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        groups: Sequence[str],
        order: Sequence[str],
        largest_group: int | None = None,
    ) -> Slices:
        """Sample boundaries in one scan of ``rows``, skipping the scan if ``largest_group`` is known to be small."""
        conf = rows.sparkSession.conf
        keys_df = rows.select(F.struct(*groups, *order).alias("key"))
        key_spec = (tuple(groups), tuple(order), keys_df.schema["key"].dataType)
        if _should_skip_slicing(rows.sparkSession, largest_group):
            return cls(*key_spec)

        rows_per_slice = _rows_per_slice(rows.sparkSession)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        slice_limit = min(
            _MAX_SLICES,
            _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        )
        # Randomly assign sampled keys to a fixed number of buckets and keep one key per bucket.
        # This bounds the sample size without an extra pass to count the rows.
        quantiles_df = (
            keys_df.sample(stride / rows_per_slice, seed=1)
            .withColumn("lot", F.rand(seed=1_000_003) * (stride * slice_limit))
            .groupBy(F.floor("lot"))
            .agg(F.min_by("key", "lot").alias("key"))
            .agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .select(
                F.explode(
                    F.filter("keys", lambda _, i: i % stride == stride - 1)
                ).alias("key")
            )
        )
        candidates = [
            key_json
            for (key_json,) in quantiles_df.select(
                to_lossless_json(F.col("key"))
            ).collect()
        ]
        group_keys = [
            json.dumps([key.get(name) for name in groups])
            for key in map(json.loads, candidates)
        ]
        group_counts = Counter(group_keys)
        boundaries = dict.fromkeys(
            boundary
            for boundary, group in zip(candidates, group_keys)
            if group_counts[group] >= _MIN_SLICES
        )
        return cls(*key_spec, tuple(boundaries))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of boundaries below the row's sort key, found by binary search."""
        if not self.cuts:
            return rows.withColumn(SLICE, F.lit(0))
        sort_key = F.col("_sort_key")
        slice_index = F.col(SLICE)
        rows = rows.withColumns(
            {SLICE: F.lit(0), "_sort_key": F.struct(*self.groups, *self.order)}
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            step = 1 << level
            pivot = F.get(self._literal(self.cuts[step - 1 :: 2 * step]), slice_index)
            rows = rows.withColumn(
                SLICE, slice_index * 2 + F.when(sort_key > pivot, 1).otherwise(0)
            )
        return rows.drop("_sort_key")

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return one row per boundary, with its group and order values and the index of the slice it ends."""
        boundaries_df = spark.range(1, numPartitions=1).select(
            F.posexplode(self._literal(self.cuts)).alias(SLICE, "key")
        )
        return boundaries_df.select("key.*", SLICE)

    def may_be_cut(self) -> Column:
        """Return a predicate that matches every split group with non-null keys but allows false positives.

        If the last group column is integral, the predicate is an IN list so that Parquet can skip all other pages.
        """
        if not self.groups or not isinstance(
            self.key_type[self.groups[-1]].dataType, IntegralType
        ):
            return F.lit(True)
        values = {json.loads(boundary).get(self.groups[-1]) for boundary in self.cuts}
        return F.col(self.groups[-1]).isin(sorted(values - {None}))

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return literal_from_json(f"[{','.join(boundaries)}]", ArrayType(self.key_type))


@contextmanager
def cached_slices(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    largest_group: int | None = None,
) -> Iterator[Slices]:
    """Yield ``Slices.sample`` for an expensive DataFrame, caching it within the block unless sampling is skipped."""
    with (
        nullcontext()
        if _should_skip_slicing(rows.sparkSession, largest_group)
        else cached(rows)
    ):
        yield Slices.sample(rows, groups, order, largest_group)


def running_totals(
    rows: DataFrame,
    slices: Slices,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Compute running totals and lagged values per group. The sort order must have no ties.

    For each column in ``sums``, add ``<name>_before``, its sum over the group's preceding rows,
    and ``<name>_total``. For each column in ``previous``, add ``<name>_previous``, its value in the
    preceding row. These input columns must not contain nulls.

    ``keep`` filters rows on their sums. It must be true for a slice's sums whenever it is true for
    any of its rows, because slices that fail it are pruned before the shuffle and sort.
    """
    partition_cols = [*slices.groups, SLICE]
    sliced_df = slices.assign(rows)
    local_columns = _running_total_columns(
        Window.partitionBy(*partition_cols).orderBy(*slices.order),
        sums,
        {name: name for name in previous},
    )
    if not slices.cuts:
        return (
            sliced_df.withColumns(local_columns)
            .filter(F.lit(True) if keep is None else keep)
            .drop(SLICE)
        )

    summaries_df = _slice_summaries(sliced_df, slices, sums, previous)
    summary = F.col("_carry")

    def join_summaries(
        df: DataFrame, selected_summaries_df: DataFrame, how: str
    ) -> DataFrame:
        broadcast_df = F.broadcast(
            selected_summaries_df.select(F.struct("*").alias("_carry"))
        )
        return df.join(
            broadcast_df,
            [F.col(name).eqNullSafe(summary[name]) for name in partition_cols],
            how,
        )

    global_columns = {}
    for before_col, total_col in ((f"{name}_before", f"{name}_total") for name in sums):
        global_columns[before_col] = F.col(before_col) + F.coalesce(
            summary[before_col], F.lit(0)
        )
        global_columns[total_col] = F.coalesce(summary[total_col], F.col(total_col))
    for lag_col in (f"{name}_previous" for name in previous):
        global_columns[lag_col] = F.coalesce(F.col(lag_col), summary[lag_col])
    pruned_df = (
        sliced_df
        if keep is None
        else join_summaries(sliced_df, summaries_df.filter(~keep), "left_anti")
    )
    totals_df = (
        join_summaries(pruned_df.withColumns(local_columns), summaries_df, "left")
        .withColumns(global_columns)
        .drop(SLICE, "_carry")
    )
    return totals_df if keep is None else totals_df.filter(keep)


def with_position(
    rows: DataFrame,
    slices: Slices,
    position_col: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group and, optionally, the group size. The sort order must have no ties."""
    numbered_df = running_totals(
        rows.withColumn("_rows", F.lit(1)), slices, sums=["_rows"]
    )
    if size:
        numbered_df = numbered_df.withColumn(size, F.col("_rows_total"))
    return numbered_df.withColumnRenamed("_rows_before", position_col).drop(
        "_rows", "_rows_total"
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the full row with the highest ``order`` values.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    # Spark sorts fastest when the leading column has few ties, and the last key is the most granular.
    latest_df = rows.groupBy(*reversed(keys)).agg(
        F.max(F.struct(*order, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def _running_total_columns(
    window: WindowSpec, sums: Sequence[str], previous: Mapping[str, str]
) -> dict[str, Column]:
    """Build the ``running_totals`` expressions for one window; ``previous`` maps each name to its source column."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            f"{name}_before": F.sum(name).over(cumulative_window) - F.col(name)
            for name in sums
        },
        **{f"{name}_total": F.sum(name).over(full_window) for name in sums},
        **{
            f"{name}_previous": F.lag(source).over(window)
            for name, source in previous.items()
        },
    }


def _slice_summaries(
    sliced_df: DataFrame, slices: Slices, sums: Sequence[str], previous: Sequence[str]
) -> DataFrame:
    """Return slice-level running totals for split groups: at most two rows per boundary, so safe to broadcast."""
    group_window = Window.partitionBy(*slices.groups)
    last_value_cols = {name: f"{name}_last" for name in previous}
    per_slice_df = sliced_df.groupBy(*slices.groups, SLICE).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, _column_or_struct(slices.order)).alias(last_value_cols[name])
            for name in previous
        ),
    )
    columns = {
        **_running_total_columns(group_window.orderBy(SLICE), sums, last_value_cols),
        "_slices": F.count("*").over(group_window),
    }
    return per_slice_df.withColumns(columns).filter(F.col("_slices") > 1)


def _rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE, str(_DEFAULT_ROWS_PER_SLICE)))


def _should_skip_slicing(spark: SparkSession, group_size: int | None) -> bool:
    return group_size is not None and group_size <= _MIN_SLICES * _rows_per_slice(spark)


def _column_or_struct(names: Sequence[str]) -> Column:
    """Return a struct of the columns, or a single column unwrapped, since a struct forces sort-based aggregation."""
    return F.col(names[0]) if len(names) == 1 else F.struct(*names)
