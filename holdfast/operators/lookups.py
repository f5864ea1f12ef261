"""Feature lookups by join key, with point-in-time joins for versioned tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.missing import all_not_null
from holdfast.functions.reshape import explode_records
from holdfast.operators.asof import History, as_of_join, broadcast_as_of_join
from holdfast.operators.columns import require_columns
from holdfast.operators.feature_tables import FeatureTable
from holdfast.operators.joins import KeyFilter, lookup_join, fits_broadcast_threshold
from holdfast.workspace import run_in_parallel, materialize

# A broadcast lookup checks every version of the row's key, so it is only efficient for short histories.
_MAX_BROADCAST_HISTORY = 128
# Below this row count, the key filter leaves too few versions to justify also pruning by time range.
_FEWEST_ROWS_TO_SPAN = 50_000


@dataclass(frozen=True)
class Lookup:
    """Specification for joining features from one table.

    Attributes:
        table: The feature table's name.
        keys: The input column or columns that match the table's primary keys, in the same order.
        time: The input timestamp column. Required for versioned tables and ignored otherwise.
        columns: The table's columns to add. Defaults to all its features.
    """

    table: str
    keys: str | Sequence[str]
    time: str | None = None
    columns: Sequence[str] | None = None

    def __post_init__(self):
        if isinstance(self.keys, str):
            object.__setattr__(self, "keys", (self.keys,))

    @property
    def match_flag(self) -> str:
        """The name of the boolean column indicating whether this lookup matched a row."""
        return f"{self.table}_matched"

    def outputs(self, table: FeatureTable) -> list[str]:
        return table.features if self.columns is None else list(self.columns)


def add_features(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    tables: Mapping[str, FeatureTable],
    flag_matches: bool = False,
    few_rows: bool = False,
) -> DataFrame:
    """Join the features of each lookup, keeping every input row exactly once.

    Null keys never match, null timestamps match no version, and unmatched rows get nulls. Small tables
    are broadcast. Large tables joined on the same columns share one shuffle, in which hot keys
    are split. Mismatched key types, column name collisions and duplicate keys raise an error.

    Args:
        flag_matches: Also add each lookup's ``match_flag`` column.
        few_rows: Pre-filter large tables by the input keys before the shuffle. Useful when the input,
            such as a micro-batch, matches only a small part of the tables. For larger batches,
            versions that are not valid within the input's time range are also pruned.
    """
    steps = [
        _LookupStep(f"_found{i}", lookup, tables[lookup.table])
        for i, lookup in enumerate(lookups)
    ]
    _validate_lookups(rows, [(step.lookup, step.table) for step in steps])
    shuffle_steps = [step for step in steps if not _can_broadcast(step.table)]
    key_filters = (
        {
            keys: KeyFilter(rows.select(*keys))
            for keys in {step.keys for step in shuffle_steps}
        }
        if few_rows
        else {}
    )

    def get_filtered_history(step: _LookupStep) -> History:
        history = step.history()
        should_filter = few_rows and step in shuffle_steps
        return (
            replace(
                history, rows=key_filters[step.keys].apply(history.rows, history.keys)
            )
            if should_filter
            else history
        )

    joined_df = rows
    for (keys, time), group_steps in _group_by_keys_and_time(shuffle_steps).items():
        histories = {step.slot: get_filtered_history(step) for step in group_steps}
        if few_rows and key_filters[keys].row_count >= _FEWEST_ROWS_TO_SPAN:
            time_range_df = materialize(
                rows.agg(F.min(time).alias("first"), F.max(time).alias("last"))
            )
            bounds = [
                time_range_df.select(name).scalar() for name in time_range_df.columns
            ]
            histories = {
                struct_col: history.during(*bounds) if history.since else history
                for struct_col, history in histories.items()
            }
        joined_df = as_of_join(joined_df, keys, time, histories)
    for step in steps:
        if step.slot not in joined_df.columns:
            joined_df = _join_directly(joined_df, step, get_filtered_history(step))
    return joined_df.select(
        *rows.columns,
        *(column for step in steps for column in step.outputs(flag_matches)),
    )


def lookup_final_and_known(
    rows: DataFrame, lookup: Lookup, table: FeatureTable, arrival: str
) -> DataFrame:
    """Run two as-of lookups in one shuffle to show where late-arriving data changes the result.

    The ``known`` struct holds the version an online lookup would have returned, considering only
    versions whose ``arrival`` is at or before the row's timestamp. The ``final`` struct holds the
    timestamp and tie-breakers of the version that matches once all data has arrived.
    """
    _validate_lookups(rows, [(lookup, table)])
    time_cols = [table.timestamp_key, arrival]
    annotated_table = replace(
        table,
        rows=table.rows.withColumn(
            "_known_since", F.when(all_not_null(time_cols), F.greatest(*time_cols))
        ),
    )
    known_history = replace(
        annotated_table.history(lookup.outputs(table)), since="_known_since"
    )
    return as_of_join(
        rows,
        lookup.keys,
        lookup.time,
        {"final": annotated_table.history([]), "known": known_history},
    )


def monthly_coverage(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    tables: Sequence[FeatureTable],
    stale_hours: int,
) -> DataFrame:
    """Compute match counts and feature age in whole hours for each versioned table and month.

    Include a row ID column in ``rows`` so that rows with the same key and timestamp can be spread across tasks.
    """
    timestamped_df = rows.filter(F.col(time).isNotNull())
    for table in tables:
        _check_key_types(timestamped_df, Lookup(table.name, keys, time), table)
    joined_df = as_of_join(
        timestamped_df,
        keys,
        time,
        {f"_{table.name}": table.history([]) for table in tables},
    )
    age_intervals = {
        table.name: F.col(time) - F.col(f"_{table.name}")[table.timestamp_key]
        for table in tables
    }
    ages_df = joined_df.select(
        F.trunc(F.col(time).cast("date"), "month").alias("month_start"),
        explode_records(
            {"feature_table": name, "age": age.cast("interval hour").cast("bigint")}
            for name, age in age_intervals.items()
        ),
    )
    return ages_df.groupBy("feature_table", "month_start").agg(
        F.count("*").alias("row_count"),
        F.count("age").alias("matched_count"),
        F.count_if(F.col("age") >= stale_hours).alias("stale_count"),
        F.avg("age").alias("mean_age_hours"),
        F.max("age").alias("max_age_hours"),
    )


@dataclass(frozen=True, eq=False)
class _LookupStep:
    """A lookup, its feature table, and the name of the struct column that holds the matched row."""

    slot: str
    lookup: Lookup
    table: FeatureTable

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(self.lookup.keys)

    def history(self) -> History:
        # An as-of join resolves duplicates in a raw feed itself; an equi-join needs one row per key.
        table = self.table if self.table.timestamp_key else self.table.resolved()
        return table.history(self.lookup.outputs(table))

    def outputs(self, include_match_flag: bool) -> list[Column]:
        match = F.col(self.slot)
        columns = [match[name].alias(name) for name in self.lookup.outputs(self.table)]
        return (
            [*columns, match.isNotNull().alias(self.lookup.match_flag)]
            if include_match_flag
            else columns
        )


def _validate_lookups(
    rows: DataFrame, lookups: Sequence[tuple[Lookup, FeatureTable]]
) -> None:
    name_counts = Counter(name.lower() for name in rows.columns)
    for lookup, table in lookups:
        _check_key_types(rows, lookup, table)
        require_columns(
            table.rows.schema, lookup.outputs(table), f"feature table {table.name}"
        )
        name_counts.update(name.lower() for name in lookup.outputs(table))
    duplicate_names = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_names:
        raise ValueError(f"feature names collide: {duplicate_names}")
    run_in_parallel(
        rows.sparkSession,
        [table.require_unique_keys for _, table in lookups if not table.tie_breakers],
    )


def _check_key_types(rows: DataFrame, lookup: Lookup, table: FeatureTable) -> None:
    if len(lookup.keys) != len(table.primary_keys):
        raise ValueError(
            f"feature table {table.name} is keyed by {table.primary_keys}, but the lookup by {lookup.keys}"
        )
    if table.timestamp_key and not lookup.time:
        raise ValueError(
            f"feature table {table.name} holds versions, so its lookup needs a time column"
        )
    input_keys = [*lookup.keys, *([lookup.time] if table.timestamp_key else [])]
    require_columns(rows.schema, input_keys)
    for input_key, table_key in zip(input_keys, table.row_keys):
        actual = rows.schema[input_key].dataType
        expected = table.rows.schema[table_key].dataType
        if actual != expected:
            raise TypeError(
                f"lookup key {input_key} is {actual.simpleString()}, but {table.name}.{table_key} is {expected.simpleString()}"
            )


def _can_broadcast(table: FeatureTable) -> bool:
    if table.tie_breakers:
        return False
    if not fits_broadcast_threshold(
        table.rows.sparkSession, table.census.size_in_bytes
    ):
        return False
    return not table.timestamp_key or table.longest_history <= _MAX_BROADCAST_HISTORY


def _group_by_keys_and_time(
    steps: Sequence[_LookupStep],
) -> dict[tuple[tuple[str, ...], str], list[_LookupStep]]:
    """Group versioned lookups by join keys and time column, adding unversioned ones to a group with the same keys."""
    time_col_by_keys = {
        step.keys: step.lookup.time for step in steps if step.table.timestamp_key
    }
    groups = defaultdict(list)
    for step in steps:
        time = (
            step.lookup.time
            if step.table.timestamp_key
            else time_col_by_keys.get(step.keys)
        )
        if time:
            groups[step.keys, time].append(step)
    return groups


def _join_directly(rows: DataFrame, step: _LookupStep, history: History) -> DataFrame:
    if history.since:
        return broadcast_as_of_join(
            rows, step.keys, step.lookup.time, step.slot, history
        )
    return lookup_join(
        rows,
        step.keys,
        history.entries(step.slot),
        history.key_names,
        step.table.census.size_in_bytes,
    )
