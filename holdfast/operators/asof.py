"""As-of joins that avoid joining each row to every version of its key.

Rows and versions are unioned into one timeline per key, and a running maximum gives each row
the highest-ranked version so far. Hot keys are split into time slices, each seeded with the
highest-ranked version from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.missing import all_not_null
from holdfast.functions.reshape import explode_records, union_by_name
from holdfast.operators.ordering import SLICE, Slices, latest_per_key, running_totals
from holdfast.workspace import materialize

_AT, _TURN, _ROW = "_at", "_turn", "_row"


@dataclass(frozen=True)
class History:
    """Versioned records for the lookup side of an as-of join.

    Attributes:
        rows: One row per version. Rows with a null key or ``since`` never match.
        keys: The columns that identify an entity.
        since: The column with the time from which a version is visible; None if it is always visible.
        columns: The columns returned for a match, as one struct so that nulls are never filled from older
            versions. The maximum visible struct is selected, so the columns that rank versions come first.
    """

    rows: DataFrame
    keys: Sequence[str]
    since: str | None
    columns: Sequence[str]

    @property
    def key_names(self) -> list[str]:
        """The join key aliases used in ``entries``."""
        return _key_names(self.keys)

    def entries(self, output_col: str) -> DataFrame:
        """Return the valid versions with standardized key and time column names and their struct in ``output_col``."""
        time_cols = [self.since] if self.since else []
        return self.rows.filter(all_not_null([*self.keys, *time_cols])).select(
            *_alias_keys(self.keys),
            *(F.col(time_col).alias(_AT) for time_col in time_cols),
            F.struct(*self.columns).alias(output_col),
        )

    def during(self, first: Column, last: Column) -> History:
        """Keep only the versions that can match in this range: each key's latest as of ``first``, and those in ``(first, last]``."""
        since = F.col(self.since)
        order_cols = [name for name in self.columns if name not in self.keys]
        versions_df = self.rows.select(
            *dict.fromkeys([*self.keys, *order_cols, self.since])
        )
        snapshot_df = materialize(
            latest_per_key(versions_df.filter(since <= first), self.keys, order_cols)
        )
        return replace(
            self,
            rows=snapshot_df.union(
                versions_df.filter((since > first) & (since <= last))
            ),
        )


def as_of_join(
    rows: DataFrame, keys: Sequence[str], time: str, histories: Mapping[str, History]
) -> DataFrame:
    """Add one struct column per history with the key's highest-ranked version visible at ``time``, or null.

    The time bound is inclusive. All histories share a single shuffle, and every input row is returned exactly once.
    Identical rows cannot be distributed across tasks, so deduplicate heavily duplicated input first.
    """
    key_names = _key_names(keys)
    versions_df = _union_history_entries(histories).withColumn(
        _TURN, F.lit(None).cast("bigint")
    )
    # Versions have a null tie-breaker, so they sort first at equal times. The hash allows slice
    # boundaries even between rows that share both key and time.
    probe_df = rows.select(
        *_alias_keys(keys),
        F.col(time).alias(_AT),
        F.xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype)).alias(
            _TURN
        ),
        F.struct("*").alias(_ROW),
    )
    slices = Slices.sample(
        union_by_name([probe_df, versions_df]), key_names, [_AT, _TURN]
    )
    timeline_df = _build_sliced_timeline(probe_df, versions_df, list(histories), slices)
    running_window = (
        Window.partitionBy(*key_names, SLICE)
        .orderBy(_AT, _TURN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_df = timeline_df.select(
        _ROW, *(F.max(name).over(running_window).alias(name) for name in histories)
    )
    return matched_df.filter(F.col(_ROW).isNotNull()).select(f"{_ROW}.*", *histories)


def broadcast_as_of_join(
    rows: DataFrame, keys: Sequence[str], time: str, output_col: str, history: History
) -> DataFrame:
    """Perform an as-of join against broadcast validity intervals to avoid shuffling ``rows``.

    The caller must verify that the history is small enough to broadcast, has few
    versions per key, and has no two versions with the same key and time.
    """
    valid_until = F.lead(_AT).over(Window.partitionBy(*history.key_names).orderBy(_AT))
    intervals_df = history.entries(output_col).withColumn("_until", valid_until)
    conditions = [
        F.col(key) == F.col(history_key)
        for key, history_key in zip(keys, history.key_names)
    ]
    conditions += [
        F.col(time) >= F.col(_AT),
        F.col("_until").isNull() | (F.col(time) < F.col("_until")),
    ]
    return rows.join(F.broadcast(intervals_df), conditions, "left").select(
        *rows.columns, output_col
    )


def get_latest_versions(
    keys: Sequence[str], histories: Mapping[str, History]
) -> DataFrame:
    """Return one row per entity in any history, with each history's highest-ranked version, in one aggregation."""
    versions_df = union_by_name(
        [history.entries(name).drop(_AT) for name, history in histories.items()]
    )
    latest_df = versions_df.groupBy(*_key_names(keys)).agg(
        *(F.max(name).alias(name) for name in histories)
    )
    return latest_df.toDF(*keys, *histories)


def bitemporal_as_of_join(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    sent_time_col: str,
    output_col: str,
    history: History,
    history_sent_time_col: str,
) -> DataFrame:
    """Perform an as-of join in which a version's sent time must also be at or before the row's.

    ``rows`` must be distinct. Each key's rows are numbered by sent time, so a version is visible to
    all rows from some row number onward. In a binary indexed tree (Fenwick, 1994) over those numbers,
    a version and a row share a block if and only if the version is visible to the row. This reduces to a
    regular as-of join within each block, at the cost of a logarithmic number of copies.
    """
    key_names = _key_names(keys)
    probe_df = rows.select(
        *_alias_keys(keys),
        F.col(sent_time_col).alias("_sent"),
        F.lit(1).alias("_rows"),
        F.struct("*").alias(_ROW),
    )
    versions_df = history.rows.filter(
        all_not_null([*history.keys, history.since, history_sent_time_col])
    ).select(
        *_alias_keys(history.keys),
        F.col(history_sent_time_col).alias("_sent"),
        F.lit(0).alias("_rows"),
        F.col(history.since).alias("_since"),
        F.struct(*history.columns).alias(output_col),
    )
    events_df = union_by_name([probe_df, versions_df]).withColumn(
        _TURN, F.xxhash64(_ROW, output_col)
    )
    slices = Slices.sample(events_df, key_names, ["_sent", "_rows", _TURN])
    numbered_df = materialize(
        running_totals(events_df, slices, sums=["_rows"]).filter(
            F.col("_rows_total") > 0
        )
    )

    # A version takes the number of the first row it is visible to. A row's query blocks partition the
    # numbers up to its own, and a version is replicated to every block that covers its number.
    row_number = F.col("_rows_before") + 1
    row_count = F.col("_rows_total")
    levels = F.sequence(F.lit(0), F.length(F.bin(row_count)) - 1)
    query_blocks = _tree_block_ids(
        levels, lambda level: F.call_function("shiftright", row_number, level)
    )
    update_blocks = _tree_block_ids(
        levels, lambda level: F.call_function("shiftright", row_number - 1, level) + 1
    )
    block_keys = [*key_names, "_block"]
    versions_df = numbered_df.filter(F.col("_rows") == 0).select(
        *key_names,
        F.explode(
            F.filter(update_blocks, lambda block_end: block_end <= row_count)
        ).alias("_block"),
        "_since",
        output_col,
    )
    probe_df = numbered_df.filter(F.col("_rows") == 1).select(
        f"{_ROW}.*", F.explode(query_blocks).alias("_block")
    )
    matched_df = as_of_join(
        probe_df,
        [*keys, "_block"],
        time,
        {output_col: History(versions_df, block_keys, "_since", [output_col])},
    )
    return matched_df.groupBy(*rows.columns).agg(
        F.max(F.col(output_col)[output_col]).alias(output_col)
    )


def _union_history_entries(histories: Mapping[str, History]) -> DataFrame:
    """Union the entries of all histories, in a single scan if all are timestamped and share a DataFrame and keys."""
    first, *others = histories.values()
    can_share_scan = all(
        history.rows is first.rows and history.keys == first.keys and history.since
        for history in histories.values()
    )
    if not (others and can_share_scan):
        return union_by_name(
            [history.entries(name) for name, history in histories.items()]
        )
    entries = explode_records(
        {
            _AT: F.col(history.since),
            **dict.fromkeys(histories),
            name: F.struct(*history.columns),
        }
        for name, history in histories.items()
    )
    return (
        first.rows.filter(all_not_null(first.keys))
        .select(*_alias_keys(first.keys), entries)
        .filter(all_not_null([_AT]))
    )


def _tree_block_ids(
    levels: Column, multiplier_fn: Callable[[Column], Column]
) -> Column:
    """Return Fenwick tree block IDs. A block's ID is its last row number, an odd multiple of its length."""
    active_levels = F.filter(levels, lambda level: multiplier_fn(level) % 2 == 1)
    return F.transform(
        active_levels,
        lambda level: F.call_function("shiftleft", multiplier_fn(level), level),
    )


def _build_sliced_timeline(
    probe_df: DataFrame,
    versions_df: DataFrame,
    history_names: Sequence[str],
    slices: Slices,
) -> DataFrame:
    """Assign rows and versions to slices, seeding each slice of a hot key with the highest-ranked earlier version."""
    if not slices.cuts:
        return slices.assign(union_by_name([probe_df, versions_df]))
    keys = list(slices.groups)
    boundaries_df = slices.ends(versions_df.sparkSession)
    # Only the key at a slice boundary continues into the next slice, so only its versions are carried forward.
    hot_versions_df = slices.assign(
        versions_df.filter(slices.may_be_cut()).join(
            F.broadcast(boundaries_df), keys, "left_semi"
        )
    )
    carry_forward_df = hot_versions_df.join(
        F.broadcast(boundaries_df), [*keys, SLICE], "left_semi"
    )
    running_window = Window.partitionBy(*keys).orderBy(SLICE)
    seeds_df = (
        union_by_name([carry_forward_df, boundaries_df])
        .groupBy(SLICE)
        .agg(*(F.max(name).alias(name) for name in (*keys, *history_names)))
        .select(
            *keys,
            (F.col(SLICE) + 1).alias(SLICE),
            *(F.max(name).over(running_window).alias(name) for name in history_names),
        )
    )
    # A large group of versions with the same key and time cannot be split, but it always ends a slice.
    # No row follows it in that slice, so it is excluded from the shuffle and applied via the next slice's seed.
    version_boundaries_df = F.broadcast(boundaries_df.filter(F.col(_TURN).isNull()))
    remaining_versions_df = versions_df.join(
        version_boundaries_df, [*keys, _AT], "left_anti"
    )
    return union_by_name(
        [slices.assign(union_by_name([probe_df, remaining_versions_df])), seeds_df]
    )


def _key_names(keys: Sequence[str]) -> list[str]:
    return [f"_key{i}" for i in range(len(keys))]


def _alias_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(name) for key, name in zip(keys, _key_names(keys))]
