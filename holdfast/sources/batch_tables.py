"""Parquet tables with atomic, exactly-once batch writes.

Each batch is written to a hidden staging directory and committed by renaming it to ``batch=<id>``.
Readers never see a partial batch, an interrupted write leaves the table unchanged, and a batch
replayed after a restart is skipped based on its ID. Data is never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.functions.reshape import union_by_name
from holdfast.operators.joins import KeyFilter
from holdfast.operators.ordering import latest_per_key
from holdfast.sources.files import Folder
from holdfast.workspace import small_table

FAN_IN = 12

_BATCH = "batch"
_SUMMARY = "_summary.json"
_LAYERS = "layers"


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in self.folder.names())

    def has(self, batch_id: int) -> bool:
        return (self.folder / f"{_BATCH}={batch_id}").exists()

    def append(
        self, batch_id: int, df: DataFrame, summary_fn: Callable[[], dict] | None = None
    ) -> None:
        """Append a batch unless it is already committed. ``summary_fn`` is called after its rows are written."""
        if self.has(batch_id):
            return
        staging_folder = self.folder.draft()
        df.select(*self.schema.names).write.parquet(staging_folder.path)
        if summary_fn:
            staging_folder.write_json(_SUMMARY, summary_fn())
        self.folder.publish(staging_folder, f"{_BATCH}={batch_id}")

    def summary(self, batch_id: int) -> dict:
        return self.folder.read_json(f"{_BATCH}={batch_id}/{_SUMMARY}")

    def read(self) -> DataFrame:
        return self._open([self.folder.path] if self.folder.exists() else []).drop(
            _BATCH
        )

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        return self._open([self.path_of(batch_id) for batch_id in batch_ids])

    def path_of(self, batch_id: int) -> str:
        return f"{self.folder.path}/{_BATCH}={batch_id}"

    def _open(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType([*self.schema, StructField(_BATCH, LongType())])
        if not paths:
            return small_table(spark, [], schema.toDDL())
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class CompactedTable(AppendTable):
    """An append-only table with tiered compaction, which keeps per-batch lookups cheap as batches accumulate.

    Every ``fan_in`` batches are compacted into one layer sorted by ``keys``, every ``fan_in`` such layers
    into one at the next level, and so on. Compacted layers go to a sibling directory and the original
    batches are retained. Each batch records a manifest of the active layers, so finding them takes
    one small file read and no directory listing.

    Args:
        compact_fn: Applied during compaction. May drop superseded rows based on their ``batch`` column.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        fan_in: int = FAN_IN,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(folder, schema)
        self._keys = keys
        self._fan_in = fan_in
        self._fold = compact_fn
        self._written: int | None = None

    def latest(self) -> int | None:
        """Return the latest batch ID. Assumes a single writer, so listing is only needed before its first write."""
        return (
            max(self.batches(), default=None)
            if self._written is None
            else self._written
        )

    def append(
        self, batch_id: int, df: DataFrame, summary_fn: Callable[[], dict] | None = None
    ) -> None:
        if self.has(batch_id):
            return
        layers = self._layers()
        if layers and batch_id < layers[-1][1]:
            raise ValueError(
                f"batch {batch_id} is older than the latest batch of {self.folder.path}"
            )
        while len(layers) >= self._fan_in and layers[-self._fan_in][0] == layers[-1][0]:
            level, last_batch_id = layers[-1]
            compacted_df = self._fold(
                self._read(layers[-self._fan_in :])
            ).repartitionByRange(*self._keys)
            self._level(level + 1).append(
                last_batch_id, compacted_df.sortWithinPartitions(*self._keys)
            )
            layers[-self._fan_in :] = [(level + 1, last_batch_id)]
        super().append(
            batch_id,
            df,
            lambda: {**(summary_fn or dict)(), _LAYERS: [*layers, (0, batch_id)]},
        )
        self._written = batch_id

    def search(self) -> DataFrame:
        """Read all active layers. ``batch`` holds each layer's last batch ID, which preserves their write order."""
        return self._read(self._layers())

    def oldest_and_later(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of ``search`` split into the base layer (oldest and largest) and any later layers."""
        layers = self._layers()
        return self._read(layers[:1]), self._read(layers[1:]) if layers[1:] else None

    def _layers(self) -> list[tuple[int, int]]:
        """Return the level and last batch ID of each active layer, oldest first."""
        latest_batch_id = self.latest()
        return [] if latest_batch_id is None else self.summary(latest_batch_id)[_LAYERS]

    def _level(self, level: int) -> AppendTable:
        folder = (
            Folder(self.folder.spark, f"{self.folder.path}_sorted/level{level}")
            if level
            else self.folder
        )
        return AppendTable(folder, self.schema)

    def _read(self, layers: Sequence[tuple[int, int]]) -> DataFrame:
        layers_by_level = groupby(layers, itemgetter(0))
        level_dfs = [
            self._level(level).read_numbered([batch_id for _, batch_id in group])
            for level, group in layers_by_level
        ]
        return union_by_name(level_dfs or [self.read_numbered([])])


@dataclass(frozen=True)
class MergeSummary:
    """Merge metrics for a batch: key counts by outcome, plus table size, totals and cumulative rows written."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    table_rows: int = 0
    rows_written: int = 0
    totals: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts. Keys must not be null.

    Each merge runs one aggregation over the batch and the existing rows it may match, and writes only
    changed rows. Changes are stored in a ``CompactedTable`` whose layers keep the latest row per key.

    Args:
        keys: Primary key columns. The last should be a timestamp or increasing ID, so merges can skip old files.
        rank: Columns compared first when ordering two rows with the same key.
        totals: Integer columns whose table-wide sums are recorded with each batch for auditing.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        rank: Sequence[str] = (),
        totals: Sequence[str] = (),
        fan_in: int = FAN_IN,
    ):
        deduplicate = partial(latest_per_key, keys=keys, order=[_BATCH])
        self._changes = CompactedTable(
            folder / "changes", schema, keys[::-1], fan_in, deduplicate
        )
        self._totals = totals
        self.schema = self._changes.schema
        self.keys = list(keys)
        self._values = [
            *rank,
            *(name for name in self.schema.names if name not in (*keys, *rank)),
        ]

    def batches(self) -> list[int]:
        return self._changes.batches()

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def summary(self, batch_id: int) -> MergeSummary:
        return MergeSummary(
            **{
                name: value
                for name, value in self._changes.summary(batch_id).items()
                if name != _LAYERS
            }
        )

    def latest_summary(self) -> MergeSummary:
        latest_batch_id = self._changes.latest()
        return (
            MergeSummary() if latest_batch_id is None else self.summary(latest_batch_id)
        )

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows. ``filter_fn`` is pushed down, so it must only use columns that merges never change."""
        base_df, incremental_df = self._changes.oldest_and_later()
        current_df = filter_fn(base_df)
        if incremental_df is not None:
            changes_df = filter_fn(incremental_df)
            current_df = current_df.join(
                changes_df, self.keys, "left_anti"
            ).unionByName(latest_per_key(changes_df, self.keys, [_BATCH]))
        return current_df.select(*self.schema.names)

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        agg_fn: Callable[[Column], Column] = F.max,
        combine: Callable[[Column, Column], Column] = F.greatest,
    ) -> MergeSummary:
        """Upsert a batch unless it is already committed. By default, keep the entire highest-ranked row per key.

        Both functions operate on structs of the non-key columns. ``agg_fn`` aggregates each key's
        incoming rows, and ``combine`` merges the existing values with that aggregate.
        """
        if not self.has(batch_id):
            previous_summary = self.latest_summary()
            existing = F.col("_stored")
            incoming = F.col("_offered")
            paired_df = self._pair_with_stored(
                df, agg_fn, table_is_empty=not previous_summary.table_rows
            )
            merged = F.when(existing.isNull(), incoming).otherwise(
                combine(existing, incoming)
            )
            self._write_changes(
                batch_id, paired_df.withColumn("_merged", merged), previous_summary
            )
        return self.summary(batch_id)

    def _pair_with_stored(
        self, df: DataFrame, agg_fn: Callable[[Column], Column], table_is_empty: bool
    ) -> DataFrame:
        """Return one row per key in the batch, with its incoming (``_offered``) and existing (``_stored``) structs."""
        value_struct = F.struct(*self._values)
        reversed_keys = self.keys[::-1]
        incoming_df = df.select(*self.keys, value_struct.alias("_offered"))
        incoming_agg = agg_fn(F.col("_offered")).alias("_offered")
        if table_is_empty:
            null_struct = F.lit(None).cast(incoming_df.schema["_offered"].dataType)
            return incoming_df.groupBy(*reversed_keys).agg(
                incoming_agg, null_struct.alias("_stored")
            )
        candidates_df = KeyFilter(df.select(*self.keys)).apply(
            self._changes.search(), self.keys
        )
        return (
            incoming_df.unionByName(
                candidates_df.select(*self.keys, _BATCH, value_struct.alias("_stored")),
                allowMissingColumns=True,
            )
            .groupBy(*reversed_keys)
            .agg(incoming_agg, F.max_by("_stored", _BATCH).alias("_stored"))
            .filter(F.col("_offered").isNotNull())
        )

    def _write_changes(
        self, batch_id: int, paired_df: DataFrame, previous_summary: MergeSummary
    ) -> None:
        existing = F.col("_stored")
        merged = F.col("_merged")
        is_unchanged = merged.eqNullSafe(existing)
        outcomes = {
            "inserted": existing.isNull(),
            "updated": existing.isNotNull() & ~is_unchanged,
            "unchanged": is_unchanged,
        }
        # Collect these metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        observed_df = paired_df.observe(
            observation,
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
            *(F.sum(merged[name]).alias(f"new {name}") for name in self._totals),
            *(F.sum(existing[name]).alias(f"old {name}") for name in self._totals),
        )

        def build_summary() -> dict:
            metrics = {name: value or 0 for name, value in observation.get.items()}
            deltas = {
                name: metrics[f"new {name}"] - metrics[f"old {name}"]
                for name in self._totals
            }
            summary = MergeSummary(
                **{name: metrics[name] for name in outcomes},
                table_rows=previous_summary.table_rows + metrics["inserted"],
                rows_written=previous_summary.rows_written
                + metrics["inserted"]
                + metrics["updated"],
                totals={
                    name: previous_summary.totals.get(name, 0) + delta
                    for name, delta in deltas.items()
                },
            )
            return asdict(summary)

        self._changes.append(
            batch_id,
            observed_df.filter(~is_unchanged).select(*self.keys, "_merged.*"),
            build_summary,
        )
