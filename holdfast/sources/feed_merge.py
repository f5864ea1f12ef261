"""Incrementally upsert numbered batches of a raw feed into a feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.missing import all_not_null
from holdfast.operators.feature_tables import FeatureTable
from holdfast.sources.batch_tables import AppendTable, KeyedTable
from holdfast.sources.files import Folder
from holdfast.workspace import small_table


class FeedMerge:
    """Maintains a merged table and a quarantine table for rows with a null key or timestamp, under one directory.

    Args:
        feed: Defines the schema, the keys, and the tie-breakers that give corrections precedence.
        totals: Integer columns whose table-wide sums are reported after each batch.
    """

    def __init__(self, folder: Folder, feed: FeatureTable, totals: Sequence[str] = ()):
        self._folder, self._totals = folder, totals
        self.table = KeyedTable(
            folder / "table", feed.rows.schema, feed.row_keys, feed.tie_breakers, totals
        )
        self.quarantine = AppendTable(folder / "quarantine", feed.rows.schema)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch idempotently: skip it if already committed, or complete it if it was interrupted."""
        has_keys = all_not_null(self.table.keys)
        self.quarantine.append(batch_id, batch_df.filter(~has_keys))
        self.table.merge(batch_id, batch_df.filter(has_keys))

    def report(self) -> DataFrame:
        """Return one row per committed batch with its merge and rejection counts, and the resulting table size and totals."""
        batch_ids = self.table.batches()
        rejected_counts = dict(
            self.quarantine.read_numbered(batch_ids).groupBy("batch").count().collect()
        )
        rows = [
            (
                batch_id,
                summary.inserted,
                summary.updated,
                summary.unchanged,
                rejected_counts.get(batch_id, 0),
                summary.table_rows,
            )
            + tuple(summary.totals[name] for name in self._totals)
            for batch_id, summary in zip(batch_ids, map(self.table.summary, batch_ids))
        ]
        metric_cols = [
            "inserted",
            "updated",
            "unchanged",
            "rejected_rows",
            "table_rows",
        ]
        metric_cols += [f"{name}_total" for name in self._totals]
        return small_table(
            self._folder.spark,
            rows,
            "batch_no int, " + ", ".join(f"{name} bigint" for name in metric_cols),
        )
