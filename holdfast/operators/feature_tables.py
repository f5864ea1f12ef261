"""Feature tables with primary keys, optional timestamp versioning, and key validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.missing import all_not_null
from holdfast.operators.asof import History, get_latest_versions
from holdfast.operators.columns import require_columns
from holdfast.operators.joins import total_bytes
from holdfast.operators.ordering import latest_per_key


@dataclass(frozen=True)
class KeyStats:
    """A table's null key count, duplicate key count and estimated size, computed in one pass."""

    null_keys: int
    repeated_keys: int
    size_in_bytes: int


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame of features with metadata describing its key columns.

    Attributes:
        primary_keys: The column or columns that identify an entity.
        timestamp_key: The valid-from timestamp column, if the table is versioned.
        tie_breakers: For a raw feed, the columns that rank rows with the same key and timestamp; the
            highest value takes precedence. Without them, each key and timestamp must be unique.
        label: A column that is stored in the table but excluded from its features.
        recorded_census: Precomputed key statistics that avoid a scan. Valid only if the data is unchanged.
    """

    name: str
    rows: DataFrame
    primary_keys: str | Sequence[str]
    timestamp_key: str | None = None
    tie_breakers: Sequence[str] = ()
    label: str | None = None
    description: str | None = None
    recorded_census: KeyStats | None = None

    def __post_init__(self):
        if isinstance(self.primary_keys, str):
            object.__setattr__(self, "primary_keys", (self.primary_keys,))
        if not self.primary_keys:
            raise ValueError(f"feature table {self.name} needs a primary key")
        require_columns(self.rows.schema, self._reserved, f"feature table {self.name}")

    @property
    def row_keys(self) -> list[str]:
        """The columns that identify one version of one entity."""
        return [
            *self.primary_keys,
            *([self.timestamp_key] if self.timestamp_key else []),
        ]

    @property
    def features(self) -> list[str]:
        return [name for name in self.rows.columns if name not in self._reserved]

    @property
    def _reserved(self) -> list[str]:
        return [
            *self.row_keys,
            *self.tie_breakers,
            *([self.label] if self.label else []),
        ]

    @cached_property
    def census(self) -> KeyStats:
        if self.recorded_census:
            return self.recorded_census
        size = total_bytes(self.rows.schema)
        per_key_df = self.rows.groupBy(*self.row_keys).agg(
            F.count("*").alias("_rows"), size.alias("_bytes")
        )
        keys_not_null = all_not_null(self.row_keys)
        stats_df = per_key_df.agg(
            F.count_if(~keys_not_null),
            F.count_if(keys_not_null & (F.col("_rows") > 1)),
            F.coalesce(F.sum("_bytes"), F.lit(0)),
        )
        return KeyStats(*stats_df.first())

    @cached_property
    def longest_history(self) -> int:
        """The maximum number of rows per entity."""
        per_entity_df = self.rows.groupBy(*self.primary_keys).agg(
            F.count("*").alias("_rows")
        )
        return per_entity_df.agg(F.max("_rows")).first()[0] or 0

    def require_unique_keys(self) -> None:
        if self.census.repeated_keys:
            raise ValueError(
                f"feature table {self.name} repeats {self.census.repeated_keys} keys of {self.row_keys}"
            )

    def history(self, columns: Sequence[str]) -> History:
        """Return the version history of ``columns``, ranked by timestamp and tie-breakers."""
        order_cols = [*self.row_keys[len(self.primary_keys) :], *self.tie_breakers]
        value_cols = list(dict.fromkeys([*order_cols, *columns])) or list(
            self.primary_keys
        )
        return History(self.rows, self.primary_keys, self.timestamp_key, value_cols)

    def rejected_rows(self) -> DataFrame:
        """Return rows with a null key or timestamp, which no lookup can match."""
        return self.rows.filter(~all_not_null(self.row_keys))

    def resolved(self) -> FeatureTable:
        """Drop rows with a null key or timestamp, then deduplicate by key and timestamp if tie-breakers are set."""
        valid_df = self.rows.filter(all_not_null(self.row_keys))
        return replace(
            self,
            rows=(
                latest_per_key(valid_df, self.row_keys, self.tie_breakers)
                if self.tie_breakers
                else valid_df
            ),
        )

    def key_problems(self, reading_id_col: str) -> DataFrame:
        """Return one row per key and timestamp that contains a null or has conflicting or duplicate readings."""
        counts_df = self.rows.groupBy(*self.row_keys).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(reading_id_col).alias("reading_count"),
        )
        problem = (
            F.when(~all_not_null(self.primary_keys), "null_key")
            .when(~all_not_null(self.row_keys), "null_time")
            .when(F.col("reading_count") > 1, "conflict")
            .when(F.col("row_count") > 1, "repeat")
        )
        report_df = counts_df.select(
            *self.row_keys, problem.alias("problem"), "row_count", "reading_count"
        )
        return report_df.filter(F.col("problem").isNotNull())

    def summary(self) -> DataFrame:
        """Return one row with the table's keys, features, row and entity counts, and time range."""
        version = (
            F.col(self.timestamp_key)
            if self.timestamp_key
            else F.lit(None).cast("timestamp_ntz")
        )
        return self.rows.agg(
            F.lit(self.name).alias("table_name"),
            F.lit(",".join(self.primary_keys)).alias("primary_keys"),
            F.lit(self.timestamp_key).cast("string").alias("timestamp_key"),
            F.lit(",".join(self.features)).alias("feature_columns"),
            F.count("*").alias("row_count"),
            F.count_distinct(*self.primary_keys).alias("entity_count"),
            F.min(version).alias("first_version"),
            F.max(version).alias("last_version"),
        )


def get_latest_features(tables: Sequence[FeatureTable]) -> DataFrame:
    """Return one row per entity in any table, with the latest timestamp and features from each table."""
    keys = tables[0].primary_keys
    outputs = {
        f"_{table.name}": [*table.row_keys[len(keys) :], *table.features]
        for table in tables
    }
    latest_df = get_latest_versions(
        keys,
        {
            struct_col: table.history(outputs[struct_col])
            for struct_col, table in zip(outputs, tables)
        },
    )
    return latest_df.select(
        *keys,
        *(
            F.col(struct_col)[name].alias(name)
            for struct_col, names in outputs.items()
            for name in names
        ),
    )
