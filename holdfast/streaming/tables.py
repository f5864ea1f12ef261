"""Streaming jobs that upsert records from JSON topics into typed, keyed tables.

Records can arrive arbitrarily late, so a watermark could never evict state. State is instead stored
on disk in the output tables, and every merge gives the same result regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.literals import aggregate_to_literal
from holdfast.functions.missing import all_not_null
from holdfast.operators.asof import History, bitemporal_as_of_join
from holdfast.operators.joins import KeyFilter, lookup_join
from holdfast.operators.ordering import latest_per_key
from holdfast.sources.batch_tables import KeyedTable, CompactedTable
from holdfast.sources.files import Folder
from holdfast.streaming.payloads import SEND_ORDER, Payload, PayloadJob
from holdfast.workspace import cached


class FeatureUpsertJob(PayloadJob):
    """Upsert a topic of updates into a feature table. The last record sent for a key replaces the entire row."""

    def __init__(self, folder: Folder, updates: Payload, keys: Sequence[str]):
        super().__init__(folder, updates)
        self.updates = updates
        self.table = KeyedTable(
            folder / "features", updates.row_schema, keys, rank=SEND_ORDER
        )

    def store_valid(self, parsed_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, self.updates.valid_rows(parsed_df))

    def result(self) -> DataFrame:
        return self.table.read()


class RequestDeduplicationJob(PayloadJob):
    """Deduplicate requests by key, keeping the first record sent and a delivery count."""

    def __init__(self, folder: Folder, requests: Payload, keys: Sequence[str]):
        super().__init__(folder, requests)
        self.requests = requests
        self.table = KeyedTable(
            folder / "requests",
            requests.row_schema.add("deliveries", "long"),
            keys,
            rank=SEND_ORDER,
        )

    def store_valid(self, parsed_df: DataFrame, batch_id: int) -> None:
        def aggregate_deliveries(record: Column) -> Column:
            return F.min(record).withField("deliveries", F.sum(record["deliveries"]))

        def merge_deliveries(existing: Column, incoming: Column) -> Column:
            return F.least(existing, incoming).withField(
                "deliveries", existing["deliveries"] + incoming["deliveries"]
            )

        deliveries_df = self.requests.valid_rows(parsed_df).withColumn(
            "deliveries", F.lit(1).cast("bigint")
        )
        self.table.merge(
            batch_id, deliveries_df, aggregate_deliveries, merge_deliveries
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(*SEND_ORDER)


class LiveLookupJob(PayloadJob):
    """Enrich each request with the latest reading as of both the request's event time and its send time.

    A reading may arrive after requests that it should have matched. Each batch therefore also
    reprocesses the stored requests that were sent at or after one of its readings.
    """

    def __init__(
        self,
        folder: Folder,
        requests: Payload,
        readings: Payload,
        keys: Sequence[str],
        request_time: str,
        reading_time: str,
    ):
        super().__init__(folder, requests, readings)
        self.requests, self.readings = requests, readings
        self.keys = list(keys)
        self.request_time = request_time
        self.reading_time = reading_time
        self.features = [
            name for name in readings.schema.names if name not in (*keys, reading_time)
        ]
        self.ranked = [reading_time, *SEND_ORDER, *self.features]
        self.history = CompactedTable(
            folder / "readings", readings.row_schema, [*self.keys[::-1], *SEND_ORDER]
        )
        reading_type = StructType([self.history.schema[name] for name in self.ranked])
        # A record's offset determines its timestamp. Using the timestamp as the last key lets merges skip files.
        self.enriched = KeyedTable(
            folder / "enriched",
            requests.row_schema.add("reading", reading_type),
            SEND_ORDER[::-1],
        )

    def store_valid(self, parsed_df: DataFrame, batch_id: int) -> None:
        new_readings_df = self.readings.valid_rows(parsed_df)
        self.history.append(batch_id, new_readings_df)
        if self.enriched.has(batch_id):
            return
        pending_df = self.requests.valid_rows(parsed_df)
        if self.enriched.latest_summary().table_rows:
            pending_df = pending_df.unionByName(self._overtaken_by(new_readings_df))
        with cached(pending_df):
            history = History(
                self._candidates_for(pending_df),
                self.keys,
                self.reading_time,
                self.ranked,
            )
            probe_df = pending_df.select(*SEND_ORDER, *self.keys, self.request_time)
            joined_df = bitemporal_as_of_join(
                probe_df,
                self.keys,
                self.request_time,
                "record_ts",
                "reading",
                history,
                "record_ts",
            )
            self.enriched.merge(
                batch_id,
                pending_df.join(
                    joined_df.select(*SEND_ORDER, "reading"), list(SEND_ORDER)
                ),
            )

    def result(self) -> DataFrame:
        reading_cols = (
            F.col("reading")[name].alias(name)
            for name in (self.reading_time, *self.features)
        )
        return self.enriched.read().select(
            *self.requests.row_schema.names, *reading_cols
        )

    def _candidates_for(self, requests_df: DataFrame) -> DataFrame:
        """Return candidate readings for the join, keeping only the latest per key of those preceding all requests."""
        readings_df = KeyFilter(requests_df.select(*self.keys)).apply(
            self.history.search(), self.keys
        )
        readings_df = readings_df.filter(all_not_null([*self.keys, self.reading_time]))
        min_times = aggregate_to_literal(
            requests_df, time=F.min(self.request_time), sent=F.min("record_ts")
        )
        precedes_all = (F.col(self.reading_time) <= min_times["time"]) & (
            F.col("record_ts") <= min_times["sent"]
        )
        return latest_per_key(
            readings_df.filter(precedes_all), self.keys, self.ranked
        ).union(readings_df.filter(~precedes_all))

    def _overtaken_by(self, readings_df: DataFrame) -> DataFrame:
        """Return the stored requests sent at or after any of these readings with the same key."""
        earliest_df = readings_df.groupBy(*self.keys).agg(
            F.min("record_ts").alias("_earliest")
        )
        min_times = aggregate_to_literal(readings_df, sent=F.min("record_ts"))
        recent_df = self.enriched.read(
            lambda df: df.filter(F.col("record_ts") >= min_times["sent"])
        )
        joined_df = lookup_join(
            recent_df.drop("reading"), self.keys, earliest_df, self.keys
        )
        return joined_df.filter(F.col("record_ts") >= F.col("_earliest")).drop(
            "_earliest"
        )
