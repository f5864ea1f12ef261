"""Streaming jobs that ingest raw broker records and detect offset gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ordering import Slices, running_totals
from holdfast.sources.batch_tables import AppendTable
from holdfast.sources.files import Folder
from holdfast.streaming.broker import PARTITION, RECORD_SCHEMA
from holdfast.streaming.job import StreamJob

# Contiguous ranges are computed within blocks of 2**14 offsets to spread a hot partition across tasks.
_BLOCK_BITS = 14


class RawIngestionJob(StreamJob):
    """Append every record, byte for byte, to a table."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.records = AppendTable(folder / "records", RECORD_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.records.read()

    def progress(self) -> DataFrame:
        """Return the offset range, record count and payload bytes consumed from each partition."""
        return (
            self.result()
            .groupBy(*PARTITION)
            .agg(
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                F.count("*").alias("record_count"),
                F.sum(F.coalesce(F.length("record_value"), F.lit(0))).alias(
                    "value_bytes"
                ),
            )
        )


class OffsetGapJob(StreamJob):
    """Detect missing offsets by storing only contiguous offset ranges and computing the gaps on read.

    A gap filled by a later batch is no longer reported, and batch boundaries never cause false gaps.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "topic string, partition_no int, first bigint, last bigint, first_ts timestamp_ntz"
        self.runs = AppendTable(folder / "runs", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PARTITION, "record_offset", "record_ts")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        offset = F.col("record_offset")
        ranges_df = (
            batch_df.withColumn("block", F.shiftright(offset, _BLOCK_BITS))
            .withColumn(
                "run",
                offset
                - F.dense_rank().over(
                    Window.partitionBy(*PARTITION, "block").orderBy(offset)
                ),
            )
            .groupBy(*PARTITION, "block", "run")
            .agg(
                F.min(offset).alias("first"),
                F.max(offset).alias("last"),
                F.min_by("record_ts", offset).alias("first_ts"),
            )
        )
        self.runs.append(batch_id, ranges_df)

    def result(self) -> DataFrame:
        ranges_df = self.runs.read()
        lagged_df = running_totals(
            ranges_df, Slices.sample(ranges_df, PARTITION, ["first"]), previous=["last"]
        )
        range_start = F.col("first")
        previous_end = F.col("last_previous")
        return lagged_df.filter(range_start - previous_end > 1).select(
            *PARTITION,
            (previous_end + 1).alias("first_missing"),
            (range_start - 1).alias("last_missing"),
            (range_start - previous_end - 1).alias("missing_count"),
            F.col("first_ts").alias("resumed_at"),
        )


def last_header(name: str) -> Column:
    """Return the value of a record's last header with this name, or null if there is none."""
    matching_headers = F.filter("headers", lambda header: header["header_key"] == name)
    return F.try_element_at(matching_headers, F.lit(-1))["header_value"]
