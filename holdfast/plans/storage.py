"""Jobs that write tables and read them back: file exports in several formats, and feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.reshape import union_by_name
from holdfast.plans import telco
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.feed_merge import FeedMerge
from holdfast.sources.files import Folder
from holdfast.sources.formats import FILE_FORMATS, overwrite_folder
from holdfast.workspace import run_in_parallel, new_folder

# Incremental loads as [start, end) ranges of arrival dates. The last load replays the second.
USAGE_LOADS = (
    (None, date(2024, 7, 1)),
    (date(2024, 7, 1), date(2024, 12, 1)),
    (date(2024, 12, 1), None),
    (date(2024, 7, 1), date(2024, 12, 1)),
)


def write_overwrite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all snapshots in each format, overwrite them with the labelled ones, and audit the round trip.

    The audit covers values that text formats tend to corrupt: nulls, empty strings, NaN, free text,
    decimals and timestamps.
    """
    work_dir = work_dir or new_folder(spark, "exports")
    snapshots_df = telco.read(spark, data_dir, "subscriber_snapshots")
    labelled_df = telco.labelled_snapshots(spark, data_dir)

    def export_and_audit(file_format: str) -> DataFrame:
        overwrite_folder(snapshots_df, f"{work_dir}/{file_format}", file_format)
        return overwrite_folder(
            labelled_df, f"{work_dir}/{file_format}", file_format
        ).agg(
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("contract_type").isNull()).alias("null_contracts"),
            F.count_if(F.col("contract_type") == "").alias("empty_contracts"),
            F.count_distinct("payment_method").alias("payment_methods"),
            F.count_if(F.isnan("total_charges")).alias("nan_totals"),
            F.coalesce(F.sum(F.length("agent_note")), F.lit(0)).alias("note_chars"),
            F.sum("monthly_charge").alias("charge_total"),
            F.max("observed_at").alias("last_observed_at"),
        )

    return union_by_name(
        run_in_parallel(
            spark, [partial(export_and_audit, name) for name in FILE_FORMATS]
        )
    )


def scan_feature_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the four clean feature tables, then load each by database and table name and summarise it."""
    store = telco.feature_store(spark, work_dir or new_folder(spark, "feature-tables"))
    table_names = (
        "customer_profiles",
        "plan_markets",
        "tariff_history",
        "billing_features",
    )
    run_in_parallel(
        spark,
        [
            partial(store.publish, telco.feature_table(spark, data_dir, name))
            for name in table_names
        ],
    )
    reopened_store = FeatureStore(spark, store.database)
    return union_by_name(reopened_store[name].summary() for name in table_names)


def validate_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null, conflicting and duplicate keys that make the raw usage feed invalid as a feature table."""
    return telco.feature_table(spark, data_dir, "usage_feed").key_problems("usage_id")


def write_feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the usage feed with corrections applied, quarantining readings with no customer ID or timestamp."""
    store = telco.feature_store(spark, work_dir or new_folder(spark, "usage-table"))
    table = store.publish_feed(telco.feature_table(spark, data_dir, "usage_feed"))
    return table.rows.select(*table.row_keys, "usage_id", *table.features)


def upsert_feature_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_ranges: Sequence[tuple[date | None, date | None]] = USAGE_LOADS,
) -> DataFrame:
    """Incrementally upsert the usage feed into a feature table, and report merge metrics for each batch.

    A rerun with the same ``work_dir`` skips committed batches and resumes at the first uncommitted one.
    """
    feed = telco.feature_table(spark, data_dir, "usage_feed")
    feed_merge = FeedMerge(
        Folder(spark, work_dir or new_folder(spark, "usage-merge")),
        feed,
        totals=["voice_minutes"],
    )
    loaded_at = F.col("loaded_at")
    for batch_id, (start, end) in enumerate(load_ranges, start=1):
        batch_df = feed.rows
        if start:
            batch_df = batch_df.filter(loaded_at >= F.lit(start).cast("timestamp_ntz"))
        if end:
            batch_df = batch_df.filter(loaded_at < F.lit(end).cast("timestamp_ntz"))
        feed_merge.apply(batch_id, batch_df)
    return feed_merge.report()
