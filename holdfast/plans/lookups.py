"""Jobs that add features to the subscriber snapshots using key lookups and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.feature_tables import get_latest_features
from holdfast.operators.lookups import (
    Lookup,
    add_features,
    lookup_final_and_known,
    monthly_coverage,
)
from holdfast.plans import telco
from holdfast.plans.telco import CUSTOMER_KEYS, PLAN_MARKET_KEYS, USAGE_FEATURES

STALE_HOURS = 30 * 24


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to its customer profile."""
    return _lookup_snapshot_features(
        spark, data_dir, Lookup("customer_profiles", CUSTOMER_KEYS), show=CUSTOMER_KEYS
    )


def feature_lookup_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each snapshot's plan family and coverage by the composite (plan, market) key."""
    return _lookup_snapshot_features(
        spark, data_dir, Lookup("plan_markets", PLAN_MARKET_KEYS), show=PLAN_MARKET_KEYS
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the customer's latest bill as of the observation time, to prevent data leakage."""
    columns = ("billed_at", "amount_due", "days_overdue", "dunning_stage")
    return _lookup_snapshot_features(
        spark,
        data_dir,
        Lookup("billing_features", CUSTOMER_KEYS, "observed_at", columns),
    )


def point_in_time_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest usage reading as of each snapshot, directly from the raw feed including corrections."""
    columns = ("usage_id", "measured_at", *USAGE_FEATURES)
    return _lookup_snapshot_features(
        spark, data_dir, Lookup("usage_feed", CUSTOMER_KEYS, "observed_at", columns)
    )


def point_in_time_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the tariff in effect for its plan and market at the observation time."""
    columns = ("valid_from", "list_price", "promo_name")
    return _lookup_snapshot_features(
        spark,
        data_dir,
        Lookup("tariff_history", PLAN_MARKET_KEYS, "observed_at", columns),
    )


def point_in_time_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the usage loaded by its observation time, and flag rows affected by late-arriving data."""
    snapshots = telco.read(spark, data_dir, "subscriber_snapshots").select(
        "snapshot_id", *CUSTOMER_KEYS, "observed_at"
    )
    feed = telco.feature_table(spark, data_dir, "usage_feed")
    final_id = F.col("final.usage_id")
    known_id = F.col("known.usage_id")
    return lookup_final_and_known(
        snapshots,
        Lookup(feed.name, CUSTOMER_KEYS, "observed_at"),
        feed,
        arrival="loaded_at",
    ).select(
        "snapshot_id",
        final_id.alias("final_usage_id"),
        known_id.alias("known_usage_id"),
        *(f"known.{name}" for name in USAGE_FEATURES),
        (~final_id.eqNullSafe(known_id)).alias("differs"),
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the labelled snapshots to all five feature tables as of each observation time."""
    lookups = (*telco.CUSTOMER_LOOKUPS, *telco.PLAN_LOOKUPS)
    join_keys = (*CUSTOMER_KEYS, *PLAN_MARKET_KEYS, "observed_at")
    snapshots = telco.labelled_snapshots(spark, data_dir).select(
        "snapshot_id", "cancelled", *telco.BASE_FEATURES, *join_keys
    )
    return add_features(
        snapshots, lookups, telco.feature_tables(spark, data_dir, lookups)
    ).drop(*join_keys)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly snapshot match counts and feature staleness for the billing and usage lookups."""
    snapshots = telco.read(spark, data_dir, "subscriber_snapshots").select(
        "snapshot_id", *CUSTOMER_KEYS, "observed_at"
    )
    tables = [
        telco.feature_table(spark, data_dir, name)
        for name in ("billing_features", "usage_feed")
    ]
    coverage = monthly_coverage(
        snapshots, CUSTOMER_KEYS, "observed_at", tables, STALE_HOURS
    )
    return coverage.withColumnRenamed("row_count", "snapshot_count")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's profile, latest bill and latest usage, for scoring the full customer base."""
    return get_latest_features(
        list(telco.feature_tables(spark, data_dir, telco.CUSTOMER_LOOKUPS).values())
    )


def _lookup_snapshot_features(
    spark: SparkSession, data_dir: str, lookup: Lookup, show: Sequence[str] = ()
) -> DataFrame:
    join_keys = [*lookup.keys, *([lookup.time] if lookup.time else [])]
    snapshots = telco.read(spark, data_dir, "subscriber_snapshots").select(
        "snapshot_id", *join_keys
    )
    enriched = add_features(
        snapshots, [lookup], telco.feature_tables(spark, data_dir, [lookup])
    )
    return enriched.drop(*(name for name in join_keys if name not in show))
