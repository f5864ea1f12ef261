"""Telco table, feature, topic and standard model definitions shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.classifier import Target
from holdfast.models.forest import ForestSettings
from holdfast.models.scoring import ScoringSettings
from holdfast.models.store import STAGING, ModelStore
from holdfast.models.training import TrainingSettings, train
from holdfast.operators.columns import filter_labelled_rows
from holdfast.operators.feature_tables import FeatureTable
from holdfast.operators.lookups import Lookup, add_features
from holdfast.operators.splits import SplitSettings
from holdfast.sources.configured import FileSource
from holdfast.sources.feature_store import FeatureStore
from holdfast.streaming.payloads import Payload

BASE_FEATURES = (
    "tenure_months",
    "contract_type",
    "monthly_charge",
    "total_charges",
    "payment_method",
    "support_calls",
    "paperless",
    "legacy_rating",
    "cohort_start",
)
USAGE_FEATURES = ("data_gb", "voice_minutes", "dropped_calls", "network_type")

CANCELLATION = Target(["snapshot_id"], BASE_FEATURES, "cancelled")
OUTCOME = Target(["snapshot_id"], BASE_FEATURES, "outcome")
CLASSES = {
    "cancelled": (0, 1),
    "outcome": ("disconnected", "downgraded", "ported_out", "stayed"),
}

# The standard model: a 25% test split and a random forest of 100 shallow trees.
SPLIT = SplitSettings(test_size=0.25, random_state=42)
FOREST = ForestSettings(
    n_estimators=100,
    max_depth=4,
    min_samples_leaf=1,
    max_features="auto",
    random_state=42,
)
MODEL_NAME = "cancellation"
RETRAINING_DATES = (date(2024, 10, 1), date(2025, 1, 1))

CUSTOMER_KEYS = ("customer_id",)
PLAN_MARKET_KEYS = ("plan_code", "market_code")
FEATURE_TABLES = {
    "customer_profiles": {
        "primary_keys": CUSTOMER_KEYS,
        "description": "Who the customer is",
    },
    "plan_markets": {
        "primary_keys": PLAN_MARKET_KEYS,
        "description": "Each plan's family and coverage per market",
    },
    "tariff_history": {
        "primary_keys": PLAN_MARKET_KEYS,
        "timestamp_key": "valid_from",
        "description": "Prices over time",
    },
    "billing_features": {
        "primary_keys": CUSTOMER_KEYS,
        "timestamp_key": "billed_at",
        "description": "Monthly bills",
    },
    "usage_feed": {
        "primary_keys": CUSTOMER_KEYS,
        "timestamp_key": "measured_at",
        "tie_breakers": ("loaded_at", "usage_id"),
        "description": "Usage readings; a later load corrects an earlier one",
    },
}
CUSTOMER_LOOKUPS = (
    Lookup("customer_profiles", CUSTOMER_KEYS),
    Lookup("billing_features", CUSTOMER_KEYS, "observed_at"),
    Lookup("usage_feed", CUSTOMER_KEYS, "observed_at"),
)
PLAN_LOOKUPS = (
    Lookup("plan_markets", PLAN_MARKET_KEYS),
    Lookup("tariff_history", PLAN_MARKET_KEYS, "observed_at"),
)

_REQUEST_FIELDS = (
    "request_id bigint not null, customer_id bigint, requested_at timestamp_ntz, plan_code string, "
    "market_code string, tenure_months int, contract_type string, monthly_charge decimal(11,2), "
    "total_charges double, payment_method string, support_calls smallint, paperless boolean, "
    "legacy_rating double, cohort_start date"
)
_USAGE_FIELDS = (
    "customer_id bigint not null, measured_at timestamp_ntz not null, "
    "data_gb double, voice_minutes int, dropped_calls int, network_type string"
)
SCORE_REQUESTS = Payload("score-requests", _REQUEST_FIELDS)
USAGE_UPDATES = Payload("usage-updates", _USAGE_FIELDS)
TOPICS = (SCORE_REQUESTS.topic, USAGE_UPDATES.topic)

REQUEST_FILE_SCHEMA = f"{_REQUEST_FIELDS}, handset_model string"
RISK_SCORE_SCHEMA = (
    "model_name string, scored_at timestamp_ntz, cancelled int, score double"
)
EXPORT_SCHEMA = (
    "snapshot_id bigint not null, customer_id bigint, observed_at timestamp_ntz, tenure_months int, "
    "monthly_charge decimal(11,2), contract_type string, payment_method string, cancelled int"
)


def path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, table_name))


def labelled_snapshots(
    spark: SparkSession, data_dir: str, label_col: str = "cancelled"
) -> DataFrame:
    """Return the subscriber snapshots that have a known label."""
    return filter_labelled_rows(
        read(spark, data_dir, "subscriber_snapshots"), label_col, CLASSES[label_col]
    )


def distinct_requests(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Return deduplicated scoring requests. Retries are exact duplicate rows."""
    return (
        read(spark, data_dir, "scoring_requests")
        .select("request_id", *feature_cols)
        .distinct()
    )


def feature_table(spark: SparkSession, data_dir: str, table_name: str) -> FeatureTable:
    return FeatureTable(
        table_name, read(spark, data_dir, table_name), **FEATURE_TABLES[table_name]
    )


def feature_tables(
    spark: SparkSession, data_dir: str, lookups: Sequence[Lookup]
) -> dict[str, FeatureTable]:
    return {
        lookup.table: feature_table(spark, data_dir, lookup.table) for lookup in lookups
    }


def with_segment(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the customer's ``segment`` to each row, or null if it is unknown."""
    lookups = [Lookup("customer_profiles", CUSTOMER_KEYS, columns=["segment"])]
    return add_features(df, lookups, feature_tables(df.sparkSession, data_dir, lookups))


def feature_store(spark: SparkSession, work_dir: str) -> FeatureStore:
    """Return a feature store scoped to ``work_dir``, so that separate runs never share tables."""
    return FeatureStore(spark, f"{work_dir}/features")


def model_store(spark: SparkSession, work_dir: str) -> ModelStore:
    return ModelStore(spark, f"{work_dir}/store")


def standard_training_settings(
    data_dir: str, work_dir: str, before: date | None = None
) -> TrainingSettings:
    """Return the standard cancellation model's settings, optionally limited to snapshots before a cutoff date."""
    cutoff_filter = f"observed_at < TIMESTAMP_NTZ '{before}'" if before else None
    return TrainingSettings(
        source=FileSource(path(data_dir, "subscriber_snapshots"), where=cutoff_filter),
        keys=CANCELLATION.keys,
        features=CANCELLATION.features,
        label=CANCELLATION.label,
        classes=CLASSES[CANCELLATION.label],
        split=SPLIT,
        forest=FOREST,
        store=f"{work_dir}/store",
        model_name=MODEL_NAME,
        tags={"cutoff": str(before)} if before else {},
    )


def register_customer_tables(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Register the customer tables in the feature store without copying data, and return its database."""
    store = feature_store(spark, work_dir)
    for name, table in feature_tables(spark, data_dir, CUSTOMER_LOOKUPS).items():
        store.register(table, path(data_dir, name))
    return store.database


def prepare_training_with_lookups(
    spark: SparkSession, data_dir: str, work_dir: str
) -> TrainingSettings:
    """Register the customer tables and return training settings with feature lookups against them."""
    return replace(
        standard_training_settings(data_dir, work_dir),
        lookups=CUSTOMER_LOOKUPS,
        feature_database=register_customer_tables(spark, data_dir, work_dir),
        model_name=f"{MODEL_NAME}-with-lookups",
    )


def ensure_staged_model(
    spark: SparkSession, settings: TrainingSettings, carry: Sequence[str] = ()
) -> ScoringSettings:
    """Return request scoring settings for the model's Staging version, training one first if none exists."""
    if not any(
        version.stage == STAGING
        for version in ModelStore(spark, settings.store).versions(settings.model_name)
    ):
        train(spark, settings)
    return ScoringSettings(
        settings.store,
        settings.model_name,
        ["request_id"],
        time="requested_at",
        carry=carry,
    )
