"""Model lifecycle jobs: feature publishing, model promotion and feature drift monitoring."""

from __future__ import annotations

from dataclasses import astuple, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.missing import all_not_null
from holdfast.models.packed import shared_draws
from holdfast.models.promotion import promote_on_gain
from holdfast.models.scoring import ScoringSettings, score_table
from holdfast.models.store import PRODUCTION
from holdfast.models.training import train
from holdfast.operators.drift import population_stability
from holdfast.operators.lookups import add_features
from holdfast.operators.ordering import latest_per_key
from holdfast.plans import telco
from holdfast.workspace import new_folder, small_table

FIRST_CUTOFF = date(2024, 7, 1)
SECOND_CUTOFF = date(2024, 10, 1)
PUBLICATION_DAY = date(2025, 1, 1)
SCORING_DAY = date(2025, 2, 1)
REPORTED_COLUMNS = (
    "snapshot_id",
    "credit_score",
    "billed_at",
    "days_overdue",
    "usage_id",
    "dropped_calls",
)


def promote_if_better(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Promote a baseline model to Production, then evaluate two challengers in turn, with and without feature lookups.

    Each comparison uses an out-of-time holdout: snapshots later than the training data of all three models.
    """
    work_dir = work_dir or new_folder(spark, "promotion")
    store = telco.model_store(spark, work_dir)
    if store.versions(telco.MODEL_NAME):
        raise ValueError(
            f"the store in {work_dir} already has versions of {telco.MODEL_NAME}"
        )
    train(
        spark, telco.standard_training_settings(data_dir, work_dir, before=FIRST_CUTOFF)
    )
    store.move(telco.MODEL_NAME, 1, PRODUCTION)

    settings = telco.standard_training_settings(
        data_dir, work_dir, before=SECOND_CUTOFF
    )
    database = telco.register_customer_tables(spark, data_dir, work_dir)
    holdout = telco.read(spark, data_dir, "subscriber_snapshots").filter(
        F.col("observed_at") >= _midnight(SECOND_CUTOFF)
    )
    comparisons = []
    with shared_draws(spark):
        for challenger in (
            replace(
                settings, lookups=telco.CUSTOMER_LOOKUPS, feature_database=database
            ),
            settings,
        ):
            train(spark, challenger)
            comparisons.append(
                astuple(
                    promote_on_gain(
                        holdout, settings.keys, settings.store, telco.MODEL_NAME
                    )
                )
            )
    schema = (
        "version int, production_version int, compared_count bigint, positives bigint, "
        "staging_auc double, production_auc double, std_error double, promoted boolean"
    )
    return small_table(spark, comparisons, schema)


def publish_train_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the customer feature tables, train on them, append newer records, and score every customer.

    The four ``STEPS`` share state only through files in ``work_dir``, so each can run in a separate process.
    """
    work_dir = work_dir or new_folder(spark, "customer-base")
    *_, predictions = [step(spark, data_dir, work_dir) for step in STEPS.values()]
    return predictions


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the snapshots and the requests for each base and lookup feature."""
    tables = telco.feature_tables(spark, data_dir, telco.CUSTOMER_LOOKUPS)
    base_cols = ["customer_id", *telco.BASE_FEATURES]
    snapshots = telco.labelled_snapshots(spark, data_dir).select(
        "snapshot_id", "observed_at", *base_cols, F.lit(False)
    )
    requests = telco.distinct_requests(
        spark, data_dir, ["requested_at", *base_cols]
    ).select("*", F.lit(True))
    # Union before the lookups so the feature tables are shuffled only once.
    combined = snapshots.union(requests).toDF("id", "observed_at", *base_cols, "is_new")
    enriched = add_features(combined, telco.CUSTOMER_LOOKUPS, tables)
    features = [
        *telco.BASE_FEATURES,
        *(name for table in tables.values() for name in table.features),
    ]
    return population_stability(enriched, F.col("is_new"), features)


def _publish_feature_tables(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    store = telco.feature_store(spark, work_dir)
    for table in telco.feature_tables(spark, data_dir, telco.CUSTOMER_LOOKUPS).values():
        if time_col := table.timestamp_key:
            table = replace(
                table,
                rows=table.rows.filter(
                    F.isnull(time_col) | (F.col(time_col) < _midnight(PUBLICATION_DAY))
                ),
            )
        publish = store.publish_feed if table.tie_breakers else store.publish
        publish(table)


def _train_model(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    database = telco.feature_store(spark, work_dir).database
    settings = telco.standard_training_settings(data_dir, work_dir)
    train(
        spark,
        replace(settings, lookups=telco.CUSTOMER_LOOKUPS, feature_database=database),
    )


def _extend_feature_tables(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    store = telco.feature_store(spark, work_dir)
    for name, table in dict(store).items():
        if time_col := table.timestamp_key:
            store.extend(
                name,
                telco.read(spark, data_dir, name).filter(
                    F.col(time_col) >= _midnight(PUBLICATION_DAY)
                ),
            )


def _score(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    order_cols = ["observed_at", "snapshot_id"]
    snapshots = telco.read(spark, data_dir, "subscriber_snapshots").filter(
        all_not_null([*telco.CUSTOMER_KEYS, *order_cols])
    )
    latest = latest_per_key(
        snapshots.select(*telco.CUSTOMER_KEYS, *order_cols, *telco.BASE_FEATURES),
        telco.CUSTOMER_KEYS,
        order_cols,
    )
    settings = ScoringSettings(
        f"{work_dir}/store",
        telco.MODEL_NAME,
        telco.CUSTOMER_KEYS,
        carry=REPORTED_COLUMNS,
    )
    scoring_df = latest.withColumn("observed_at", _midnight(SCORING_DAY))
    return score_table(scoring_df, settings, f"{work_dir}/predictions").drop(
        "model_version"
    )


def _midnight(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


STEPS = {
    "publish": _publish_feature_tables,
    "train": _train_model,
    "extend": _extend_feature_tables,
    "score": _score,
}
