"""Jobs that select, split, impute and encode model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.missing import as_category, as_number
from holdfast.functions.reshape import union_by_name
from holdfast.models.training import store_input_example
from holdfast.operators import profiles, sketches, splits
from holdfast.operators.columns import (
    PrepSettings,
    FeatureRoles,
    feature_columns,
    prepare,
)
from holdfast.operators.lookups import add_features
from holdfast.operators.preparation import (
    Preparation,
    fit_category_index,
    learn_medians,
)
from holdfast.plans import telco
from holdfast.plans.telco import BASE_FEATURES, CANCELLATION
from holdfast.settings import public_settings
from holdfast.sources.files import Folder
from holdfast.workspace import run_in_parallel, materialize, new_folder, small_table

# Snapshot columns that must never be used as features: keys, timestamps and the other label.
NON_FEATURE_COLUMNS = ("snapshot_id", "customer_id", "observed_at", "outcome")
PREPARED_COLUMNS = PrepSettings(
    [
        "snapshot_id",
        "tenure_months",
        "contract_type",
        "monthly_charge",
        "total_charges",
        "payment_method",
        "support_calls",
        "paperless",
        "cancelled",
    ]
)
WIDE_FEATURES = (
    "tenure_months",
    "monthly_charge",
    "support_calls",
    "plan_code",
    "market_code",
    "handset_model",
)
MATRIX_OWN_FEATURES = ("tenure_months", "monthly_charge", "contract_type")
MATRIX_CUTOFF = date(2024, 10, 1)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the configured snapshot columns, keeping rows with missing values."""
    return prepare(
        telco.read(spark, data_dir, "subscriber_snapshots"),
        replace(PREPARED_COLUMNS, drop_missing=False),
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the configured snapshot columns and drop rows with a missing value in any of them."""
    return prepare(
        telco.read(spark, data_dir, "subscriber_snapshots"), PREPARED_COLUMNS
    )


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, candidate features and label from the labelled snapshots."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    return snapshots.select("snapshot_id", *_candidate_features(snapshots), "cancelled")


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the labelled snapshots' numeric features as model inputs: doubles, with NaN converted to null."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    numeric_cols = FeatureRoles.of(
        snapshots.schema, _candidate_features(snapshots)
    ).numeric
    return snapshots.select(
        "snapshot_id", *(as_number(name).alias(name) for name in numeric_cols)
    )


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the labelled snapshots' categorical features, including dates, as string model inputs."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    categorical_cols = FeatureRoles.of(
        snapshots.schema, _candidate_features(snapshots)
    ).categorical
    return snapshots.select(
        "snapshot_id", *(as_category(name).alias(name) for name in categorical_cols)
    )


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature role and missing value frequency of each candidate snapshot column."""
    snapshots = telco.read(spark, data_dir, "subscriber_snapshots")
    return profiles.profile_feature_roles(snapshots, _candidate_features(snapshots))


def input_example(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the first five labelled snapshots, raw and without their label, as a model input example."""
    store = telco.model_store(spark, work_dir or new_folder(spark, "input-example"))
    run = store.start_run("input-example", public_settings(CANCELLATION))
    store_input_example(run, telco.labelled_snapshots(spark, data_dir), CANCELLATION)
    return run.table("input_example")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% of the labelled snapshots, preserving the cancellation rate."""
    snapshots = telco.labelled_snapshots(spark, data_dir).select(
        "snapshot_id", "cancelled"
    )
    return splits.stratified_split(snapshots, ["snapshot_id"], "cancelled", telco.SPLIT)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 25% of each class, with split assignments that stay stable as the table grows."""
    snapshots = telco.labelled_snapshots(spark, data_dir).select(
        "snapshot_id", "cancelled"
    )
    return splits.stable_split(snapshots, ["snapshot_id"], telco.SPLIT)


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test rows per outcome for test sizes of 25% and exactly 100 rows."""
    snapshots = telco.labelled_snapshots(spark, data_dir, "outcome")

    def split_and_count(test_size: float | int) -> DataFrame:
        split_df = splits.stratified_split(
            snapshots,
            ["snapshot_id"],
            "outcome",
            replace(telco.SPLIT, test_size=test_size),
        )
        return splits.count_rows_by_split(split_df, ["outcome"]).select(
            F.lit(str(test_size)).alias("test_size"), "*"
        )

    return union_by_name(
        run_in_parallel(spark, [partial(split_and_count, size) for size in (0.25, 100)])
    )


def fit_medians(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute and save the exact median of each numeric base feature."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    medians = learn_medians(
        snapshots, FeatureRoles.of(snapshots.schema, BASE_FEATURES).numeric
    )
    records = [
        (name, median.value_count, median.value) for name, median in medians.items()
    ]
    medians_df = small_table(
        spark, records, "feature string, value_count bigint, median double"
    )
    return materialize(
        medians_df, f"{work_dir or new_folder(spark, 'preparation')}/medians"
    )


def fit_categories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save the sorted category index for the categorical base features and the handset model."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    features = [
        *FeatureRoles.of(snapshots.schema, BASE_FEATURES).categorical,
        "handset_model",
    ]
    return fit_category_index(
        snapshots,
        features,
        path=f"{work_dir or new_folder(spark, 'preparation')}/categories",
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the requests with the medians of the labelled snapshots."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    features = FeatureRoles.of(snapshots.schema, BASE_FEATURES).numeric
    preprocessor = Preparation.fit(snapshots, features)
    requests = telco.distinct_requests(spark, data_dir, features)
    return requests.select(
        "request_id", *(preprocessor.filled(name).alias(name) for name in features)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the requests' categorical features using the categories of the labelled snapshots."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    features = FeatureRoles.of(snapshots.schema, BASE_FEATURES).categorical
    preprocessor = Preparation.fit(snapshots, features)
    encoded = preprocessor.encode(telco.distinct_requests(spark, data_dir, features))
    return encoded.select(
        "request_id",
        *(preprocessor.one_hot(name).alias(f"{name}_slots") for name in features),
    )


def assemble_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assemble each request's feature vector: imputed numeric features, then one-hot encoded categories."""
    preprocessor = _fit_and_store(
        telco.labelled_snapshots(spark, data_dir), BASE_FEATURES, work_dir
    )
    encoded = preprocessor.encode(
        telco.distinct_requests(spark, data_dir, BASE_FEATURES)
    )
    return encoded.select(
        "request_id",
        preprocessor.unless_infinite(preprocessor.dense_vector()).alias("features"),
    )


def assemble_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the requests as sparse vectors, including the high-cardinality handset model feature."""
    preprocessor = Preparation.fit(
        telco.labelled_snapshots(spark, data_dir), WIDE_FEATURES
    )
    encoded = preprocessor.encode(
        telco.distinct_requests(spark, data_dir, WIDE_FEATURES)
    )
    return encoded.withColumn("entries", preprocessor.sparse_vector()).select(
        "request_id",
        F.lit(preprocessor.width).alias("width"),
        F.col("entries.slot").alias("slots"),
        F.col("entries.value").alias("slot_values"),
    )


def training_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Vectorise all labelled snapshots and their customer features, fitting preprocessing on pre-cutoff rows only."""
    is_training = F.coalesce(
        F.col("observed_at").cast("date") < MATRIX_CUTOFF, F.lit(False)
    ).alias("is_training")
    snapshots = telco.labelled_snapshots(spark, data_dir).select(
        "snapshot_id",
        "cancelled",
        is_training,
        "customer_id",
        "observed_at",
        *MATRIX_OWN_FEATURES,
    )
    tables = telco.feature_tables(spark, data_dir, telco.CUSTOMER_LOOKUPS)
    enriched = materialize(
        add_features(snapshots, telco.CUSTOMER_LOOKUPS, tables).drop(
            "customer_id", "observed_at"
        )
    )
    features = feature_columns(
        enriched.schema, "cancelled", ignore=["snapshot_id", "is_training"]
    )
    preprocessor = _fit_and_store(enriched.filter("is_training"), features, work_dir)
    vector = preprocessor.dense_vector().alias("features")
    return preprocessor.encode(enriched).select(
        "snapshot_id", "cancelled", "is_training", vector
    )


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, compare missing values in training and scoring data, and count requests not covered by training."""
    features = (*BASE_FEATURES, "handset_model")
    requests = telco.distinct_requests(spark, data_dir, features)
    return profiles.profile_scoring_inputs(
        telco.labelled_snapshots(spark, data_dir), requests, features
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians for imputing the numeric features of the two largest feature tables."""
    estimates = []
    for name in ("usage_feed", "billing_features"):
        table = telco.feature_table(spark, data_dir, name)
        estimates.append(
            sketches.estimate_medians(
                table.rows, FeatureRoles.of(table.rows.schema, table.features).numeric
            )
        )
    return union_by_name(estimates)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-hot encoding width of each categorical column in the labelled snapshots."""
    snapshots = telco.labelled_snapshots(spark, data_dir)
    return sketches.estimate_slots(
        snapshots,
        FeatureRoles.of(snapshots.schema, _candidate_features(snapshots)).categorical,
    )


def _candidate_features(snapshots: DataFrame) -> list[str]:
    return feature_columns(snapshots.schema, "cancelled", NON_FEATURE_COLUMNS)


def _fit_and_store(
    train_df: DataFrame, features: Sequence[str], work_dir: str | None
) -> Preparation:
    spark = train_df.sparkSession
    preprocessor = Preparation.fit(train_df, features)
    preprocessor.save(Folder(spark, work_dir or new_folder(spark, "preparation")))
    return preprocessor
