"""Training, evaluation, tuning and feature selection jobs for the cancellation and outcome models."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.reshape import union_by_name
from holdfast.models import importance, validation
from holdfast.models.classifier import Classifier
from holdfast.models.exact_tree import fit_exact_tree
from holdfast.models.explanation import build_node_table
from holdfast.models.segments import fit_per_segment
from holdfast.models.store import ModelStore
from holdfast.models.training import train
from holdfast.operators.splits import SPLIT, TEST, TRAINING, side, stratified_split
from holdfast.plans import telco
from holdfast.plans.telco import CANCELLATION, FOREST
from holdfast.settings import public_settings
from holdfast.workspace import new_folder, temporary_steps

TUNING_GRID = {"depths": (2, 4, 8), "leaf_sizes": (1, 20)}
BACKTEST_QUARTERS = tuple(
    pairwise([date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1)])
)
EXPORTED_FOREST = replace(
    FOREST, criterion="entropy", bootstrap=False, min_impurity_decrease=0.0001
)
READABLE_FEATURES = (
    "tenure_months",
    "monthly_charge",
    "total_charges",
    "support_calls",
)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and stage the standard cancellation model, and return its training and test metrics."""
    return train(
        spark,
        telco.standard_training_settings(
            data_dir, work_dir or new_folder(spark, "training")
        ),
    ).table("metrics")


def train_with_feature_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the cancellation model with customer profiles and point-in-time billing and usage features."""
    run = train(
        spark,
        telco.prepare_training_with_lookups(
            spark, data_dir, work_dir or new_folder(spark, "training")
        ),
    )
    match_counts = zip(
        ("profile_matches", "billing_matches", "usage_matches"),
        run.table("lookup_matches").first(),
    )
    metrics_df = run.table("metrics")
    count_cols = metrics_df.columns[:2]
    score_cols = metrics_df.columns[2:]
    return metrics_df.select(
        *count_cols,
        *(F.lit(count).cast("bigint").alias(name) for name, count in match_counts),
        *score_cols,
    )


def train_multiclass_outcome(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and stage a four-class model by running the standard training job on the ``outcome`` label."""
    base_settings = telco.standard_training_settings(
        data_dir, work_dir or new_folder(spark, "training")
    )
    run = train(
        spark,
        replace(
            base_settings,
            label="outcome",
            classes=telco.CLASSES["outcome"],
            model_name="outcome",
        ),
    )
    return run.table("metrics").select(
        F.lit(len(run.classes())).alias("class_count"), "*"
    )


def retrain_and_register(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain on the snapshots before each cutoff date, and list the registered model versions."""
    work_dir = work_dir or new_folder(spark, "retraining")
    for cutoff in telco.RETRAINING_DATES:
        train(
            spark, telco.standard_training_settings(data_dir, work_dir, before=cutoff)
        )

    store = _model_store(spark, work_dir)
    version_dfs = []
    for version in store.versions(telco.MODEL_NAME):
        run = store.run(version.run_id)
        version_dfs.append(
            run.table("metrics").select(
                F.lit(version.version).alias("version"),
                F.lit(run.settings()["tags"].get("cutoff"))
                .cast("date")
                .alias("cutoff"),
                F.lit(version.stage).alias("stage"),
                "train_count",
                "test_count",
                "test_roc_auc_score",
            )
        )
    return union_by_name(version_dfs)


def fit_random_forest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on all labelled snapshots, save it, and return a summary of each tree."""
    model = Classifier.fit(
        telco.labelled_snapshots(spark, data_dir), CANCELLATION, FOREST
    )
    _model_store(spark, work_dir).start_run(
        "forest", public_settings(FOREST)
    ).save_model(model)
    return model.describe_trees()


def export_forest_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a four-class outcome forest (entropy criterion, no bootstrap), and return one row per node."""
    run = _model_store(spark, work_dir).start_run(
        "outcome-forest", public_settings(EXPORTED_FOREST)
    )
    with temporary_steps(spark):
        labelled_df = telco.labelled_snapshots(spark, data_dir, "outcome")
        run.save_model(Classifier.fit(labelled_df, telco.OUTCOME, EXPORTED_FOREST))
    return build_node_table(run)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each base feature in a forest fitted on all labelled snapshots."""
    with temporary_steps(spark):
        return Classifier.fit(
            telco.labelled_snapshots(spark, data_dir), CANCELLATION, FOREST
        ).describe_features()


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's probability and prediction for every training and test row."""
    split_df = _split_snapshots(spark, data_dir)
    model = Classifier.fit(side(split_df, TRAINING), CANCELLATION, FOREST)
    return model.score(split_df).select(
        "snapshot_id", "cancelled", SPLIT, "probability", "prediction"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the standard model's test AUC when each feature is permuted in turn."""
    split_df = _split_snapshots(spark, data_dir)
    model = Classifier.fit(side(split_df, TRAINING), CANCELLATION, FOREST)
    return importance.shuffle_importance(
        model, side(split_df, TEST), CANCELLATION, seed=7
    )


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the nine base features to four by backward elimination, and report the AUC at each step."""
    split_df = _split_snapshots(spark, data_dir)
    return importance.backward_elimination(
        side(split_df, TRAINING), side(split_df, TEST), CANCELLATION, FOREST, keep=4
    )


def grow_single_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact-split decision tree on four numeric features as an interpretable cancellation model."""
    return fit_exact_tree(
        telco.labelled_snapshots(spark, data_dir),
        READABLE_FEATURES,
        "cancelled",
        FOREST.max_depth,
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard model's performance and its variability with stratified 5-fold cross-validation."""
    labelled_df = telco.labelled_snapshots(spark, data_dir)
    with temporary_steps(spark):
        return validation.cross_validate(
            labelled_df, CANCELLATION, FOREST, folds=5, seed=telco.SPLIT.random_state
        )


def tune_forest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid search the forest's depth and leaf size on a validation set, then test and save the best model."""
    run = _model_store(spark, work_dir).start_run(
        "tuning", {"forest": public_settings(FOREST), **TUNING_GRID}
    )
    labelled_df = telco.labelled_snapshots(spark, data_dir)
    with temporary_steps(spark):
        return validation.tune_hyperparameters(
            labelled_df, CANCELLATION, FOREST, telco.SPLIT, run=run, **TUNING_GRID
        )


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each quarter with a model trained only on earlier data."""
    labelled_df = telco.labelled_snapshots(spark, data_dir)
    with temporary_steps(spark):
        report_df = validation.backtest(
            labelled_df, CANCELLATION, FOREST, "observed_at", BACKTEST_QUARTERS
        )
    return report_df.withColumnRenamed("period_start", "quarter_start")


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests with and without balanced class weights to show the precision-recall trade-off."""
    return validation.compare_class_weighting(
        telco.labelled_snapshots(spark, data_dir), CANCELLATION, FOREST, telco.SPLIT
    )


def train_per_segment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, test and save a separate cancellation model for each customer segment with enough rows per class."""
    labelled_df = telco.labelled_snapshots(spark, data_dir).select(
        "customer_id", *CANCELLATION.columns
    )
    segmented_df = telco.with_segment(labelled_df, data_dir).drop("customer_id")
    store = _model_store(spark, work_dir)
    report_df = fit_per_segment(
        segmented_df,
        "segment",
        CANCELLATION,
        FOREST,
        telco.SPLIT,
        store,
        min_class_size=20,
    )
    return report_df.drop("run_id")


def _split_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = telco.labelled_snapshots(spark, data_dir).select(
        *CANCELLATION.columns
    )
    return stratified_split(
        labelled_df, CANCELLATION.keys, CANCELLATION.label, telco.SPLIT
    )


def _model_store(spark: SparkSession, work_dir: str | None) -> ModelStore:
    return telco.model_store(spark, work_dir or new_folder(spark, "training"))
