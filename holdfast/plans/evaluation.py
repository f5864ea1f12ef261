"""Jobs that evaluate logged model scores. Rows with invalid labels or scores are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import (
    is_probability,
    is_valid_binary,
    is_valid_multiclass,
    is_valid_multilabel,
)
from holdfast.operators import class_metrics, ranking_metrics, sketches
from holdfast.operators.class_metrics import ConfusionMatrix
from holdfast.operators.ordering import latest_per_key
from holdfast.operators.ranking_metrics import RankedScores
from holdfast.operators.splits import SPLIT, TEST, TRAINING, side
from holdfast.plans import telco
from holdfast.sources.formats import overwrite_folder
from holdfast.workspace import new_folder

MODEL = ("model_name",)
CHAMPION = "champion"
OUTCOME_COUNT = 4
ADDON_COUNT = 5


def metrics_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one row per cancellation model with its training and test metrics side by side."""
    scores = _read_risk_scores(spark, data_dir).filter(
        F.col(SPLIT).isin(TRAINING, TEST)
    )
    split_metrics = RankedScores.of(
        scores, [*MODEL, SPLIT], "cancelled", "score"
    ).report()
    report = class_metrics.pivot_metrics_by_split(
        split_metrics, MODEL, SPLIT, [TRAINING, TEST]
    )
    return overwrite_folder(
        report, f"{work_dir or new_folder(spark, 'evaluation')}/metrics_report"
    )


def roc_auc_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each cancellation model."""
    return _ranked_risk_scores(spark, data_dir).auc()


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cancellation model's AUC, standard error and 95% confidence interval, to tell gains from noise."""
    return _ranked_risk_scores(spark, data_dir).auc_interval()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve points for each cancellation model."""
    return _ranked_risk_scores(spark, data_dir).roc_curve()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve points for each cancellation model."""
    return _ranked_risk_scores(spark, data_dir).precision_recall_curve()


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's captured cancellations and score calibration by risk decile."""
    return (
        _ranked_risk_scores(spark, data_dir)
        .gains()
        .withColumnRenamed("positive_rate", "cancel_rate")
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best F1 threshold on the training set and evaluate it on the test set."""
    scores = _read_risk_scores(spark, data_dir).filter(
        F.col(SPLIT).isin(TRAINING, TEST)
    )
    return ranking_metrics.best_f1_threshold(
        scores, MODEL, "cancelled", "score", F.col(SPLIT) == TRAINING
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each challenger model with the champion on the test cases that both scored."""
    test_scores = side(_read_risk_scores(spark, data_dir), TEST)
    return ranking_metrics.compare_with_champion(
        test_scores, "case_id", "model_name", "cancelled", "score", CHAMPION
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by customer segment to find where it underperforms."""
    scores = _read_risk_scores(spark, data_dir).select(
        *MODEL, "customer_id", "cancelled", "score"
    )
    group_cols = [*MODEL, "segment"]
    ranked = RankedScores.of(
        telco.with_segment(scores, data_dir),
        group_cols,
        "cancelled",
        "score",
        read_once=True,
    )
    return ranked.report().select(
        *group_cols,
        F.col("count").alias("row_count"),
        "positives",
        "mean_score",
        "accuracy_score",
        "roc_auc_score",
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of customers in each segment by their latest risk score from the champion model."""
    scores = (
        telco.read(spark, data_dir, "risk_scores")
        .filter((F.col("model_name") == CHAMPION) & is_probability(F.col("score")))
        .filter(F.col("customer_id").isNotNull() & F.col("scored_at").isNotNull())
        .select("customer_id", "scored_at", "case_id", "score")
    )
    segments = telco.read(spark, data_dir, "customer_profiles").select(
        "customer_id", "segment"
    )
    customers = latest_per_key(scores, ["customer_id"], ["scored_at", "case_id"]).join(
        segments, "customer_id", "left"
    )
    top_decile = ranking_metrics.top_fraction_per_group(
        customers.drop("case_id"), ["segment"], "score", "customer_id", one_in=10
    )
    return top_decile.select(
        "customer_id", "segment", F.col("rank").alias("risk_rank"), "score", "scored_at"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cancellation model's monthly and overall AUC using sketches."""
    month = F.date_format(F.col("scored_at").cast("date"), "yyyy-MM")
    return sketches.auc_by_period(
        _read_risk_scores(spark, data_dir), MODEL, month, "cancelled", "score"
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each cancellation model's ROC curve with 101 points, so it can be plotted at any data size."""
    return sketches.roc_by_percent(
        _read_risk_scores(spark, data_dir), MODEL, "cancelled", "score"
    )


def roc_auc_ovo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted one-vs-one AUC for each outcome model."""
    return ranking_metrics.one_vs_one_auc(
        _read_outcome_scores(spark, data_dir),
        MODEL,
        "true_class",
        "scores",
        OUTCOME_COUNT,
    )


def roc_auc_multilabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each add-on model's AUC per add-on, and the mean weighted by how often each add-on is dropped."""
    is_valid = is_valid_multilabel(F.col("dropped_flags"), F.col("scores"), ADDON_COUNT)
    scores = telco.read(spark, data_dir, "addon_scores").filter(is_valid)
    return ranking_metrics.multilabel_auc(scores, MODEL, "dropped_flags", "scores")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome model's accuracy and count the invalid rows that were skipped."""
    scores = telco.read(spark, data_dir, "outcome_scores")
    return class_metrics.accuracy(
        scores, MODEL, "true_class", "scores", _is_valid_outcome()
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome model's log loss, the mean negative log probability of the true class."""
    return class_metrics.log_loss(
        _read_outcome_scores(spark, data_dir), MODEL, "true_class", "scores"
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and support-weighted precision, recall and F1 for each outcome model."""
    return _outcome_confusion_matrix(spark, data_dir).per_class()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome model's confusion matrix, including zero-count cells."""
    return _outcome_confusion_matrix(spark, data_dir).matrix()


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return telco.read(spark, data_dir, "risk_scores").filter(
        is_valid_binary(F.col("cancelled"), F.col("score"))
    )


def _ranked_risk_scores(spark: SparkSession, data_dir: str) -> RankedScores:
    return RankedScores.of(
        _read_risk_scores(spark, data_dir), MODEL, "cancelled", "score"
    )


def _is_valid_outcome() -> Column:
    return is_valid_multiclass(F.col("true_class"), F.col("scores"), OUTCOME_COUNT)


def _read_outcome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return telco.read(spark, data_dir, "outcome_scores").filter(_is_valid_outcome())


def _outcome_confusion_matrix(spark: SparkSession, data_dir: str) -> ConfusionMatrix:
    return ConfusionMatrix.of(
        _read_outcome_scores(spark, data_dir),
        MODEL,
        "true_class",
        "scores",
        OUTCOME_COUNT,
    )
