"""Evaluation metrics and curves for binary and multiclass classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.reshape import union_by_name
from holdfast.models.classifier import Classifier
from holdfast.models.forest import CLASS_NO, PROBABILITIES
from holdfast.operators.class_metrics import METRICS, ConfusionMatrix
from holdfast.operators.ranking_metrics import RankedScores, one_vs_one_auc
from holdfast.workspace import materialize


def evaluate(
    outcomes_df: DataFrame, group_column: str, class_count: int
) -> dict[str, Callable[[], DataFrame]]:
    """Compute ``Classifier.outcomes`` once and return builders for evaluation tables grouped by ``group_column``.

    The tables are ``metrics`` and ``confusion_matrix``, plus ``roc_curve`` and ``precision_recall_curve``
    for binary models. Each is computed lazily when its builder is called.
    """
    if class_count == 2:
        scores_df = outcomes_df.withColumn("score", F.get(PROBABILITIES, 1))
        ranked = RankedScores.of(
            scores_df, [group_column], CLASS_NO, "score", read_once=True
        )
        return {
            "metrics": ranked.report,
            "confusion_matrix": lambda: ranked.confusion().matrix(),
            "roc_curve": ranked.roc_curve,
            "precision_recall_curve": ranked.precision_recall_curve,
        }
    outcomes_df = materialize(outcomes_df)
    confusion = ConfusionMatrix.of(
        outcomes_df, [group_column], CLASS_NO, PROBABILITIES, class_count
    )
    auc_df = one_vs_one_auc(
        outcomes_df, [group_column], CLASS_NO, PROBABILITIES, class_count
    )
    return {
        "metrics": lambda: confusion.summary()
        .join(auc_df, group_column)
        .select(group_column, "count", *METRICS),
        "confusion_matrix": confusion.matrix,
    }


@dataclass(frozen=True)
class EvaluationMetrics:
    """A model's metrics on one dataset. ``positives`` and ``mean_score`` apply only to binary models."""

    row_count: int = 0
    positives: int | None = 0
    mean_score: float | None = None
    accuracy_score: float | None = None
    roc_auc_score: float | None = None


def evaluate_models(
    trials: Sequence[tuple[Classifier, DataFrame]],
) -> list[EvaluationMetrics]:
    """Evaluate several models with the same classes in one job, each on its own DataFrame."""
    if not trials:
        return []
    outcomes_df = union_by_name(
        model.outcomes(df, [F.lit(trial_index).alias("trial")])
        for trial_index, (model, df) in enumerate(trials)
    )
    metrics_df = evaluate(outcomes_df, "trial", len(trials[0][0].classes))["metrics"]()
    results = [EvaluationMetrics()] * len(trials)
    for row in metrics_df.withColumnRenamed("count", "row_count").collect():
        results[row.trial] = EvaluationMetrics(
            *(row.asDict().get(field.name) for field in fields(EvaluationMetrics))
        )
    return results
