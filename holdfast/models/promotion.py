"""Promote a Staging model only if its AUC on holdout data is better than the Production model's."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.scoring import Scorer, ScoringSettings
from holdfast.models.store import PRODUCTION, STAGING, ModelStore
from holdfast.operators.columns import filter_labelled_rows
from holdfast.operators.ranking_metrics import Z_95, paired_aucs
from holdfast.workspace import materialize, temporary_steps


@dataclass(frozen=True)
class ModelComparison:
    """The result of comparing the Staging and Production versions of a model.

    The AUCs and the standard error of their difference are None if a class has fewer than two rows.
    """

    version: int
    production_version: int
    compared_count: int
    positives: int
    staging_auc: float | None
    production_auc: float | None
    std_error: float | None
    promoted: bool


def promote_on_gain(
    rows: DataFrame,
    keys: Sequence[str],
    store: str,
    model_name: str,
    z_threshold: float = Z_95,
) -> ModelComparison:
    """Compare the Staging and Production versions of a binary classifier, record the result, and promote if better.

    ``rows`` are labelled rows with unique ``keys`` that neither version was trained on. Each version
    scores them with its own feature lookups and preprocessing. Staging is promoted if its AUC gain
    exceeds ``z_threshold`` standard errors; otherwise both stages are left unchanged.
    """
    spark = rows.sparkSession
    stages = (STAGING, PRODUCTION)
    scorers = [
        Scorer(spark, ScoringSettings(store, model_name, keys, stage))
        for stage in stages
    ]
    staging, production = (scorer.model for scorer in scorers)
    if (staging.label, staging.classes) != (
        production.label,
        production.classes,
    ) or len(staging.classes) != 2:
        raise ValueError("both versions must predict the same two classes")
    with temporary_steps(spark):
        rows = filter_labelled_rows(rows, staging.label, staging.classes)
        scores_df = rows.select(
            *keys,
            (F.col(staging.label) == staging.classes[1]).cast("int").alias("_label"),
        )
        for scorer in scorers:
            score = F.col("probability").alias(scorer.settings.stage)
            scores_df = scores_df.join(
                scorer.predict(scorer.inputs(rows)).select(*keys, score), list(keys)
            )
        *counts, staging_auc, production_auc, std_error = paired_aucs(
            materialize(scores_df), "_label", *stages
        ).first()
    promoted = (
        std_error is not None and staging_auc - production_auc > z_threshold * std_error
    )
    versions = (scorer.version.version for scorer in scorers)
    comparison = ModelComparison(
        *versions, *counts, staging_auc, production_auc, std_error, promoted
    )

    model_store = ModelStore(spark, store)
    model_store.record_comparison(model_name, asdict(comparison))
    if promoted:
        model_store.move(model_name, comparison.version, PRODUCTION)
    return comparison
