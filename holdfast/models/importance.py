"""Permutation feature importance and recursive feature elimination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.classifier import Classifier, Target, Trainer
from holdfast.models.evaluation import evaluate, evaluate_models
from holdfast.models.forest import ForestSettings
from holdfast.operators.splits import with_shuffled_position
from holdfast.workspace import materialize, small_table


def shuffle_importance(
    model: Classifier, test_df: DataFrame, target: Target, seed: int
) -> DataFrame:
    """Compute the drop in AUC when each feature's raw values are permuted across all test rows.

    Rows are ordered pseudo-randomly, and each takes its values from the next, wrapping around. This cyclic
    shift is a true permutation that needs only one join, and one scoring pass covers all features.
    """
    features = list(target.features)
    indexed_df = materialize(
        with_shuffled_position(test_df.select(*target.columns), target.keys, seed)
    )
    test_count = indexed_df.count()
    shifted_df = indexed_df.select(
        F.pmod(F.col("position") - 1, test_count).alias("position"),
        F.struct(*features).alias("_donor"),
    )
    baseline_variant = len(features)
    variants_df = (
        # Fix the partition count, since Spark would otherwise size partitions for the rows before the explode.
        indexed_df.repartition(
            int(test_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "position",
        )
        .join(shifted_df, "position")
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(baseline_variant))))
        .withColumns(
            {
                name: F.when(F.col("variant") == i, F.col("_donor")[name]).otherwise(
                    F.col(name)
                )
                for i, name in enumerate(features)
            }
        )
    )
    metrics_df = evaluate(
        model.outcomes(variants_df, ["variant"]), "variant", len(model.classes)
    )["metrics"]()
    aucs = dict(metrics_df.select("variant", "roc_auc_score").collect())
    baseline_auc = aucs.get(baseline_variant)
    if baseline_auc is None:
        raise ValueError("the test rows lack a class, so they have no AUC")
    rows = [
        (name, test_count, baseline_auc, aucs[i], baseline_auc - aucs[i])
        for i, name in enumerate(features)
    ]
    schema = "feature string, test_count bigint, baseline_auc double, shuffled_auc double, auc_drop double"
    return small_table(test_df.sparkSession, rows, schema)


def backward_elimination(
    train_df: DataFrame,
    test_df: DataFrame,
    target: Target,
    settings: ForestSettings,
    keep: int,
) -> DataFrame:
    """Drop the least important feature and refit until ``keep`` features remain, reporting each fit's test AUC.

    Ties drop the alphabetically first feature. The test set does not influence feature selection.
    """
    if not 1 <= keep <= len(target.features):
        raise ValueError(f"cannot keep {keep} of {len(target.features)} features")
    with Trainer.on(train_df, target).ready_for(settings) as trainer:
        models, dropped = [trainer.fit(settings)], []
        while len(models[-1].features) > keep:
            importances = models[-1].importances()
            dropped.append(min(sorted(importances), key=importances.get))
            models.append(
                trainer.keeping(
                    [name for name in target.features if name not in dropped]
                ).fit(settings)
            )

    results = evaluate_models([(model, test_df) for model in models])
    rows = [
        (
            step,
            len(model.features),
            ",".join(sorted(model.features)),
            dropped_feature,
            metrics.roc_auc_score,
        )
        for step, (model, dropped_feature, metrics) in enumerate(
            zip(models, [*dropped, None], results), start=1
        )
    ]
    schema = "round_no int, feature_count int, features string, dropped_feature string, test_roc_auc_score double"
    return small_table(train_df.sparkSession, rows, schema)
