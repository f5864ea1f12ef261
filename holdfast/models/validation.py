"""Random forest validation: cross-validation, grid search, backtesting and class weight comparison.

Every fit is a distributed job. Independent fits are submitted concurrently, and all their
test rows are evaluated together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import literal_map
from holdfast.functions.reshape import record
from holdfast.models.classifier import Classifier, Target, Trainer
from holdfast.models.evaluation import EvaluationMetrics, evaluate_models
from holdfast.models.forest import ForestSettings
from holdfast.models.packed import shared_draws
from holdfast.models.store import Run
from holdfast.operators.splits import SplitSettings, stratified_folds, train_test_split
from holdfast.workspace import run_in_parallel, small_table


def cross_validate(
    rows: DataFrame, target: Target, forest: ForestSettings, folds: int, seed: int
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the metrics for each held-out fold."""
    spark = rows.sparkSession
    folds_df = stratified_folds(rows, target.keys, target.label, folds, seed)
    fold_filters = [F.col("fold") == fold for fold in range(1, folds + 1)]
    with shared_draws(spark):
        models = run_in_parallel(
            spark,
            [
                partial(Classifier.fit, folds_df.filter(~is_test), target, forest)
                for is_test in fold_filters
            ],
        )
    results = evaluate_models(
        [
            (model, folds_df.filter(is_test))
            for model, is_test in zip(models, fold_filters)
        ]
    )
    report = [
        (
            fold,
            model.training_rows,
            metrics.row_count,
            metrics.positives,
            metrics.accuracy_score,
            metrics.roc_auc_score,
        )
        for fold, (model, metrics) in enumerate(zip(models, results), start=1)
    ]
    schema = (
        "fold int, train_count bigint, test_count bigint, test_positives bigint, "
        "accuracy_score double, roc_auc_score double"
    )
    return small_table(spark, report, schema)


def tune_hyperparameters(
    rows: DataFrame,
    target: Target,
    forest: ForestSettings,
    split: SplitSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
    run: Run,
) -> DataFrame:
    """Grid search depth and leaf size by validation AUC, then refit and test only the best model.

    Ties go to the simpler forest. The report and the refitted model are saved to ``run``.
    """
    spark = rows.sparkSession
    grid = [
        replace(forest, max_depth=depth, min_samples_leaf=leaf_size)
        for depth in sorted(depths)
        for leaf_size in sorted(leaf_sizes, reverse=True)
    ]
    train_df, test_df = train_test_split(rows, target.keys, target.label, split)
    fit_df, validation_df = train_test_split(train_df, target.keys, target.label, split)
    grid_trainer, refit_trainer = run_in_parallel(
        spark, [partial(Trainer.on, df, target) for df in (fit_df, train_df)]
    )
    models = grid_trainer.fit_grid(grid)
    validation_metrics = evaluate_models([(model, validation_df) for model in models])

    best_index = max(
        range(len(grid)), key=lambda i: validation_metrics[i].roc_auc_score or 0
    )
    best_model = refit_trainer.fit(grid[best_index])
    run.save_model(best_model)
    (test_metrics,) = evaluate_models([(best_model, test_df)])

    counts = (
        models[0].training_rows,
        validation_metrics[0].row_count,
        test_metrics.row_count,
    )
    report = []
    for i, (settings, metrics) in enumerate(zip(grid, validation_metrics)):
        selection_fields = (
            (True, test_metrics.roc_auc_score) if i == best_index else (False, None)
        )
        report.append(
            (
                settings.max_depth,
                settings.min_samples_leaf,
                *counts,
                metrics.roc_auc_score,
                *selection_fields,
            )
        )
    schema = (
        "max_depth int, min_leaf_size int, fit_count bigint, validation_count bigint, test_count bigint, "
        "validation_auc double, is_best boolean, test_auc double"
    )
    run.save_table("tuning", small_table(spark, report, schema))
    return run.table("tuning")


def backtest(
    rows: DataFrame,
    target: Target,
    forest: ForestSettings,
    time_col: str,
    periods: Sequence[tuple[date, date]],
) -> DataFrame:
    """For each ``[start, end)`` period, train on all earlier rows and test on the rows in the period.

    The label must be 0 or 1. A period whose training or test rows lack a class gets counts but no metrics.
    """
    spark = rows.sparkSession
    row_date = F.col(time_col).cast("date")
    is_positive = F.col(target.label) == 1
    train_filters = {start: row_date < start for start, _ in periods}
    test_filters = {
        start: (row_date >= start) & (row_date < end) for start, end in periods
    }
    count_exprs = (
        record(
            train=F.count_if(train_filters[start]),
            train_positives=F.count_if(train_filters[start] & is_positive),
            test=F.count_if(test_filters[start]),
            test_positives=F.count_if(test_filters[start] & is_positive),
        )
        for start in train_filters
    )
    period_counts = dict(zip(train_filters, rows.agg(*count_exprs).first()))
    valid_starts = [
        start
        for start, n in period_counts.items()
        if 0 < n.train_positives < n.train and 0 < n.test_positives < n.test
    ]
    models = run_in_parallel(
        spark,
        [
            partial(Classifier.fit, rows.filter(train_filters[start]), target, forest)
            for start in valid_starts
        ],
    )
    eval_pairs = [
        (model, rows.filter(test_filters[start]))
        for start, model in zip(valid_starts, models)
    ]
    results = dict(zip(valid_starts, evaluate_models(eval_pairs)))

    report = []
    for start, counts in period_counts.items():
        metrics = results.get(start, EvaluationMetrics())
        report.append(
            (
                start,
                counts.train,
                counts.test,
                counts.test_positives,
                metrics.mean_score,
                metrics.roc_auc_score,
            )
        )
    schema = (
        "period_start date, train_count bigint, test_count bigint, test_positives bigint, "
        "mean_probability double, roc_auc_score double"
    )
    return small_table(spark, report, schema)


def compare_class_weighting(
    rows: DataFrame, target: Target, forest: ForestSettings, split: SplitSettings
) -> DataFrame:
    """Return each class's balanced weight and its test recall with and without class weighting."""
    train_df, test_df = train_test_split(rows, target.keys, target.label, split)
    trainer = Trainer.on(train_df, target)
    variants = {
        "plain": replace(forest, class_weight=None),
        "weighted": replace(forest, class_weight="balanced"),
    }
    models = run_in_parallel(
        rows.sparkSession,
        [partial(trainer.fit, settings) for settings in variants.values()],
    )
    label = F.col(target.label)
    for name, model in zip(variants, models):
        test_df = model.score(test_df).select(
            *test_df.columns,
            (F.col("prediction") == label).cast("int").alias(f"_{name}"),
        )
    return test_df.groupBy(label).agg(
        literal_map(trainer.class_sizes)[label].cast("bigint").alias("train_count"),
        F.count("*").alias("test_count"),
        literal_map(variants["weighted"].class_weights(trainer.class_sizes))[
            label
        ].alias("class_weight"),
        *(F.avg(f"_{name}").alias(f"{name}_recall") for name in variants),
    )
