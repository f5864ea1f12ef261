"""Train a separate model for each segment of a table.

Train/test splits, medians, categories and AUCs are computed for all segments at once, in grouped passes.
Only training, saving and scoring run per segment, each on a partition directory with just that segment's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.models.classifier import Target, Trainer
from holdfast.models.forest import ForestSettings
from holdfast.models.store import ModelStore
from holdfast.operators.columns import FeatureRoles
from holdfast.operators.joins import lookup_join
from holdfast.operators.preparation import Preparation, fit_preparation_per_group
from holdfast.operators.ranking_metrics import RankedScores
from holdfast.operators.splits import (
    TEST,
    TRAINING,
    SplitSettings,
    side,
    stratified_split_by_group,
)
from holdfast.settings import public_settings
from holdfast.workspace import run_in_parallel, materialize, new_folder, temporary_steps

_PARTITION_COLUMN = "segment_folder"
_SEGMENTS_AT_HAND = 64


def fit_per_segment(
    rows: DataFrame,
    segment_col: str,
    target: Target,
    forest: ForestSettings,
    split: SplitSettings,
    store: ModelStore,
    min_class_size: int,
) -> DataFrame:
    """Split the data, then train, evaluate and save a model for each segment with enough rows of classes 0 and 1.

    Each model is identical to one trained on its segment alone. The ``run_id`` column identifies its training run.
    """
    spark = rows.sparkSession
    label = F.col(target.label)
    target.check(rows.schema)
    roles = FeatureRoles.of(rows.schema, target.features)
    settings = public_settings({"target": target, "split": split, "forest": forest})
    class_count_exprs = [
        F.count_if(label == 0).alias("negatives"),
        F.count_if(label == 1).alias("positives"),
    ]
    with temporary_steps(spark) as scratch:
        # Name partition directories by hash, because segment values may be empty strings or differ only in case.
        digest = F.md5(F.col(segment_col).cast("string"))
        keyed_df = materialize(
            rows.filter(F.col(segment_col).isNotNull()).withColumn(
                _PARTITION_COLUMN, digest
            )
        )
        sizes_df = keyed_df.groupBy(segment_col, _PARTITION_COLUMN).agg(
            F.count("*").alias("row_count"), *class_count_exprs
        )
        sizes_df = materialize(
            sizes_df.withColumn(
                "trained", F.least("negatives", "positives") >= min_class_size
            )
        )

        eligible_df = lookup_join(
            keyed_df,
            [_PARTITION_COLUMN],
            sizes_df.select(_PARTITION_COLUMN, "trained"),
            [_PARTITION_COLUMN],
        ).filter("trained")
        split_df = stratified_split_by_group(
            eligible_df.select(_PARTITION_COLUMN, *target.columns),
            _PARTITION_COLUMN,
            target.keys,
            target.label,
            split,
        )
        split_df, read_rows = _write_by_segment(split_df, scratch.path())
        feature_stats_df, categories_df = fit_preparation_per_group(
            side(split_df, TRAINING), _PARTITION_COLUMN, roles
        )
        _, read_categories = _write_by_segment(categories_df, scratch.path())
        scores_path = scratch.path()

        def fit_segment(stats: Row) -> None:
            segment_df = read_rows(stats[_PARTITION_COLUMN])
            class_sizes = {0: stats.negatives, 1: stats.positives}
            preparation = Preparation.of_group(
                stats, roles, read_categories(stats[_PARTITION_COLUMN])
            )
            model = Trainer(
                side(segment_df, TRAINING), target, class_sizes, preparation
            ).fit(forest)
            run = store.start_run(
                "segment", {segment_col: stats[segment_col], **settings}
            )
            run.save_model(model)
            scores_df = model.score(side(segment_df, TEST)).select(
                F.lit(run.id), label.cast("int"), "probability"
            )
            scores_df.toDF("run_id", "label", "score").write.parquet(
                f"{scores_path}/{_PARTITION_COLUMN}={stats[_PARTITION_COLUMN]}"
            )

        class_counts_df = (
            side(split_df, TRAINING)
            .groupBy(_PARTITION_COLUMN)
            .agg(*class_count_exprs)
            .join(sizes_df.select(_PARTITION_COLUMN, segment_col), _PARTITION_COLUMN)
        )
        pending, fitted_count = (
            class_counts_df.join(
                feature_stats_df, _PARTITION_COLUMN, "left"
            ).toLocalIterator(),
            0,
        )
        while batch := list(islice(pending, _SEGMENTS_AT_HAND)):
            batch.sort(key=lambda stats: -(stats.negatives + stats.positives))
            fitted_count += len(
                run_in_parallel(spark, [partial(fit_segment, stats) for stats in batch])
            )

        reader = spark.read.schema(
            f"run_id string, label int, score double, {_PARTITION_COLUMN} string"
        )
        all_scores_df = (
            reader.parquet(scores_path) if fitted_count else reader.parquet()
        )
        ranked = RankedScores.of(
            all_scores_df, [_PARTITION_COLUMN, "run_id"], "label", "score"
        )
        test_metrics_df = ranked.auc().selectExpr(
            _PARTITION_COLUMN,
            "positives + negatives AS test_count",
            "roc_auc_score AS test_roc_auc_score",
            "run_id",
        )
        report_df = sizes_df.join(test_metrics_df, _PARTITION_COLUMN, "left").drop(
            _PARTITION_COLUMN, "negatives"
        )
        return materialize(report_df, new_folder(spark, "segments"))


def _write_by_segment(
    rows: DataFrame, path: str
) -> tuple[DataFrame, Callable[[str], DataFrame]]:
    """Write rows partitioned by segment, in few files each. Return the full table and a single-segment reader."""
    rows.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
        _PARTITION_COLUMN
    ).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    data_df = stored_df.drop(_PARTITION_COLUMN)
    is_empty = stored_df.isEmpty()

    def read_segment(partition_value: str) -> DataFrame:
        reader = rows.sparkSession.read.schema(data_df.schema)
        return (
            data_df
            if is_empty
            else reader.parquet(f"{path}/{_PARTITION_COLUMN}={partition_value}")
        )

    return stored_df, read_segment
