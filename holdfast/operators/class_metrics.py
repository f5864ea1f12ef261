"""Classification metrics: accuracy, precision, recall, F1, log loss and the confusion matrix.

All are derived from one aggregation with a cell per true and predicted class. Classes are
indexed from 0, and the scores column holds one probability per class.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.reshape import record
from holdfast.functions.scores import argmax_class, share, row_log_loss

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")
METRICS = ("accuracy_score", *CLASS_SCORES, "log_loss", "roc_auc_score")


@dataclass(frozen=True)
class ConfusionMatrix:
    """One row per group, with up to ``class_count ** 2`` ``(actual, predicted, rows, loss)`` structs in ``cells``."""

    rows: DataFrame
    class_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        label_col: str,
        scores_col: str,
        class_count: int,
    ) -> ConfusionMatrix:
        class_cols = F.col(label_col).alias("actual"), argmax_class(
            F.col(scores_col)
        ).alias("predicted")
        cells_df = df.groupBy(*group_cols, *class_cols).agg(
            F.count("*").alias("rows"),
            F.sum(row_log_loss(F.get(scores_col, label_col))).alias("loss"),
        )
        sorted_cells = F.sort_array(
            F.collect_list(F.struct("actual", "predicted", "rows", "loss"))
        )
        return cls(
            cells_df.groupBy(*group_cols).agg(sorted_cells.alias("cells")), class_count
        )

    def matrix(self) -> DataFrame:
        """Return every cell, including empty ones, with its row count and its fraction of the true class."""
        actual = F.col("true_class")
        predicted = F.col("predicted_class")
        row_count = _rows(
            lambda cell: (cell["actual"] == actual) & (cell["predicted"] == predicted)
        )
        return (
            self.rows.withColumn("true_class", F.explode(self._classes))
            .withColumn("predicted_class", F.explode(self._classes))
            .withColumns(
                {
                    "row_count": row_count,
                    "share": share(
                        row_count, _rows(lambda cell: cell["actual"] == actual)
                    ),
                }
            )
            .drop("cells")
        )

    def per_class(self) -> DataFrame:
        """Return support, precision, recall and F1 per class, plus their weighted means as class ``weighted``."""
        weighted_avg = record(
            class_name="weighted", support=F.col("count"), **_weighted_means()
        )
        metrics_df = self._with_classes().select(
            "*", F.inline(F.array_append("classes", weighted_avg))
        )
        return metrics_df.drop("cells", "classes", "count")

    def summary(self) -> DataFrame:
        """Return the row count, accuracy, log loss, and support-weighted precision, recall and F1."""
        correct_count = _rows(lambda cell: cell["actual"] == cell["predicted"])
        total_loss = F.aggregate(
            "cells", F.lit(0.0), lambda acc, cell: acc + cell["loss"]
        )
        metrics = {
            "accuracy_score": F.try_divide(correct_count, "count"),
            **_weighted_means(),
            "log_loss": F.try_divide(total_loss, "count"),
        }
        return self._with_classes().withColumns(metrics).drop("cells", "classes")

    @property
    def _classes(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.class_count - 1))

    def _with_classes(self) -> DataFrame:
        def compute_class_metrics(class_index: Column) -> Column:
            support = _rows(lambda cell: cell["actual"] == class_index)
            predicted_positives = _rows(lambda cell: cell["predicted"] == class_index)
            true_positives = _rows(
                lambda cell: (cell["actual"] == class_index)
                & (cell["predicted"] == class_index)
            )
            return record(
                class_name=class_index.cast("string"),
                support=support,
                precision_score=share(true_positives, predicted_positives),
                recall_score=share(true_positives, support),
                f1_score=share(2 * true_positives, support + predicted_positives),
            )

        return self.rows.withColumns(
            {
                "classes": F.transform(self._classes, compute_class_metrics),
                "count": _rows(lambda cell: F.lit(True)),
            }
        )


def accuracy(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    scores_col: str,
    is_valid: Column,
) -> DataFrame:
    """Compute accuracy over the valid rows and count the skipped rows."""
    counts_df = df.groupBy(*group_cols).agg(
        F.count_if(is_valid).alias("row_count"),
        (F.count("*") - F.count_if(is_valid)).alias("skipped_count"),
        F.count_if(
            is_valid & (argmax_class(F.col(scores_col)) == F.col(label_col))
        ).alias("correct_count"),
    )
    return counts_df.withColumn(
        "accuracy_score", F.try_divide("correct_count", "row_count")
    )


def log_loss(
    df: DataFrame, group_cols: Sequence[str], label_col: str, scores_col: str
) -> DataFrame:
    """Compute mean log loss and count the rows whose true class has probability 0, as they dominate the loss."""
    probability = F.get(scores_col, label_col)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if(probability == 0).alias("zero_count"),
        F.avg(row_log_loss(probability)).alias("log_loss"),
    )


def pivot_metrics_by_split(
    metrics_df: DataFrame,
    group_cols: Sequence[str],
    split_col: str,
    prefixes: Sequence[str],
) -> DataFrame:
    """Pivot one row of metrics per split into columns such as ``test_f1_score``. A missing split has a count of 0."""

    def get_split_value(prefix: str, name: str) -> Column:
        return F.max(F.when(F.col(split_col) == prefix, F.col(name)))

    counts = (
        F.coalesce(get_split_value(prefix, "count"), F.lit(0)).alias(f"{prefix}_count")
        for prefix in prefixes
    )
    metrics = (
        get_split_value(prefix, name).alias(f"{prefix}_{name}")
        for prefix in prefixes
        for name in METRICS
    )
    return metrics_df.groupBy(*group_cols).agg(*counts, *metrics)


def _rows(condition: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        F.filter("cells", condition),
        F.lit(0).cast("bigint"),
        lambda acc, cell: acc + cell["rows"],
    )


def _weighted_means() -> dict[str, Column]:
    def weighted_mean(name: str) -> Column:
        weighted_sum = F.aggregate(
            "classes",
            F.lit(0.0),
            lambda acc, metrics: acc + metrics["support"] * metrics[name],
        )
        return F.try_divide(weighted_sum, "count")

    return {name: weighted_mean(name) for name in CLASS_SCORES}
