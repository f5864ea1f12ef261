"""Exact ranking metrics: AUC, ROC and precision-recall curves, gains and decision thresholds.

Rows are first counted per distinct score, which collapses ties and duplicates before any shuffle.
Running totals over range-partitioned scores then give the counts at each threshold, so no model or
segment is ever sorted in a single task. Scores are never binned, and ties get half credit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.reshape import explode_records, record
from holdfast.functions.scores import DECISION_THRESHOLD, share, row_log_loss
from holdfast.operators.class_metrics import ConfusionMatrix
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import Slices, running_totals, with_position
from holdfast.workspace import materialize

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


@dataclass(frozen=True)
class RankedScores:
    """Row counts per group and distinct ``score``, with the score ranges that distribute them across tasks."""

    counts: DataFrame
    slices: Slices

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        groups: Sequence[str],
        label_col: str,
        score: str,
        read_once: bool = False,
        **extra_conditions: Column,
    ) -> RankedScores:
        """Rank rows with a 0/1 label; ``extra_conditions`` are additional named conditions to count per score."""
        return cls.counting(
            rows,
            groups,
            score,
            read_once,
            positives=F.col(label_col) == 1,
            negatives=F.col(label_col) == 0,
            **extra_conditions,
        )

    @classmethod
    def counting(
        cls,
        rows: DataFrame,
        groups: Sequence[str],
        score: str,
        read_once: bool = False,
        **conditions: Column,
    ) -> RankedScores:
        """Count the rows matching each named condition per score. Scores must not be null or NaN.

        The input is scanned twice, once to sample and once to count. If it is expensive to recompute,
        such as join or model output, set ``read_once`` to materialize the counts and sample those instead.
        """
        scored_df = rows.withColumn("score", F.col(score))
        counts_df = scored_df.groupBy(*groups, "score").agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        if read_once:
            scored_df = counts_df = materialize(counts_df)
        return cls(counts_df, Slices.sample(scored_df, groups, ["score"]))

    @property
    def groups(self) -> tuple[str, ...]:
        return self.slices.groups

    def thresholds(self, previous: Sequence[str] = ()) -> DataFrame:
        """Return the counts with their sums over lower scores (``<name>_before``) and the group (``<name>_total``)."""
        count_cols = [
            name for name in self.counts.columns if name not in (*self.groups, "score")
        ]
        return running_totals(self.counts, self.slices, count_cols, previous)

    def auc(self, *extra_aggs: Column) -> DataFrame:
        """Return both class counts, the AUC (null if a class is absent) and any ``extra_aggs`` over the thresholds."""
        return (
            self.thresholds().groupBy(*self.groups).agg(*_auc_aggregates(), *extra_aggs)
        )

    def auc_interval(self, min_class_size: int = 30) -> DataFrame:
        """Return the AUC with its standard error (DeLong et al., 1988) and 95% confidence interval.

        Groups with fewer than ``min_class_size`` rows in either class are dropped.
        """
        placements = {
            "positives": F.try_divide(_count_outranked("negatives"), "negatives_total"),
            "negatives": F.try_divide(_count_outranked("positives"), "positives_total"),
        }
        variance = sum(
            _variance_of_mean(placement, F.col(weight_col))
            for weight_col, placement in placements.items()
        )
        estimates_df = self.auc(F.sqrt(variance).alias("std_error"))
        auc = F.col("roc_auc_score")
        margin = Z_95 * F.col("std_error")
        return estimates_df.filter(
            F.least("positives", "negatives") >= min_class_size
        ).withColumns(
            {
                "auc_low": F.greatest(auc - margin, F.lit(0.0)),
                "auc_high": F.least(auc + margin, F.lit(1.0)),
            }
        )

    def confusion(self) -> ConfusionMatrix:
        """Return the confusion matrix, predicting 1 for probabilities above 0.5."""
        return ConfusionMatrix(
            self.counts.groupBy(*self.groups).agg(_confusion_cells()), class_count=2
        )

    def report(self) -> DataFrame:
        """Compute the AUC, mean score and confusion matrix summary in a single aggregation."""
        return ConfusionMatrix(
            self.auc(_mean_score().alias("mean_score"), _confusion_cells()),
            class_count=2,
        ).summary()

    def roc_curve(self) -> DataFrame:
        """Return ROC points starting at the origin, dropping intermediate points with equal steps on both sides."""
        has_both_classes = F.least("positives_total", "negatives_total") > 0
        is_max_score = (
            _count_at_or_above("positives") + _count_at_or_above("negatives")
            == _row_count()
        )
        # The curve is in descending score order, so the step after a threshold is the previous row's counts.
        is_redundant = F.array("positives", "negatives") == F.array(
            "positives_previous", "negatives_previous"
        )
        points_df = (
            self.thresholds(previous=["positives", "negatives"])
            .filter(has_both_classes & (is_max_score | ~is_redundant))
            .select(
                *self.groups,
                "score",
                _rate_at_or_above("negatives").alias("fpr"),
                _rate_at_or_above("positives").alias("tpr"),
            )
        )
        # Numbering rows across slices scans them twice, so materialize to avoid recomputing the running totals.
        numbered_df = with_position(
            materialize(points_df) if self.slices.cuts else points_df,
            self.slices,
            size="points",
        )
        return self._curve(
            numbered_df, F.col("points") - F.col("position"), fpr=0.0, tpr=0.0
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return the curve points from precision 1 at recall 0 to the first threshold with full recall."""
        thresholds_df = RankedScores(
            self.counts.withColumn("points", F.lit(1)), self.slices
        ).thresholds()
        true_positives = _count_at_or_above("positives")
        points_df = thresholds_df.filter(
            F.col("positives_before") + F.col("positives") > 0
        ).withColumns(
            {
                "precision_score": true_positives
                / (true_positives + _count_at_or_above("negatives")),
                "recall_score": _rate_at_or_above("positives"),
            }
        )
        return self._curve(
            points_df,
            _count_at_or_above("points"),
            precision_score=1.0,
            recall_score=0.0,
        )

    def gains(self) -> DataFrame:
        """Return lift, cumulative gain and calibration per decile, highest scores first; ties share a decile."""
        total_count = F.col("positives_total") + F.col("negatives_total")
        count_above = (
            _count_at_or_above("positives")
            + _count_at_or_above("negatives")
            - _row_count()
        )
        decile = (F.call_function("div", 10 * count_above, total_count) + 1).cast("int")
        positive_rate = F.sum("positives") / F.sum(_row_count())
        return (
            self.thresholds()
            .groupBy(*self.groups, decile.alias("decile"))
            .agg(
                F.sum(_row_count()).alias("row_count"),
                F.sum("positives").alias("positives"),
                F.min("score").alias("min_score"),
                _mean_score().alias("mean_score"),
                positive_rate.alias("positive_rate"),
                F.try_divide(
                    positive_rate, F.max(F.col("positives_total") / total_count)
                ).alias("lift"),
                F.max(_rate_at_or_above("positives")).alias("captured_share"),
            )
        )

    def _curve(
        self, points_df: DataFrame, point_no: Column, **start_coords: float
    ) -> DataFrame:
        """Format numbered curve points for output and prepend a fixed starting point to each group."""
        point = record(
            point_no=point_no,
            threshold=F.col("score"),
            **{name: F.col(name) for name in start_coords},
        )
        start_point = record(
            point_no=F.lit(0).cast("bigint"),
            threshold=F.lit(None).cast("double"),
            **start_coords,
        )
        return points_df.select(
            *self.groups,
            F.inline(
                F.when(point_no == 1, F.array(start_point, point)).otherwise(
                    F.array(point)
                )
            ),
        )


def best_f1_threshold(
    rows: DataFrame, groups: Sequence[str], label_col: str, score: str, is_train: Column
) -> DataFrame:
    """Select the threshold with the best training F1 (the highest if tied) and evaluate it on the test rows."""
    is_positive = F.col(label_col) == 1
    conditions = {
        "train": is_train,
        "train_hits": is_train & is_positive,
        "test": ~is_train,
        "test_hits": ~is_train & is_positive,
    }
    ranked = RankedScores.counting(rows, groups, score, **conditions)

    def compute_f1(split: str) -> Column:
        return share(
            2 * _count_at_or_above(f"{split}_hits"),
            _count_at_or_above(split) + F.col(f"{split}_hits_total"),
        )

    test_metrics = {
        "test_flagged": _count_at_or_above("test"),
        "test_precision": share(
            _count_at_or_above("test_hits"), _count_at_or_above("test")
        ),
        "test_recall": share(_count_at_or_above("test_hits"), F.col("test_hits_total")),
        "test_f1": compute_f1("test"),
    }
    candidates_df = ranked.thresholds().filter(
        (F.col("train") > 0) & (F.col("train_hits_total") > 0)
    )
    best_candidate = F.max(
        record(
            training_f1=compute_f1("train"), threshold=F.col("score"), **test_metrics
        )
    )
    best_df = (
        candidates_df.groupBy(*groups)
        .agg(best_candidate.alias("best"))
        .select(*groups, "best.*")
    )
    return best_df.select(*groups, "threshold", "training_f1", *test_metrics)


def one_vs_one_auc(
    rows: DataFrame,
    groups: Sequence[str],
    label_col: str,
    scores_col: str,
    class_count: int,
) -> DataFrame:
    """Return the support-weighted mean AUC over class pairs (Hand and Till, 2001), or null if any class is absent.

    Each class's score is ranked once, with a running count per true class, and that ranking is
    reused for every pair involving the class.
    """
    class_cols = [f"class{i}" for i in range(class_count)]
    class_scores_df = rows.select(
        *groups, label_col, F.posexplode(scores_col).alias("target", "score")
    )
    class_conditions = {
        name: F.col(label_col) == i for i, name in enumerate(class_cols)
    }
    ranked = RankedScores.counting(
        class_scores_df, [*groups, "target"], "score", **class_conditions
    )
    target_count = F.get(F.array(*class_cols), "target")
    target_stats_df = (
        ranked.thresholds()
        .groupBy(*groups, "target")
        .agg(
            F.array(*map(F.sum, class_cols)).alias("sizes"),
            F.array(
                *(F.sum(target_count * _count_outranked(name)) for name in class_cols)
            ).alias("wins"),
        )
    )

    support = F.get("sizes", "target")

    def add_pair_auc(acc: Column, other_class: Column) -> Column:
        other_support = F.get("sizes", other_class)
        auc = share(F.get("wins", other_class), support.cast("double") * other_support)
        return acc + F.when(other_class == F.col("target"), 0.0).otherwise(
            (support + other_support) * auc
        )

    weighted_auc_sum = F.aggregate(
        F.sequence(F.lit(0), F.lit(class_count - 1)), F.lit(0.0), add_pair_auc
    )
    observed_class_count = F.count_if(support > 0)
    return target_stats_df.groupBy(*groups).agg(
        F.sum(support).alias("row_count"),
        observed_class_count.cast("int").alias("class_count"),
        F.when(
            observed_class_count == class_count,
            F.sum(weighted_auc_sum) / (2 * (class_count - 1) * F.sum(support)),
        ).alias("roc_auc_score"),
    )


def multilabel_auc(
    rows: DataFrame, groups: Sequence[str], labels_col: str, scores_col: str
) -> DataFrame:
    """Return per-label AUCs and their mean weighted by positive count; the mean is null if any AUC is null."""
    label_scores_df = rows.select(
        *groups, labels_col, F.posexplode(scores_col).alias("label_no", "score")
    )
    binary_df = label_scores_df.withColumn("flag", F.get(labels_col, "label_no"))
    auc_df = RankedScores.of(binary_df, [*groups, "label_no"], "flag", "score").auc()
    group_window = Window.partitionBy(*groups)
    auc = F.col("label_auc")
    weighted_auc = F.try_divide(
        F.sum(auc * F.col("positives")).over(group_window),
        F.sum("positives").over(group_window),
    )
    return auc_df.withColumnRenamed("roc_auc_score", "label_auc").withColumn(
        "weighted_auc",
        F.when(F.bool_and(auc.isNotNull()).over(group_window), weighted_auc),
    )


def compare_with_champion(
    rows: DataFrame,
    case_col: str,
    model_col: str,
    label_col: str,
    score: str,
    champion: str,
) -> DataFrame:
    """Compare each challenger with the champion on the cases that both scored and whose labels match.

    Each model is expected to have one score per case; duplicate rows are counted once.
    """
    is_champion = F.col(model_col) == champion
    champion_df = (
        rows.filter(is_champion)
        .groupBy(case_col, label_col)
        .agg(F.max(score).alias("_champion"))
    )
    paired_df = (
        rows.filter(~is_champion)
        .select(case_col, label_col, model_col, score)
        .distinct()
        .join(champion_df, [case_col, label_col])
    )
    scores = {"model": F.col(score), "champion": F.col("_champion")}
    is_correct = {
        side: (value > DECISION_THRESHOLD) == (F.col(label_col) == 1)
        for side, value in scores.items()
    }
    is_discordant = is_correct["model"] != is_correct["champion"]
    unpivoted_df = paired_df.select(
        model_col,
        label_col,
        explode_records(
            {"side": s, "score": scores[s], "alone": is_correct[s] & is_discordant}
            for s in scores
        ),
    )
    ranked = RankedScores.of(
        unpivoted_df,
        [model_col, "side"],
        label_col,
        "score",
        read_once=True,
        alone=F.col("alone"),
    )

    def get_side_value(side: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    return (
        ranked.auc(F.sum("alone").alias("alone"))
        .groupBy(model_col)
        .agg(
            F.max(_row_count()).alias("shared_cases"),
            *(
                get_side_value(side, F.col("alone")).alias(f"only_{side}_right")
                for side in scores
            ),
            *(
                get_side_value(side, F.col("roc_auc_score")).alias(f"{side}_auc")
                for side in scores
            ),
        )
    )


def paired_aucs(rows: DataFrame, label_col: str, first: str, second: str) -> DataFrame:
    """Return one row with the counts, the AUCs of two score columns and the standard error of their difference.

    The standard error is computed exactly with DeLong's method. It and both AUCs are null if either
    class has fewer than two rows.
    """
    is_positive = F.col(label_col) == 1
    placements_df = rows.select(label_col, first, second)
    for score_col in (first, second):
        outranked_counts = F.array(
            _count_outranked("positives"), _count_outranked("negatives")
        ).alias("_outranked")
        lookup_df = materialize(
            RankedScores.of(rows, [], label_col, score_col)
            .thresholds()
            .select("score", outranked_counts)
        )
        # Replace each score with its placement: the number of rows of the opposite class that it outranks.
        placements_df = lookup_join(placements_df, [score_col], lookup_df, ["score"])
        placements_df = placements_df.withColumn(
            score_col, F.get("_outranked", label_col)
        ).drop("_outranked")
    positives = F.count_if(is_positive)
    negatives = F.count_if(~is_positive)
    pair_count = positives.cast("double") * negatives
    placement_diff = F.col(first) - F.col(second)
    variance_terms = (
        F.var_samp(F.when(is_positive, placement_diff)) / negatives,
        F.var_samp(F.when(~is_positive, placement_diff)) / positives,
    )
    estimates = {
        f"{score_col}_auc": F.sum(F.when(is_positive, F.col(score_col))) / pair_count
        for score_col in (first, second)
    }
    estimates["std_error"] = F.sqrt(sum(variance_terms) / pair_count)
    has_enough_rows = F.least(positives, negatives) >= 2
    return placements_df.agg(
        F.count("*").alias("row_count"),
        positives.alias("positives"),
        *(
            F.when(has_enough_rows, estimate).alias(name)
            for name, estimate in estimates.items()
        ),
    )


def top_fraction_per_group(
    rows: DataFrame, groups: Sequence[str], score: str, key_col: str, one_in: int
) -> DataFrame:
    """Return each group's top ``ceil(size / one_in)`` rows with a 1-based ``rank``, breaking ties by ascending key."""
    keyed_df = materialize(rows).withColumns(
        {"_descending": -F.col(score), "_rows": F.lit(1)}
    )
    slices = Slices.sample(keyed_df, groups, ["_descending", key_col])
    top_df = running_totals(
        keyed_df,
        slices,
        ["_rows"],
        keep=F.col("_rows_before") * one_in < F.col("_rows_total"),
    )
    return top_df.select(*rows.columns, (F.col("_rows_before") + 1).alias("rank"))


def _row_count() -> Column:
    return F.col("positives") + F.col("negatives")


def _count_at_or_above(count_col: str) -> Column:
    """Return the sum of ``count_col`` over scores at or above the current threshold."""
    return F.col(f"{count_col}_total") - F.col(f"{count_col}_before")


def _rate_at_or_above(count_col: str) -> Column:
    return F.try_divide(_count_at_or_above(count_col), f"{count_col}_total")


def _count_outranked(count_col: str) -> Column:
    """Return the sum of ``count_col`` over lower scores, plus half of the ties at the current score."""
    return F.col(f"{count_col}_before") + F.col(count_col) / 2


def _auc_aggregates() -> list[Column]:
    # Referencing both totals keeps both count columns in every branch of the plan, so Spark reuses their shuffle.
    positives = F.max("positives_total")
    negatives = F.max("negatives_total")
    u_statistic = F.sum(F.col("positives") * _count_outranked("negatives"))
    auc = F.try_divide(u_statistic, positives.cast("double") * negatives)
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        auc.alias("roc_auc_score"),
    ]


def _confusion_cells() -> Column:
    score = F.col("score")
    cells = []
    for actual, (count_col, probability) in enumerate(
        [("negatives", 1 - score), ("positives", score)]
    ):
        for predicted, condition in enumerate(
            [score <= DECISION_THRESHOLD, score > DECISION_THRESHOLD]
        ):
            row_count = F.when(condition, F.col(count_col)).otherwise(0)
            loss = F.sum(row_count * row_log_loss(probability))
            cells.append(
                record(
                    actual=actual, predicted=predicted, rows=F.sum(row_count), loss=loss
                )
            )
    return F.array(*cells).alias("cells")


def _mean_score() -> Column:
    return F.sum(F.col("score") * _row_count()) / F.sum(_row_count())


def _variance_of_mean(value: Column, weight: Column) -> Column:
    count = F.sum(weight)
    sum_of_squares = F.sum(weight * value * value) - F.try_divide(
        F.sum(weight * value) ** 2, count
    )
    observed_value = F.when(weight > 0, value)
    clamped_sum = F.when(
        F.min(observed_value) < F.max(observed_value),
        F.greatest(sum_of_squares, F.lit(0.0)),
    ).otherwise(0.0)
    return F.try_divide(clamped_sum, count.cast("double") * (count - 1))
