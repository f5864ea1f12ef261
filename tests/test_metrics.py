import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions.scores import (
    is_valid_binary,
    is_valid_multiclass,
    is_valid_multilabel,
)
from holdfast.operators.class_metrics import (
    METRICS,
    ConfusionMatrix,
    accuracy,
    pivot_metrics_by_split,
)
from holdfast.operators.ranking_metrics import (
    RankedScores,
    best_f1_threshold,
    compare_with_champion,
    multilabel_auc,
    one_vs_one_auc,
    top_fraction_per_group,
)
from holdfast.operators.sketches import auc_by_period, roc_by_percent
from holdfast.plans import evaluation
from holdfast.workspace import small_table
from tests.support import assert_rows, pairwise_auc, run_duckdb_query, arrow_to_tuples

NAN = float("nan")
EXAMPLE_LABELS_AND_SCORES = [
    (0, 0.1),
    (0, 0.2),
    (1, 0.35),
    (0, 0.4),
    (0, 0.6),
    (1, 0.8),
    (0, 0.8),
    (1, 0.9),
]


def ranked(spark, rows):
    return RankedScores.of(
        small_table(spark, rows, "label int, p double"), [], "label", "p"
    )


def test_report_matches_worked_example(spark, either_size):
    report = ranked(spark, EXAMPLE_LABELS_AND_SCORES).report().first()
    assert [report[name] for name in METRICS] == pytest.approx(
        [0.625, 0.65625, 0.625, 0.630952, 0.592923, 23 / 30], abs=1e-6
    )
    assert_rows(
        ranked(spark, EXAMPLE_LABELS_AND_SCORES).confusion().matrix(),
        [(0, 0, 3, 0.6), (0, 1, 2, 0.4), (1, 0, 1, 1 / 3), (1, 1, 2, 2 / 3)],
    )


def test_roc_and_pr_curves_match_worked_example(spark, either_size):
    scores = ranked(spark, EXAMPLE_LABELS_AND_SCORES * 5)
    roc_points = [
        (None, 0.0, 0.0),
        (0.9, 0.0, 1 / 3),
        (0.8, 0.2, 2 / 3),
        (0.4, 0.6, 2 / 3),
        (0.35, 0.6, 1.0),
        (0.1, 1.0, 1.0),
    ]
    assert_rows(
        scores.roc_curve(), [(index, *point) for index, point in enumerate(roc_points)]
    )
    pr_points = [
        (None, 1.0, 0.0),
        (0.9, 1.0, 1 / 3),
        (0.8, 2 / 3, 2 / 3),
        (0.6, 0.5, 2 / 3),
        (0.4, 0.4, 2 / 3),
        (0.35, 0.5, 1.0),
    ]
    assert_rows(
        scores.precision_recall_curve(),
        [(index, *point) for index, point in enumerate(pr_points)],
    )


def test_single_class_has_no_auc_or_curves(spark):
    scores = ranked(spark, [(0, 0.5), (0, 1.0)])
    assert_rows(scores.auc(), [(0, 2, None)])
    assert scores.roc_curve().isEmpty() and scores.precision_recall_curve().isEmpty()
    assert scores.auc_interval().isEmpty()
    assert_rows(
        scores.gains().select("decile", "lift", "captured_share"),
        [(1, None, None), (6, None, None)],
    )
    assert scores.report().first().log_loss == pytest.approx(
        -(np.log(0.5) + np.log(1e-15)) / 2
    )


def test_auc_does_not_bin_scores(spark, either_size):
    rng = random.Random(4)
    rows = [(int(rng.random() < n / 300), 0.5 + (n // 2) * 2**-53) for n in range(300)]
    assert ranked(spark, rows).auc().first().roc_auc_score == pytest.approx(
        pairwise_auc(*zip(*rows)), abs=1e-12
    )


def test_negative_zero_ties_with_zero(spark, either_size):
    assert_rows(ranked(spark, [(1, 0.0), (0, -0.0)] * 20).auc(), [(20, 20, 0.5)])


def test_perfect_model_has_zero_standard_error(spark):
    rows = [(n >= 37, n / 100) for n in range(80)]
    assert_rows(
        ranked(spark, [(int(label), p) for label, p in rows]).auc_interval(),
        [(43, 37, 1.0, 0.0, 1.0, 1.0)],
    )


def test_missing_split_has_zero_count(spark):
    df = small_table(
        spark,
        [("test", *row) for row in EXAMPLE_LABELS_AND_SCORES],
        "part string, label int, p double",
    )
    report = pivot_metrics_by_split(
        RankedScores.of(df, ["part"], "label", "p").report(),
        [],
        "part",
        ["training", "test"],
    ).first()
    assert (report.training_count, report.training_log_loss, report.test_count) == (
        0,
        None,
        8,
    )


def test_one_vs_one_auc_matches_brute_force(spark, either_size):
    rng = np.random.default_rng(6)
    labels = rng.choice(3, 200, p=[0.6, 0.3, 0.1])
    scores = rng.multinomial(8, (np.eye(3)[labels] + 1) / 4) / 8
    aucs, weights = [], []
    for a, b in combinations(range(3), 2):
        pair_mask = np.isin(labels, (a, b))
        aucs.append(
            np.mean(
                [
                    pairwise_auc(labels[pair_mask] == c, scores[pair_mask, c])
                    for c in (a, b)
                ]
            )
        )
        weights.append(pair_mask.sum())
    rows = [("full", *row) for row in zip(labels.tolist(), scores.tolist())] + [
        ("partial", 1, [0.2, 0.5, 0.3])
    ]
    df = small_table(spark, rows, "model string, label int, scores array<double>")
    expected = [
        ("full", 200, 3, float(np.average(aucs, weights=weights))),
        ("partial", 1, 1, None),
    ]
    assert_rows(one_vs_one_auc(df, ["model"], "label", "scores", 3), expected)


def test_multilabel_auc_matches_worked_example(spark):
    rows = [
        ([1, 0], [0.9, 0.2]),
        ([1, 1], [0.4, 0.6]),
        ([0, 0], [0.5, 0.7]),
        ([1, 0], [0.5, 0.1]),
    ]
    df = small_table(spark, rows, "labels array<int>, scores array<double>")
    assert_rows(
        multilabel_auc(df, [], "labels", "scores"),
        [(0, 3, 1, 1 / 2, 13 / 24), (1, 1, 3, 2 / 3, 13 / 24)],
    )


def test_ties_resolve_to_lowest_class_and_empty_classes_score_zero(spark):
    df = small_table(
        spark,
        [(1, [0.4, 0.4, 0.2]), (1, [0.0, 0.5, 0.5])],
        "label int, scores array<double>",
    )
    expected = [
        ("0", 0, 0.0, 0.0, 0.0),
        ("1", 2, 1.0, 0.5, 2 / 3),
        ("2", 0, 0.0, 0.0, 0.0),
        ("weighted", 2, 1.0, 0.5, 2 / 3),
    ]
    assert_rows(ConfusionMatrix.of(df, [], "label", "scores", 3).per_class(), expected)


def test_invalid_labels_and_scores_are_excluded(spark):
    invalid_scores = [
        None,
        [],
        [1.0],
        [0.5, 0.5, 0.0],
        [0.5, None],
        [NAN, 0.5],
        [-0.5, 1.5],
    ]
    rows = [
        (1, [0.25, 0.75]),
        (None, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (-1, [0.5, 0.5]),
        *((0, vector) for vector in invalid_scores),
    ]
    df = small_table(spark, rows, "label int, scores array<double>")
    label, scores = F.col("label"), F.col("scores")
    assert_rows(
        accuracy(df, [], "label", "scores", is_valid_multiclass(label, scores, 2)),
        [(1, 10, 1, 1.0)],
    )
    assert df.where(is_valid_multilabel(F.array(label, label), scores, 2)).count() == 1
    assert df.where(is_valid_binary(label, F.get(scores, 0))).count() == 4


def test_best_f1_ties_resolve_to_highest_threshold(spark):
    rows = [
        (True, 1, 0.9),
        (True, 0, 0.6),
        (True, 0, 0.5),
        (True, 1, 0.4),
        (False, 0, 0.95),
        (False, 1, 0.9),
    ]
    df = small_table(spark, rows, "training boolean, label int, p double")
    assert_rows(
        best_f1_threshold(df, [], "label", "p", F.col("training")),
        [(0.9, 2 / 3, 2, 0.5, 1.0, 2 / 3)],
    )


def test_champion_comparison_deduplicates_shared_cases(spark):
    rows = [
        (1, "old", 1, 0.4),
        (1, "new", 1, 0.9),
        (2, "old", 0, 0.5),
        (2, "new", 0, 0.5),
    ] * 3
    rows += [
        (3, "old", 1, 0.9),
        (3, "new", 0, 0.9),
        (4, "new", 1, 0.1),
        (5, "alone", 1, 0.1),
    ]
    df = small_table(spark, rows, "id int, model string, label int, p double")
    assert_rows(
        compare_with_champion(df, "id", "model", "label", "p", "old"),
        [("new", 2, 1, 0, 1.0, 0.0)],
    )


def test_top_fraction_breaks_ties_by_key(spark, either_size):
    rows = [(None, 0.5, key) for key in range(100)] + [
        (None, 0.75, 100),
        ("tiny", 0.0, 7),
    ]
    df = small_table(spark, rows, "segment string, p double, key int")
    expected = [
        (None, 0.75, 100, 1),
        *((None, 0.5, key, key + 2) for key in range(10)),
        ("tiny", 0.0, 7, 1),
    ]
    assert_rows(
        top_fraction_per_group(df, ["segment"], "p", "key", one_in=10), expected
    )


@pytest.mark.parametrize("shape", ["pow(x, 40) * 1e-9", "floor(x * 5) / 10", "x / 2"])
def test_sketches_stay_within_error_bounds_across_score_distributions(spark, shape):
    df = (
        spark.range(150_000, numPartitions=6)
        .select(
            F.expr("int(rand(1) < 0.2)").alias("label"),
            F.expr("nullif(string(int(id / 50000)), '0')").alias("month"),
        )
        .withColumn("x", F.rand(200) + F.col("label") * 0.3)
        .withColumn("p", F.expr(shape))
    )
    estimates = {
        row.period: row
        for row in auc_by_period(df, [], F.col("month"), "label", "p").collect()
    }
    assert set(estimates) == {"all", "1", "2"}
    for period, period_df in (("all", df), ("1", df.where("month = '1'"))):
        assert estimates[period][1:] == pytest.approx(
            RankedScores.of(period_df, [], "label", "p").auc().first(), abs=0.0012
        )

    pdf = df.toPandas()
    positives = pdf.p[pdf.label == 1]
    negatives = np.sort(pdf.p[pdf.label == 0])[::-1]

    def max_tpr_at(fpr):
        return (
            0.0
            if fpr < 0
            else (
                1.0
                if fpr >= 1
                else (positives > negatives[int(fpr * len(negatives))]).mean()
            )
        )

    curve = [tpr for _, tpr in sorted(roc_by_percent(df, [], "label", "p").collect())]
    assert len(curve) == 101 and curve == sorted(curve) and curve[-1] == 1
    assert all(
        max_tpr_at(n / 100 - 0.002) - 0.002
        <= tpr
        <= max_tpr_at(n / 100 + 0.002) + 0.002
        for n, tpr in enumerate(curve)
    )


def test_sketch_jobs_on_sample_tables(spark, tables):
    query = """SELECT model_name, strftime(scored_at, '%Y-%m'), cancelled, score FROM risk_scores
                   WHERE cancelled IN (0, 1) AND score BETWEEN 0 AND 1"""
    rows_by_model_period = defaultdict(list)
    for model, month, label, score in arrow_to_tuples(run_duckdb_query(tables, query)):
        for period in filter(None, (month, "all")):
            rows_by_model_period[model, period].append((label, score))
    estimates = evaluation.approx_roc_auc(spark, tables).collect()
    assert {row[:2] for row in estimates} == set(rows_by_model_period)
    for model, period, positives, negatives, auc in estimates:
        labels, scores = zip(*rows_by_model_period[model, period])
        assert (positives, negatives) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(pairwise_auc(labels, scores), abs=0.0012)
    point_counts_df = (
        evaluation.approx_roc_curve(spark, tables).groupBy("model_name").count()
    )
    assert_rows(
        point_counts_df,
        {(row.model_name, 101) for row in estimates if row.roc_auc_score is not None},
    )
