"""Tests for the random forest jobs, covering row counts, invariants and holdout metrics."""

import math
from datetime import date
from itertools import pairwise

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from holdfast.models.classifier import Classifier, Target
from holdfast.models.evaluation import evaluate_models
from holdfast.models.forest import ForestSettings
from holdfast.models.scoring import ScoringSettings, score_table
from holdfast.models.segments import fit_per_segment
from holdfast.models.validation import backtest
from holdfast.operators.splits import train_test_split
from holdfast.plans import expected_sql, scoring, streams, telco, training
from holdfast.streaming.broker import read_parquet_stream
from holdfast.streaming.scoring import RequestScoringJob
from holdfast.workspace import small_table
from tests.support import (
    assert_rows,
    delete_last_checkpoint_commit,
    run_duckdb_query,
    arrow_to_tuples,
)

LABELLED = "subscriber_snapshots WHERE cancelled IN (0, 1)"


def count(tables, from_clause):
    return run_duckdb_query(tables, f"SELECT count(*) FROM {from_clause}")[0][0].as_py()


def expected_split_sizes(row_count):
    return row_count - math.ceil(row_count / 4), math.ceil(row_count / 4)


def mean_difference(df, column, cond_a, cond_b):
    return df.selectExpr(
        f"avg({column}) FILTER (WHERE {cond_a}) - avg({column}) FILTER (WHERE {cond_b})"
    ).first()[0]


@pytest.fixture(scope="module")
def standard(spark, tables, tmp_path_factory):
    """Run the standard training job and return its metrics and stored run."""
    work_dir = tmp_path_factory.mktemp("standard")
    metrics = training.train_and_evaluate(spark, tables, str(work_dir)).first()
    store = telco.model_store(spark, work_dir)
    return metrics, store.run(store.staged(telco.MODEL_NAME).run_id)


@pytest.fixture(scope="module")
def requests(spark, tables):
    return telco.read(spark, tables, "scoring_requests").distinct()


def test_standard_job_stores_run_settings_and_artifacts(tables, standard):
    metrics, run = standard
    assert metrics[:2] == expected_split_sizes(count(tables, LABELLED))
    assert 0.72 < metrics.test_roc_auc_score < 0.92
    assert run.settings()["forest"]["n_estimators"] == 100
    assert run.table("input_example").count() == 5
    assert list(run.folder.read_json("input_schema.json")) == [
        "snapshot_id",
        *telco.BASE_FEATURES,
    ]
    matrix_totals_df = (
        run.table("confusion_matrix")
        .groupBy("split_name")
        .agg(F.count("*"), F.sum("row_count"))
    )
    assert_rows(
        matrix_totals_df,
        [("training", 4, metrics.train_count), ("test", 4, metrics.test_count)],
    )
    for curve, rate_column in (
        ("roc_curve", "tpr"),
        ("precision_recall_curve", "recall_score"),
    ):
        ranges_df = (
            run.table(curve)
            .groupBy("split_name")
            .agg(F.min(rate_column), F.max(rate_column))
        )
        assert_rows(ranges_df, [("training", 0.0, 1.0), ("test", 0.0, 1.0)])


def test_metrics_match_mllib_evaluators_on_holdout_predictions(spark, tables, standard):
    predictions_df = training.predict_holdout(spark, tables)
    assert predictions_df.filter("prediction != int(probability > 0.5)").isEmpty()
    for split in ("training", "test"):
        split_df = predictions_df.filter(F.col("split_name") == split).selectExpr(
            "double(cancelled) AS label",
            "probability AS rawPrediction",
            "double(prediction) AS prediction",
        )
        expected = {
            "roc_auc_score": BinaryClassificationEvaluator(numBins=0).evaluate(split_df)
        }
        mllib_names = {
            "accuracy": "accuracy",
            "precision": "weightedPrecision",
            "recall": "weightedRecall",
            "f1": "f1",
        }
        for name, mllib_name in mllib_names.items():
            expected[f"{name}_score"] = MulticlassClassificationEvaluator(
                metricName=mllib_name
            ).evaluate(split_df)
        assert {
            name: standard[0][f"{split}_{name}"] for name in expected
        } == pytest.approx(expected, abs=1e-9)


def test_feature_tables_improve_auc(spark, tables, standard):
    metrics = training.train_with_feature_tables(spark, tables).first()
    assert metrics[:2] == standard[0][:2]
    assert max(0.76, standard[0].test_roc_auc_score) < metrics.test_roc_auc_score < 0.95
    conditions = [
        "customer_profiles f WHERE true",
        "billing_features f WHERE billed_at <= observed_at",
    ]
    conditions += ["usage_feed f WHERE measured_at <= observed_at"]
    from_clauses = (
        f"{LABELLED} AND EXISTS (FROM {c} AND f.customer_id = subscriber_snapshots.customer_id)"
        for c in conditions
    )
    assert metrics[2:5] == tuple(
        count(tables, from_clause) for from_clause in from_clauses
    )


def test_multiclass_job_trains_four_classes(spark, tables, requests, tmp_path):
    metrics = training.train_multiclass_outcome(spark, tables, str(tmp_path)).first()
    assert metrics[:3] == (
        4,
        *expected_split_sizes(
            count(tables, "subscriber_snapshots WHERE outcome IS NOT NULL")
        ),
    )
    assert 0.68 < metrics.test_roc_auc_score < 0.9
    assert metrics.test_recall_score == pytest.approx(metrics.test_accuracy_score)
    _, model = telco.model_store(spark, tmp_path).load("outcome")
    assert {row.prediction for row in model.score(requests).collect()} <= set(
        telco.CLASSES["outcome"]
    )


def test_class_probabilities(spark, tables, requests):
    scored_df = scoring.predict_class_probabilities(spark, tables).join(
        requests, "request_id"
    )
    normalised_df = scored_df.filter(
        "abs(p_disconnected + p_downgraded + p_ported_out + p_stayed - 1) < 1e-9"
    )
    assert normalised_df.count() == requests.count()
    assert (
        mean_difference(
            scored_df,
            "p_stayed",
            "contract_type = 'two_year'",
            "contract_type = 'monthly'",
        )
        > 0.04
    )
    assert (
        mean_difference(
            scored_df, "p_downgraded", "monthly_charge > 80", "monthly_charge < 50"
        )
        > 0
    )


def test_retraining_registers_versions_and_stream_uses_staged_model(
    spark, tables, requests, tmp_path, folder
):
    versions = sorted(
        training.retrain_and_register(spark, tables, str(tmp_path)).collect()
    )
    expected = [
        (
            version_no,
            cutoff,
            stage,
            *expected_split_sizes(
                count(tables, f"{LABELLED} AND observed_at < '{cutoff}'")
            ),
        )
        for version_no, cutoff, stage in zip(
            (1, 2), telco.RETRAINING_DATES, ("Archived", "Staging")
        )
    ]
    assert [version[:5] for version in versions] == expected
    assert all(version.test_roc_auc_score > 0.7 for version in versions)

    store = telco.model_store(spark, tmp_path)
    input_dir = str(tmp_path / "inbox")
    artifacts = {
        "confusion_matrix",
        "roc_curve",
        "precision_recall_curve",
        "input_example",
        "input_schema.json",
    }
    assert [artifacts <= set(run.folder.names()) for run in store.runs()] == [
        True,
        True,
    ]
    settings = ScoringSettings(f"{tmp_path}/store", telco.MODEL_NAME, ["request_id"])
    early_df = requests.filter("requested_at < '2025-01-16'")
    expected = []
    # The second write redelivers the earlier requests, and the first micro-batch is also replayed.
    for version, input_df, new_df in (
        (1, early_df, early_df),
        (2, requests.union(requests), requests.subtract(early_df)),
    ):
        store.move(telco.MODEL_NAME, version, "Staging")
        input_df.write.mode("append").parquet(input_dir)
        job = RequestScoringJob(folder, telco.REQUEST_FILE_SCHEMA, settings)
        streamed_df = job.catch_up(
            read_parquet_stream(spark, input_dir, telco.REQUEST_FILE_SCHEMA)
        )
        delete_last_checkpoint_commit(folder.path)
        expected += score_table(new_df, settings, str(tmp_path / "batch")).collect()
    assert {row.model_version for row in expected} == {1, 2}
    assert_rows(streamed_df, expected)


def test_tree_summaries_and_feature_importances(spark, tables):
    trees = training.fit_random_forest(spark, tables).collect()
    features = {
        row.feature: row
        for row in training.feature_importances(spark, tables).collect()
    }
    vector_size = sum(row.slot_count for row in features.values())
    assert sorted(tree[:4] for tree in trees) == [
        (n, count(tables, LABELLED), vector_size, math.isqrt(vector_size))
        for n in range(100)
    ]
    assert all(tree.depth < tree.leaf_count <= 2**tree.depth for tree in trees)
    assert max(tree.depth for tree in trees) == 4
    assert len({tree.root_feature for tree in trees} & set(features)) >= 3
    assert sum(row.importance for row in features.values()) == pytest.approx(1)
    assert (
        max(features.values(), key=lambda row: row.importance).feature
        == "contract_type"
    )
    assert (
        features["legacy_rating"][1:] == (0, 0.0)
        and features["paperless"].importance < 0.05
    )


def test_contract_type_has_highest_permutation_importance(spark, tables, standard):
    report = {
        row.feature: row
        for row in training.permutation_importance(spark, tables).collect()
    }
    assert set(report) == set(telco.BASE_FEATURES)
    assert {row[1:3] for row in report.values()} == {
        (standard[0].test_count, standard[0].test_roc_auc_score)
    }
    assert max(report.values(), key=lambda row: row.auc_drop).feature == "contract_type"
    assert (
        report["legacy_rating"].auc_drop == 0
        and abs(report["paperless"].auc_drop) < 0.01
    )


def test_feature_elimination_drops_uninformative_features(spark, tables, standard):
    steps = sorted(training.eliminate_features(spark, tables).collect())
    assert [step.feature_count for step in steps] == [9, 8, 7, 6, 5, 4]
    assert steps[0].test_roc_auc_score == standard[0].test_roc_auc_score
    for before, after in pairwise(steps):
        assert after.features.split(",") == [
            name
            for name in before.features.split(",")
            if name != before.dropped_feature
        ]
    selected_features = set(steps[-1].features.split(","))
    assert "contract_type" in selected_features and not selected_features & {
        "legacy_rating",
        "paperless",
    }
    assert steps[-1].dropped_feature is None and steps[-1].test_roc_auc_score > 0.7


def test_single_tree_node_counts_match_labelled_rows(spark, tables):
    nodes = {
        node.node_no: node
        for node in training.grow_single_tree(spark, tables).collect()
    }
    assert sum(
        node.row_count for node in nodes.values() if not node.split_feature
    ) == count(tables, LABELLED)
    feature, threshold = nodes[1][-2:]
    imputed_expr = f"coalesce({feature}, (SELECT median({feature}) FROM {LABELLED}))"
    assert nodes[2].row_count == count(
        tables, f"{LABELLED} AND {imputed_expr} <= {threshold}"
    )


def test_cross_validation_tests_every_row_once(spark, tables):
    folds = sorted(training.cross_validate_forest(spark, tables).collect())
    total = count(tables, LABELLED)
    positives = count(tables, f"{LABELLED} AND cancelled = 1")
    assert [fold.test_positives for fold in folds] == [
        positives // 5 + (n < positives % 5) for n in range(5)
    ]
    assert sum(fold.test_count for fold in folds) == total
    assert all(
        fold.train_count + fold.test_count == total and 0.7 < fold.roc_auc_score < 0.92
        for fold in folds
    )


def test_tuning_tests_and_stores_only_best_model(spark, tables, standard, tmp_path):
    grid = training.tune_forest(spark, tables, str(tmp_path)).collect()
    (best,) = [row for row in grid if row.is_best]
    assert len({row[:2] for row in grid}) == 6
    assert {row[2:5] for row in grid} == {
        (*expected_split_sizes(standard[0].train_count), standard[0].test_count)
    }
    assert (
        best.validation_auc == max(row.validation_auc for row in grid)
        and best.test_auc > 0.72
    )
    assert sum(row.test_auc is not None for row in grid) == 1
    (run,) = telco.model_store(spark, tmp_path).runs()
    model = run.model()
    assert (model.settings.max_depth, model.training_rows) == (
        best.max_depth,
        standard[0].train_count,
    )


def test_backtest_trains_only_on_earlier_data(spark, tables):
    quarters = sorted(training.backtest_by_quarter(spark, tables).collect())
    assert len(quarters) == 3
    for quarter, (start, end) in zip(quarters, training.BACKTEST_QUARTERS):
        n_before_start, n_before_end = (
            count(tables, f"{LABELLED} AND observed_at < '{day}'")
            for day in (start, end)
        )
        assert (
            quarter[:3] == (start, n_before_start, n_before_end - n_before_start)
            and quarter.roc_auc_score > 0.7
        )
        assert quarter.mean_probability == pytest.approx(
            quarter.test_positives / quarter.test_count, abs=0.07
        )


def test_backtest_metrics_are_null_when_period_lacks_a_class(spark):
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    rows = [(1, 1, 0, days[0]), (2, 2, 1, days[0]), (3, 3, 1, days[1]), (4, 4, 0, None)]
    df = small_table(spark, rows, "id int, x int, label int, day date")
    report_df = backtest(
        df,
        Target(["id"], ["x"], "label"),
        ForestSettings(),
        "day",
        list(pairwise(days)),
    )
    assert_rows(
        report_df, [(days[0], 0, 2, 1, None, None), (days[1], 2, 1, 1, None, None)]
    )


def test_balanced_class_weights_improve_cancellation_recall(spark, tables, standard):
    stayed, cancelled = sorted(training.train_class_weighted(spark, tables).collect())
    assert stayed.test_count + cancelled.test_count == standard[0].test_count
    for row in (stayed, cancelled):
        assert row.class_weight == pytest.approx(
            standard[0].train_count / (2 * row.train_count)
        )
        assert row.weighted_recall > 0.55
    assert cancelled.weighted_recall > cancelled.plain_recall


def test_trains_one_model_per_segment_meeting_min_class_size(spark, tables, tmp_path):
    report_df = training.train_per_segment(spark, tables, str(tmp_path))
    query = """
        SELECT segment, count(*) AS n, sum(cancelled)::BIGINT AS positives,
               least(positives, n - positives) >= 20 AS trained, if(trained, (n + 3) // 4, NULL)
        FROM subscriber_snapshots JOIN customer_profiles USING (customer_id)
        WHERE cancelled IN (0, 1) AND segment IS NOT NULL GROUP BY segment"""
    assert_rows(
        report_df.drop("test_roc_auc_score"),
        arrow_to_tuples(run_duckdb_query(tables, query)),
    )
    assert (
        report_df.filter("row_count >= 2500")
        .agg(F.min("test_roc_auc_score"))
        .first()[0]
        > 0.7
    )
    runs = telco.model_store(spark, tmp_path).runs()
    stored_train_counts = [
        (run.settings()["segment"], run.model().training_rows) for run in runs
    ]
    assert_rows(
        report_df.filter("trained").selectExpr("segment", "row_count - test_count"),
        stored_train_counts,
    )


def test_segment_models_match_standalone_models_on_skewed_data(spark, tmp_path):
    segment = "CASE WHEN id < 6000 THEN 'giant' WHEN id < 6400 THEN string(id % 8) ELSE concat('tiny', id % 300) END"
    df = spark.range(7_000).selectExpr(
        "id",
        f"{segment} AS segment",
        "nullif(id % 11, 3) AS x",
        "string(id % 5) AS kind",
        "int(id % 33 < 9) AS label",
    )
    target = Target(["id"], ["x", "kind"], "label")
    forest_settings = ForestSettings(n_estimators=3)
    store = telco.model_store(spark, tmp_path)
    report_df = fit_per_segment(
        df, "segment", target, forest_settings, telco.SPLIT, store, min_class_size=5
    )
    assert_rows(
        report_df.groupBy("trained").agg(F.count("*"), F.count("run_id")),
        [(True, 9, 9), (False, 300, 0)],
    )
    for row in report_df.filter("segment IN ('giant', '3')").collect():
        train_df, test_df = train_test_split(
            df.filter(F.col("segment") == row.segment), ["id"], "label", telco.SPLIT
        )
        standalone_model = Classifier.fit(train_df, target, forest_settings)
        assert_rows(
            store.run(row.run_id).model().score(test_df),
            standalone_model.score(test_df).collect(),
        )
        assert row.test_roc_auc_score == pytest.approx(
            evaluate_models([(standalone_model, test_df)])[0].roc_auc_score
        )
    untrained_df = fit_per_segment(
        df, "segment", target, forest_settings, telco.SPLIT, store, min_class_size=9_999
    )
    assert untrained_df.filter("run_id IS NULL").count() == 309


def test_stored_model_applies_same_feature_lookups_in_batch_and_streaming(
    spark, tables
):
    batch_df = scoring.score_with_lookups(spark, tables)
    streamed_df = streams.score_stream_with_lookups(spark, tables)
    common_columns = [name for name in batch_df.columns if name in streamed_df.columns]
    assert_rows(
        streamed_df.select(*common_columns), batch_df.select(*common_columns).collect()
    )
    query = """
        SELECT request_id, credit_score, days_overdue, dropped_calls, segment, usage_id
        FROM scoring_requests r
        LEFT JOIN customer_profiles p ON p.customer_id = r.customer_id
        ASOF LEFT JOIN billing_features b ON b.customer_id = r.customer_id AND billed_at <= requested_at
        LEFT JOIN usage_feed u ON u.customer_id = r.customer_id AND measured_at <= requested_at
        QUALIFY row_number() OVER (
            PARTITION BY request_id ORDER BY measured_at DESC, loaded_at DESC, usage_id DESC
        ) = 1"""
    features_df = batch_df.drop("probability", "prediction").join(
        streamed_df.select("request_id", "segment", "usage_id"), "request_id"
    )
    assert_rows(features_df, arrow_to_tuples(run_duckdb_query(tables, query)))
    high_risk = "days_overdue >= 12 AND dropped_calls >= 5"
    low_risk = "days_overdue < 12 AND dropped_calls < 5"
    assert mean_difference(batch_df, "probability", high_risk, low_risk) > 0.04
