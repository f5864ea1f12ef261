"""Tests for model promotion, prediction explanations, drift, and feature tables persisted across jobs."""

import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.models.classifier import Classifier, Target
from holdfast.models.explanation import explain, load_nodes
from holdfast.models.forest import ForestSettings
from holdfast.models.store import ModelStore
from holdfast.operators.drift import population_stability
from holdfast.operators.ranking_metrics import paired_aucs
from holdfast.plans import lifecycle, scoring, telco, training
from holdfast.workspace import small_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    arrow_to_tuples,
)

SCORING_SUBPROCESS_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from holdfast.plans.lifecycle import STEPS

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
STEPS["score"](SparkSession.builder.master("local[2]").config(map=settings).getOrCreate(), *sys.argv[1:])
"""

LATEST_CUSTOMER_FEATURES_SQL = """
    WITH latest AS (
        SELECT customer_id, snapshot_id FROM subscriber_snapshots
        WHERE customer_id IS NOT NULL AND observed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY observed_at DESC, snapshot_id DESC) = 1
    ), bills AS (
        FROM billing_features WHERE billed_at <= '2025-02-01'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY billed_at DESC) = 1
    ), usage AS (
        FROM usage_feed WHERE measured_at <= '2025-02-01'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY (measured_at, loaded_at, usage_id) DESC) = 1
    )
    SELECT customer_id, snapshot_id, credit_score, billed_at, days_overdue, usage_id, dropped_calls
    FROM latest LEFT JOIN customer_profiles USING (customer_id)
    LEFT JOIN bills USING (customer_id) LEFT JOIN usage USING (customer_id)"""


def entropy_times_rows(counts):
    return -sum(count * np.log2(count / sum(counts)) for count in counts if count)


def test_paired_auc_standard_error_matches_delong(spark, either_size):
    rng = np.random.default_rng(4)
    labels = rng.random(150) < 0.3
    scores_a = (labels + rng.normal(size=150)).round(1)
    scores_b = (scores_a + rng.normal(size=150)).round()
    wins = [
        (np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2
        for scores in (scores_a, scores_b)
    ]
    mean_diffs = [(wins[0] - wins[1]).mean(axis=axis) for axis in (0, 1)]
    std_error = np.sqrt(sum(diffs.var(ddof=1) / len(diffs) for diffs in mean_diffs))

    df = small_table(
        spark,
        list(zip(labels.astype(int), scores_a, scores_b)),
        "label int, a double, b double",
    )
    assert_rows(
        paired_aucs(df, "label", "a", "b"),
        [(150, labels.sum(), wins[0].mean(), wins[1].mean(), std_error)],
    )
    single_positive_df = small_table(
        spark, [(1, 0.5, 0.5), (0, 0.1, 0.2), (0, 0.3, 0.9)], df.schema.toDDL()
    )
    assert_rows(
        paired_aucs(single_positive_df, "label", "a", "b"), [(3, 1, None, None, None)]
    )


def test_promotes_significantly_better_model_and_rejects_worse_model(
    spark, tables, tmp_path
):
    better, worse = sorted(
        lifecycle.promote_if_better(spark, tables, str(tmp_path)).collect()
    )
    holdout_sql = "FROM subscriber_snapshots WHERE cancelled IN (0, 1) AND observed_at >= '2024-10-01'"
    (counts,) = arrow_to_tuples(
        run_duckdb_query(
            tables, f"SELECT count(*), sum(cancelled)::BIGINT {holdout_sql}"
        )
    )
    assert (better[:4], worse[:4]) == ((2, 1, *counts), (3, 2, *counts))
    assert (
        better.promoted
        and better.staging_auc - better.production_auc > 1.96 * better.std_error > 0
    )
    assert (
        not worse.promoted
        and 0.7 < worse.staging_auc < worse.production_auc == better.staging_auc
    )

    store = telco.model_store(spark, tmp_path)
    assert [version.stage for version in store.versions(telco.MODEL_NAME)] == [
        "Archived",
        "Production",
        "Staging",
    ]
    assert store.comparisons(telco.MODEL_NAME) == [better.asDict(), worse.asDict()]


def test_new_process_scores_with_published_and_extended_feature_tables(
    spark, tiny_tables, tmp_path
):
    for step in ("publish", "train", "extend"):
        lifecycle.STEPS[step](spark, tiny_tables, str(tmp_path))
    paths_before = set((tmp_path / "features").rglob("*"))
    lifecycle.STEPS["extend"](spark, tiny_tables, str(tmp_path))
    assert paths_before == set((tmp_path / "features").rglob("*"))

    command = [
        sys.executable,
        "-c",
        SCORING_SUBPROCESS_SCRIPT,
        os.path.abspath(tiny_tables),
        tmp_path,
    ]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:7]),
        tiny_tables,
        LATEST_CUSTOMER_FEATURES_SQL,
    )
    assert predictions_df.filter("prediction != int(probability > 0.5)").isEmpty()


def test_exported_nodes_have_consistent_counts_and_keep_same_class_leaves(
    spark, tables
):
    nodes = {
        (row.tree_no, row.node_no): row
        for row in training.export_forest_nodes(spark, tables).collect()
    }
    totals = dict(
        telco.labelled_snapshots(spark, tables, "outcome")
        .groupBy("outcome")
        .count()
        .collect()
    )
    assert all(
        nodes[tree_no, 1].class_counts == [totals[label] for label in sorted(totals)]
        for tree_no in range(100)
    )
    gains, trees_with_same_class_leaves = [], set()
    for (tree_no, node_no), node in nodes.items():
        assert (
            (node.split_slot is None)
            == (node.threshold is None)
            == ((tree_no, 2 * node_no) not in nodes)
        )
        if node.split_slot is not None:
            children = [nodes[tree_no, 2 * node_no], nodes[tree_no, 2 * node_no + 1]]
            counts = np.array([child.class_counts for child in children])
            assert list(counts.sum(axis=0)) == node.class_counts
            gains.append(
                entropy_times_rows(node.class_counts)
                - sum(map(entropy_times_rows, counts))
            )
            if (
                all(child.split_slot is None for child in children)
                and len(set(counts.argmax(axis=1))) == 1
            ):
                trees_with_same_class_leaves.add(tree_no)
    assert min(gains) >= 0.0001 * sum(totals.values()) and sum(gains) > 8 * sum(
        totals.values()
    )
    assert len(trees_with_same_class_leaves) > 50


def test_baseline_and_contributions_sum_to_saved_model_probability(
    spark, tables, tmp_path
):
    explained_df = scoring.explain_predictions(spark, tables, str(tmp_path))
    scored_df = scoring.score_saved_model(spark, tables, str(tmp_path)).selectExpr(
        "request_id", "probability AS scored"
    )
    requests_df = telco.distinct_requests(spark, tables, ["contract_type"])
    rows = (
        explained_df.join(scored_df, "request_id")
        .join(requests_df, "request_id")
        .collect()
    )
    assert len(rows) == requests_df.count()
    for row in rows:
        assert [
            row.probability,
            row.baseline + sum(row.contributions),
        ] == pytest.approx([row.scored] * 2, abs=1e-9)
        assert row.contributions[telco.BASE_FEATURES.index("legacy_rating")] == 0
    monthly_mean, two_year_mean = (
        np.mean([row.contributions[1] for row in rows if row.contract_type == kind])
        for kind in ("monthly", "two_year")
    )
    assert monthly_mean > 0.03 and two_year_mean < -0.03


def test_high_cardinality_category_split_is_attributed_to_source_column(spark, folder):
    df = spark.range(400).selectExpr(
        "id", "1 AS flat", "string(id % 100) AS kind", "int(id % 100 = 0) AS label"
    )
    stump_settings = ForestSettings(n_estimators=1, bootstrap=False, max_features=None)
    run = ModelStore(spark, folder.path).start_run("stump", {})
    run.save_model(
        Classifier.fit(df, Target(["id"], ["flat", "kind"], "label"), stump_settings)
    )
    nodes = {
        node.number: (node.slot, node.threshold, node.class_weights)
        for node in load_nodes(run)
    }
    assert nodes == {
        1: (1, 0.5, [396, 4]),
        2: (None, None, [396, 0]),
        3: (None, None, [0, 4]),
    }
    assert_rows(
        explain(run, df.filter("id < 2"), ["id"]),
        [(0, 1.0, 0.01, [0.0, 0.99]), (1, 0.0, 0.01, [0.0, -0.01])],
    )


def test_impurity_decrease_is_weighted_by_node_row_fraction(spark):
    df = spark.range(1_000).selectExpr("id", "int(id < 20) AS x", "int(id < 10) AS y")
    df = df.withColumn("label", F.expr("int(id BETWEEN 5 AND 19)"))
    settings = ForestSettings(
        n_estimators=1, bootstrap=False, max_features=None, n_jobs=-1, verbose=1
    )
    # The second split reduces impurity by 0.125 on 2% of the rows.
    for cutoff, node_count in ((0.002, 5), (0.003, 3)):
        model = Classifier.fit(
            df,
            Target(["id"], ["x", "y"], "label"),
            replace(settings, min_impurity_decrease=cutoff),
        )
        assert model.forest.tree_shapes()[0].node_count == node_count


def test_psi_is_zero_for_identical_distributions_and_null_for_empty_population(
    spark, either_size
):
    df = spark.range(200).selectExpr(
        "id", "id % 100 AS x", "nullif(bin(id % 2), '0') AS kind", "double('NaN') AS no"
    )
    features = ["x", "kind", "no"]
    is_new = F.col("id") >= 100
    assert_rows(
        population_stability(df, is_new, features),
        [("x", 10, 0.0), ("kind", 2, 0.0), ("no", 1, 0.0)],
    )
    no_baseline_df = population_stability(df.filter(is_new), is_new, features)
    assert_rows(no_baseline_df, [("x", 1, None), ("kind", 2, None), ("no", 1, None)])
    assert_rows(
        population_stability(df.filter("false"), is_new, features),
        [(name, 0, None) for name in features],
    )
