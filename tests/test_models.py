import math
import random
from dataclasses import replace
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from holdfast.models.classifier import Classifier, Target, Trainer
from holdfast.models.evaluation import evaluate_models
from holdfast.models.exact_tree import fit_exact_tree
from holdfast.models.forest import ForestSettings
from holdfast.models.store import ModelStore
from holdfast.operators.splits import train_test_split
from holdfast.settings import build_settings
from holdfast.workspace import small_table
from tests.support import assert_rows, arrow_to_tuples

SMALL_FOREST = ForestSettings(n_estimators=12)
TARGET = Target(["id"], ["x", "kind", "noise", "empty"], "label")


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic dataset whose labels follow a known rule, with missing values in every feature."""
    rng = random.Random(8)
    rows = []
    for row_id in range(900):
        x = rng.random()
        kind = rng.choice(["a", "b", "", None])
        tier = 10 if kind is None else 2 if x > 0.6 else -1
        rows.append(
            (
                row_id,
                x if row_id % 20 else float("nan"),
                kind,
                rng.choice([None, 1, 2]),
                None,
                int(tier > 0),
                tier,
            )
        )
    df = small_table(
        spark,
        rows,
        "id int, x double, kind string, noise int, empty double, label int, tier bigint",
    )
    df.createOrReplaceTempView("planted")
    return df


@pytest.fixture(scope="module")
def trainer(planted):
    return Trainer.on(planted.filter("id < 600"), TARGET)


@pytest.fixture(scope="module")
def model(trainer):
    return trainer.fit(SMALL_FOREST)


def scores(model, df):
    return sorted(
        arrow_to_tuples(
            model.score(df).select("id", "probabilities", "prediction").toArrow()
        )
    )


@pytest.mark.parametrize(
    "max_features, width, expected",
    [
        ("auto", 7, 2),
        ("sqrt", 36, 6),
        ("log2", 31, 4),
        ("log2", 1, 1),
        (None, 7, 7),
        (1, 7, 1),
        (1.0, 7, 7),
        (0.5, 7, 3),
    ],
)
def test_candidates_per_node(max_features, width, expected):
    assert (
        ForestSettings(max_features=max_features).candidates_per_node(width) == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"max_depth": 31},
        {"n_estimators": 0},
        {"criterion": "mse"},
        {"max_features": "half"},
        {"ccp_alpha": 0.1},
    ]
    + [
        {"class_weight": "balanced_subsample"},
        {"bootstrap": False, "max_samples": 0.5},
        {"min_samples_leaf": 1.5},
    ],
)
def test_unsupported_forest_settings_are_rejected(settings):
    with pytest.raises(ValueError, match="unsupported"):
        build_settings(ForestSettings, settings)


def test_forest_learns_known_rule(model, planted):
    (holdout_metrics,) = evaluate_models([(model, planted.filter("id >= 600"))])
    assert (
        holdout_metrics.row_count == 300
        and holdout_metrics.roc_auc_score > 0.97
        and holdout_metrics.accuracy_score > 0.9
    )
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["empty"] == 0 and importances["noise"] < 0.05


def test_forest_is_independent_of_partitioning_and_row_order(model, planted):
    shuffled_df = planted.filter("id < 600").repartition(5).sortWithinPartitions("x")
    assert scores(Classifier.fit(shuffled_df, TARGET, SMALL_FOREST), planted) == scores(
        model, planted
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize(
    "shares", [[(0.9, 0.1), (0.6, 0.4)], [(0.6, 0.4, 0.0), (0.6, 0.0, 0.4)]]
)
def test_leaves_with_same_prediction_keep_distinct_probabilities(
    spark, folder, criterion, shares
):
    samples = [
        (x, label)
        for x in (0, 1)
        for label, fraction in enumerate(shares[x])
        for _ in range(round(100 * fraction))
    ]
    df = small_table(
        spark,
        [(n, *sample) for n, sample in enumerate(samples)],
        "id int, x int, label int",
    )
    settings = ForestSettings(n_estimators=1, bootstrap=False, criterion=criterion)
    stump = Classifier.fit(df, Target(["id"], ["x"], "label"), settings)
    stump.save(folder)
    for model in (stump, Classifier.load(folder)):
        scored_df = (
            model.score(df).select("x", "probabilities", "prediction").distinct()
        )
        assert_rows(
            scored_df, [(x, probabilities, 0) for x, probabilities in enumerate(shares)]
        )


def test_model_records_number_of_trees_at_depth_limit(
    trainer, folder, monkeypatch, caplog
):
    monkeypatch.setattr("holdfast.models.forest._DEEPEST_TREE", 1)
    trainer.fit(ForestSettings(n_estimators=3, max_depth=None, max_features=None)).save(
        folder
    )
    assert (
        Classifier.load(folder).forest.trees_at_depth_limit == 3
        and "3 trees were stopped" in caplog.text
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"criterion": "entropy", "max_depth": None, "min_samples_leaf": 0.02},
        {"class_weight": {"1": 3}, "max_samples": 300, "random_state": 1},
    ],
)
def test_alternative_hyperparameters_change_scores_and_keep_high_auc(
    trainer, model, planted, changes
):
    other_model = trainer.fit(replace(SMALL_FOREST, **changes))
    assert scores(other_model, planted) != scores(model, planted)
    assert (
        evaluate_models([(other_model, planted.filter("id >= 600"))])[0].roc_auc_score
        > 0.95
    )


@pytest.mark.parametrize("label, classes", [("label", [0, 1]), ("tier", [-1, 2, 10])])
def test_save_load_round_trip_preserves_scores(planted, folder, label, classes):
    fitted_model = Classifier.fit(planted, replace(TARGET, label=label), SMALL_FOREST)
    fitted_model.save(folder)
    unseen_df = planted.withColumns(
        {"kind": F.nullif(F.upper("kind"), F.lit("A")), "empty": F.lit(5.0)}
    ).drop(label)
    loaded_scores = scores(Classifier.load(folder), unseen_df)
    assert (
        fitted_model.classes == classes
        and loaded_scores == scores(fitted_model, unseen_df)
        and len(loaded_scores) == 900
    )
    assert all(
        math.isclose(sum(p), 1) and predicted == classes[p.index(max(p))]
        for _, p, predicted in loaded_scores
    )


def test_fit_and_predict_on_tiny_numeric_dataset_with_missing_values(spark):
    nan = float("nan")
    rows = [
        (1, nan, 3, "no"),
        (2, 8.5, None, "yes"),
        (3, 1.0, 2, "no"),
        (4, 2.0, 0, "no"),
        (5, nan, 9, "yes"),
    ]
    df = small_table(spark, rows, "id int, a double, b int, label string")
    classifier = Classifier.fit(
        df, Target(["id"], ["a", "b"], "label"), ForestSettings(n_estimators=4)
    )
    assert (
        classifier.score(df)
        .filter("prediction IN ('yes', 'no') AND probability BETWEEN 0 AND 1")
        .count()
        == 5
    )


def test_high_cardinality_categorical_feature(spark, folder, either_size):
    df = spark.range(1_500).selectExpr(
        "id", "string(if(id % 3 = 0, -1, id % 400)) AS handset", "id % 3 = 0 AS label"
    )
    settings = ForestSettings(n_estimators=3, max_features=None)
    Classifier.fit(df, Target(["id"], ["handset"], "label"), settings).save(folder)
    loaded_model = Classifier.load(folder)
    assert loaded_model.preparation.width == 401
    assert loaded_model.score(df).filter("prediction = label").count() == 1_500


def test_holdout_rows_do_not_leak_into_training(spark, planted):
    train_df, test_df = train_test_split(planted, TARGET.keys, TARGET.label)
    altered_df = train_df.union(
        test_df.withColumns({"x": F.lit(1e6), "kind": F.lit("new")})
    )
    train_dfs = (train_df, train_test_split(altered_df, TARGET.keys, TARGET.label)[0])
    before, after = (Classifier.fit(df, TARGET, SMALL_FOREST) for df in train_dfs)
    assert scores(before, planted) == scores(after, planted)


def test_invalid_training_data_is_rejected(planted):
    for df, target, message in [
        (planted.filter("label = 1"), TARGET, "between 2 and"),
        (planted, replace(TARGET, features=["x"], label="noise"), "is missing"),
        (planted, replace(TARGET, features=["x", "id"]), "cannot be features"),
        (planted, replace(TARGET, features=["empty"]), "no feature has a value"),
    ]:
        with pytest.raises(ValueError, match=message):
            Classifier.fit(df, target, SMALL_FOREST)


def test_model_version_stage_transitions(spark, model, folder):
    store = ModelStore(spark, folder.path)
    with pytest.raises(LookupError, match="no version in Staging"):
        store.load("risk")
    run = store.start_run("trial", {})
    with pytest.raises(ValueError, match="no saved model"):
        store.register("risk", run)
    run.save_model(model)
    store.register("risk", run)
    store.move("risk", 1, "Production")
    store.register("risk", run)
    store.register("risk", run)
    assert [version.stage for version in store.versions("risk")] == [
        "Production",
        "Archived",
        "Staging",
    ]
    store.move("risk", 2, "Production")
    assert [version.stage for version in store.versions("risk")] == [
        "Archived",
        "Production",
        "Staging",
    ]
    assert store.load("risk", "Production")[0].version == 2
    with pytest.raises(ValueError, match="cannot name a folder"):
        store.register("../elsewhere", run)


def brute_force_tree(rows, feature_names, node_id=1):
    def weighted_gini(subset):
        positives = sum(row[-1] for row in subset)
        return Fraction(2 * positives * (len(subset) - positives), len(subset))

    def split_rows(feature, threshold):
        return [row for row in rows if row[feature] <= threshold], [
            row for row in rows if row[feature] > threshold
        ]

    candidates = [
        (f, (a + b) / 2)
        for f in range(len(feature_names))
        for a, b in pairwise(sorted({row[f] for row in rows}))
    ]
    node = (node_id, node_id.bit_length() - 1, len(rows), sum(row[-1] for row in rows))
    if not candidates or not weighted_gini(rows) or node[1] == 3:
        return [(*node, None, None)]
    feature, threshold = min(
        candidates,
        key=lambda candidate: sum(map(weighted_gini, split_rows(*candidate))),
    )
    left, right = split_rows(feature, threshold)
    descendants = brute_force_tree(left, feature_names, 2 * node_id) + brute_force_tree(
        right, feature_names, 2 * node_id + 1
    )
    return [(*node, feature_names[feature], threshold), *descendants]


def test_exact_tree_matches_brute_force(spark, either_size):
    rng = random.Random(9)
    complete_rows = []
    for _ in range(121):
        a, b = float(rng.randrange(3)), rng.randrange(80) / 4
        complete_rows.append((a, a, b, int(a == 2 or rng.random() < b / 25)))
    # The median of ``a`` is 1, so imputation restores the few 1s that are replaced with null.
    raw_rows = [
        (None if a == 1 and n < 15 else a, copy, None, b, label)
        for n, (a, copy, b, label) in enumerate(complete_rows)
    ]
    df = small_table(
        spark, raw_rows, "a double, copy double, empty double, b double, label int"
    )
    assert_rows(
        fit_exact_tree(df, ["a", "copy", "empty", "b"], "label", 3),
        brute_force_tree(complete_rows, ["a", "copy", "b"]),
    )


def test_identical_feature_values_produce_single_leaf(spark):
    df = small_table(spark, [(1.0, 0), (1.0, 1), (None, 1)], "a double, label int")
    assert_rows(fit_exact_tree(df, ["a"], "label", 4), [(1, 0, 3, 2, None, None)])
