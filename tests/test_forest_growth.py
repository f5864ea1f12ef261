"""Check that forests trained on shared or grouped samples match those MLlib trains on individual rows."""

from dataclasses import replace

import pytest

from holdfast.models import forest, unpruned
from holdfast.models.classifier import Target, Trainer
from holdfast.models.forest import ForestSettings
from holdfast.models.importance import backward_elimination
from holdfast.models.store import ModelStore
from holdfast.models.validation import cross_validate, tune_hyperparameters
from holdfast.operators.splits import SplitSettings
from tests.support import session_settings, arrow_to_tuples

FOREST = ForestSettings(n_estimators=5)
TARGET = Target(["id"], ["x", "kind", "calls"], "label")


@pytest.fixture(scope="module")
def rows(spark):
    """Return training rows with unique feature vectors, many of which fall into the same bins."""
    df = spark.range(12_000).selectExpr(
        "id",
        "xxhash64(id) / 1e19 AS x",
        "string(pmod(hash(id), 3)) AS kind",
        "pmod(hash(id, 1), 4) AS calls",
    )
    return df.selectExpr(
        "*",
        "int(x + calls / 5 + if(kind = '1', 0.3, 0) > xxhash64(id, 2) / 1e19) AS label",
    )


@pytest.fixture(scope="module")
def trainer(rows):
    return Trainer.on(rows, TARGET)


@pytest.fixture
def group_counts(spark, monkeypatch):
    """Enable row grouping for inputs of any size and record the number of groups each call produces."""
    counts, original_grouped = [], unpruned._grouped

    def grouped_spy(*args):
        samples = original_grouped(*args)
        counts.append(samples.count())
        return samples

    monkeypatch.setattr(unpruned, "_grouped", grouped_spy)
    with session_settings(spark, {unpruned.MIN_ROWS_TO_GROUP_KEY: 0}):
        yield counts


@pytest.fixture
def row_by_row(spark, monkeypatch):
    """Return a function that runs a job with each forest trained independently by a single MLlib call."""
    jvm = spark._jvm
    ml = spark._jvm.org.apache.spark.ml

    def fit_with_mllib(estimators, train_df, class_count):
        dataset_utils = unpruned._get_scala_object(ml.util, "DatasetUtils")
        scala_none = jvm.scala.Option.empty()
        for estimator in estimators:
            instances = dataset_utils.extractInstances(
                estimator._to_java(), train_df._jdf, jvm.scala.Some(class_count)
            )
            strategy = unpruned._build_strategy(estimator, train_df, class_count)
            sampling_params = (
                estimator.getNumTrees(),
                estimator.getFeatureSubsetStrategy(),
                estimator.getSeed(),
            )
            trees = ml.tree.impl.RandomForest.run(
                instances, strategy, *sampling_params, scala_none, False, scala_none
            )
            yield unpruned._build_pruned_model(
                spark, estimator, trees, class_count, float("inf")
            )

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(forest, "fit_unpruned", fit_with_mllib)
            return job()

    return run


@pytest.mark.parametrize(
    "changes",
    [
        {"n_estimators": 4, "min_samples_leaf": 300},
        {
            "class_weight": "balanced",
            "max_samples": 0.5,
            "min_weight_fraction_leaf": 0.02,
        },
        {
            "class_weight": {"1": 3},
            "bootstrap": False,
            "criterion": "entropy",
            "min_impurity_decrease": 0.001,
        },
    ],
)
def test_grouping_rows_by_bin_does_not_change_forest(
    spark, trainer, group_counts, row_by_row, changes
):
    def fit_and_score():
        model = trainer.fit(replace(FOREST, **changes))
        return (
            sorted(
                arrow_to_tuples(
                    model.score(trainer.rows).select("id", "probability").toArrow()
                )
            ),
            model.importances(),
        )

    expected = row_by_row(fit_and_score)
    assert fit_and_score() == expected
    with session_settings(spark, {unpruned.MIN_ROWS_TO_GROUP_KEY: 10**9}):
        assert fit_and_score() == expected
    assert len(group_counts) == 1 and group_counts[0] <= 32 * 3 * 4 * 2


def test_tuning_reuses_samples_across_grid(
    spark, rows, folder, group_counts, row_by_row
):
    def run_tuning():
        run = ModelStore(spark, folder.path).start_run("tuning", {})
        return sorted(
            tune_hyperparameters(
                rows, TARGET, FOREST, SplitSettings(), (2, 4, 8), (1, 20), run
            ).collect()
        )

    assert run_tuning() == row_by_row(run_tuning)
    assert len(group_counts) == 2 and max(group_counts) <= 32 * 3 * 4 * 2


def test_grid_settings_may_differ_only_in_depth_and_leaf_size(trainer):
    with pytest.raises(ValueError, match="may differ only"):
        trainer.fit_grid([FOREST, replace(FOREST, random_state=1)])


def test_backward_elimination_reduces_group_count_with_each_dropped_feature(
    rows, group_counts, row_by_row
):
    def run_elimination():
        return backward_elimination(
            rows.filter("id % 4 > 0"), rows.filter("id % 4 = 0"), TARGET, FOREST, 2
        ).collect()

    assert run_elimination() == row_by_row(run_elimination)
    first_count, second_count = group_counts
    assert second_count < first_count <= 32 * 3 * 4 * 2


def test_cross_validation_groups_each_fold_separately(rows, group_counts, row_by_row):
    def run_cross_validation():
        return cross_validate(rows, TARGET, FOREST, folds=2, seed=1).collect()

    assert run_cross_validation() == row_by_row(run_cross_validation)
    assert len(group_counts) == 2 and max(group_counts) <= 32 * 3 * 4 * 2
