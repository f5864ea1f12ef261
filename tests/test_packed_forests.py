"""Test that forests trained on packed rows and scored in batches match MLlib's row-based forests."""

from dataclasses import replace

import pytest

from holdfast.models import packed, unpruned
from holdfast.models.classifier import Classifier, Target, Trainer
from holdfast.models.forest import ForestSettings
from tests.support import session_settings, arrow_to_tuples

FOREST = ForestSettings(n_estimators=12)
TARGET = Target(["id"], ["x", "kind", "calls", "empty", "fixed"], "label")


def sample_rows(spark, row_count=24_000):
    """Build a dataset with missing values, a rare category and uninformative features.

    The default row count exceeds the sample size used to find split thresholds.
    """
    features_df = spark.range(row_count).selectExpr(
        "id",
        "if(id % 17 = 0, NULL, xxhash64(id) / 1e19) AS x",
        "if(id = 5, 'rare', string(nullif(pmod(hash(id), 4), 3))) AS kind",
        "pmod(hash(id, 1), 4) AS calls",
        "double(NULL) AS empty",
        "7 AS fixed",
    )
    risk_expr = "nvl(x, 0) + calls / 5 + if(kind = '1', 0.3, 0)"
    return features_df.selectExpr(
        "*", f"int({risk_expr} > xxhash64(id, 2) / 1e19) AS label"
    )


def packing(spark):
    return session_settings(spark, {packed.MIN_ROWS_TO_PACK_KEY: 0})


def spy_on_calls(monkeypatch, name):
    calls, original_func = [], getattr(unpruned, name)
    monkeypatch.setattr(
        unpruned, name, lambda *args: calls.append(args) or original_func(*args)
    )
    return calls


@pytest.mark.parametrize(
    ("label", "changes"),
    [
        ("label", {}),
        (
            "label + int(calls = 3)",
            {
                "n_estimators": 3,
                "max_depth": 6,
                "max_samples": 0.5,
                "min_samples_leaf": 200,
            },
        ),
        (
            "label",
            {
                "bootstrap": False,
                "max_features": None,
                "max_bins": 140,
                "min_weight_fraction_leaf": 0.1,
            },
        ),
    ],
)
def test_packing_preserves_saved_nodes_and_scores(
    spark, folder, monkeypatch, label, changes
):
    train_df = sample_rows(spark).selectExpr(
        "id", *TARGET.features, f"{label} AS label"
    )
    requests_df = train_df.replace("2", "unseen", "kind")
    trainer = Trainer.on(train_df, TARGET)

    def round_trip_and_score(name):
        trainer.fit(replace(FOREST, **changes)).save(folder / name)
        model = Classifier.load(folder / name)
        nodes = spark.read.parquet((folder / name / "forest/data").path).collect()
        scored_df = model.score(requests_df).select("id", "probabilities", "prediction")
        return (
            bool(model.forest.roots),
            sorted(nodes),
            sorted(arrow_to_tuples(scored_df.toArrow())),
        )

    was_packed, *expected = round_trip_and_score("plain")
    monkeypatch.setattr(packed, "_ROWS_PER_BLOCK", 1_000)
    with packing(spark):
        assert not was_packed and round_trip_and_score("packed") == (True, *expected)


def test_fits_reuse_bootstrap_counts_only_when_sampling_settings_match(
    spark, monkeypatch
):
    trainer = Trainer.on(sample_rows(spark, 600), TARGET)
    bootstrap_calls = spy_on_calls(monkeypatch, "bootstrap_counts")
    grid = [
        FOREST,
        replace(FOREST, max_depth=2),
        replace(FOREST, max_depth=2, random_state=1),
    ]
    expected = [trainer.fit(settings).importances() for settings in grid]
    with packing(spark), packed.shared_draws(spark):
        assert [trainer.fit(settings).importances() for settings in grid] == expected
    assert len(bootstrap_calls) == 2
