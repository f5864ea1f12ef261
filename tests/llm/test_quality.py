import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.quality import QualityModel, QualitySettings
from holdfast.workspace import small_table
from tests.llm.corpus import documents, edge_case_rows, prose


def labels(spark, rows):
    return small_table(spark, list(rows), "doc_id long, quality int")


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, 80).replace(" ", "### ").upper()


def scores(model, docs_df):
    return [score for (score,) in docs_df.select(model.score()).collect()]


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, tables):
    held_out_df = (
        jobs.quality_scores(spark, tables)
        .join(jobs.read(spark, tables, "labels"), "doc_id")
        .filter("held_out")
    )
    y_score, y_pred, y_true = np.array(
        held_out_df.select("score", "predicted", "quality").collect()
    ).T
    assert y_pred[y_true == 1].mean() > 0.92 and y_pred[y_true == 0].mean() < 0.25
    assert np.mean((y_score - y_true) ** 2) < y_true.var() / 2
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.06)


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, tables):
    docs_df = jobs.read(spark, tables, "documents")
    labels_df = jobs.read(spark, tables, "labels")
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    )
    assert jobs.fit_quality_model(docs_df, labels_df) == jobs.fit_quality_model(
        docs_df.repartition(5), flipped_df
    )


def test_scores_full_text_and_returns_probabilities_for_edge_case_rows(spark):
    examples = [
        (seed, junk(seed) if seed % 2 else prose(seed, 80))
        for seed in range(1_000, 1_200)
    ]
    label_rows = [(seed, 1 - seed % 2) for seed, _ in examples] * 2 + [
        (None, 1),
        (-2, 0),
        (1, None),
        (2, 7),
        (5_000, 0),
    ]
    settings = QualitySettings(examples=60, example_bytes=30_000)
    model = QualityModel.fit(
        documents(spark, examples + edge_case_rows()),
        labels(spark, label_rows),
        settings,
    )

    mixed_quality_text = " ".join([prose(1, 80), *map(junk, range(20))])
    good_score, bad_score, mixed_score = scores(
        model, documents(spark, enumerate([prose(1, 80), junk(2), mixed_quality_text]))
    )
    assert good_score > 0.9 and bad_score < 0.1 and mixed_score < 0.5
    edge_case_scores = scores(model, documents(spark, edge_case_rows()))
    assert (
        len(edge_case_scores) == len(edge_case_rows())
        and all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )
    assert scores(model, documents(spark, [])) == []


@pytest.mark.parametrize(
    "known, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, expected):
    docs_df = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    assert scores(
        QualityModel.fit(docs_df, labels(spark, known)), docs_df
    ) == pytest.approx([expected] * 3)


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, [(1, "one"), (2, "###")])
    assert all(
        0 <= score <= 1
        for score in scores(
            QualityModel.fit(docs_df, labels(spark, [(1, 1), (2, 0)])), docs_df
        )
    )
