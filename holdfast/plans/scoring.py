"""Jobs that score the requests table. If their work directory has no staged model yet, they train one first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.classifier import Classifier
from holdfast.models.explanation import explain
from holdfast.models.scoring import score_table
from holdfast.plans import telco
from holdfast.workspace import new_folder


def score_saved_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the requests with the model in Staging, and write the predictions."""
    work_dir = work_dir or new_folder(spark, "scoring")
    settings = telco.ensure_staged_model(
        spark,
        telco.standard_training_settings(data_dir, work_dir),
        carry=["customer_id"],
    )
    requests = telco.read(spark, data_dir, "scoring_requests")
    return score_table(requests, settings, f"{work_dir}/predictions").drop(
        "model_version"
    )


def score_with_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the requests, applying the model's training feature lookups as of each request's timestamp."""
    work_dir = work_dir or new_folder(spark, "scoring")
    training_settings = telco.prepare_training_with_lookups(spark, data_dir, work_dir)
    settings = telco.ensure_staged_model(
        spark,
        training_settings,
        carry=["credit_score", "days_overdue", "dropped_calls"],
    )
    requests = telco.read(spark, data_dir, "scoring_requests")
    return score_table(requests, settings, f"{work_dir}/predictions").drop(
        "model_version"
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decompose the Staging model's predicted probability for each request into feature contributions."""
    work_dir = work_dir or new_folder(spark, "scoring")
    settings = telco.ensure_staged_model(
        spark, telco.standard_training_settings(data_dir, work_dir)
    )
    store = telco.model_store(spark, work_dir)
    run = store.run(store.staged(settings.model_name).run_id)
    return explain(
        run,
        telco.distinct_requests(spark, data_dir, telco.BASE_FEATURES),
        settings.keys,
    )


def predict_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and predicted outcome for each request."""
    model = Classifier.fit(
        telco.labelled_snapshots(spark, data_dir, "outcome"),
        telco.OUTCOME,
        telco.FOREST,
    )
    probabilities = {
        outcome: F.get("probabilities", index)
        for index, outcome in enumerate(model.classes)
    }
    return model.score(telco.distinct_requests(spark, data_dir, model.features)).select(
        "request_id",
        *(
            probabilities.get(outcome, F.lit(0.0)).alias(f"p_{outcome}")
            for outcome in telco.CLASSES["outcome"]
        ),
        "prediction",
    )
