"""Streaming jobs that score requests and update model metrics as labels arrive.

A scoring job loads the model version that is staged when the job is created and records that version
with each prediction. To pick up a new version, restart the job with the same directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.scores import DECISION_THRESHOLD, row_log_loss, is_valid_binary
from holdfast.models.scoring import Scorer, ScoringSettings
from holdfast.operators.joins import KeyFilter
from holdfast.sources.batch_tables import AppendTable, KeyedTable, CompactedTable
from holdfast.sources.files import Folder
from holdfast.streaming.job import StreamJob
from holdfast.streaming.payloads import Payload, PayloadJob
from holdfast.workspace import cached

_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


class TopicScoringJob(PayloadJob):
    """Score every valid record in a request topic, without deduplicating resent payloads."""

    def __init__(self, folder: Folder, requests: Payload, settings: ScoringSettings):
        super().__init__(folder, requests)
        self.requests = requests
        self.scorer = Scorer(folder.spark, settings)
        self.predictions = AppendTable(
            folder / "predictions", self.scorer.output_schema(requests.row_schema)
        )

    def store_valid(self, parsed_df: DataFrame, batch_id: int) -> None:
        inputs_df = self.scorer.inputs(self.requests.valid_rows(parsed_df))
        self.predictions.append(batch_id, self.scorer.predict(inputs_df))

    def result(self) -> DataFrame:
        return self.predictions.read()


class RequestScoringJob(StreamJob):
    """Score each request in a typed stream exactly once, even with late or duplicate deliveries."""

    def __init__(self, folder: Folder, request_schema: str, settings: ScoringSettings):
        super().__init__(folder)
        self.scorer = Scorer(folder.spark, settings)
        schema = self.scorer.output_schema(StructType.fromDDL(request_schema))
        self.predictions = CompactedTable(
            folder / "predictions", schema, settings.keys[::-1]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.scorer.inputs(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.predictions.has(batch_id):
            return
        keys = list(self.scorer.settings.keys)
        unscored_df = batch_df.distinct()
        if self.predictions.latest() is not None:
            scored_df = KeyFilter(batch_df.select(*keys)).apply(
                self.predictions.search(), keys
            )
            unscored_df = unscored_df.join(scored_df, keys, "left_anti")
        with cached(unscored_df) as inputs_df:
            self.predictions.append(batch_id, self.scorer.predict(inputs_df))

    def result(self) -> DataFrame:
        return self.predictions.read()


class DailyMetricsJob(StreamJob):
    """Maintain the confusion matrix, accuracy and log loss of binary classifiers per model and day.

    The state store holds one small row per model and day. There is no watermark, so a late label
    always counts toward its event date.
    """

    def __init__(self, folder: Folder, model: str, time: str, label: str, score: str):
        super().__init__(folder)
        self.columns: Sequence[str] = (model, time, label, score)
        counts_ddl = ", ".join(f"{name} bigint" for name in _CONFUSION_CELLS)
        schema = f"model_name string, score_date date, {counts_ddl}, accuracy_score double, log_loss double"
        self.metrics = KeyedTable(
            folder / "metrics", schema, ["model_name", "score_date"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        model, time, label, score = map(F.col, self.columns)
        prediction = (score > DECISION_THRESHOLD).cast("int")
        valid_df = stream_df.filter(
            model.isNotNull() & time.isNotNull() & is_valid_binary(label, score)
        )
        return valid_df.groupBy(
            model.alias("model_name"), time.cast("date").alias("score_date")
        ).agg(
            *(
                F.count_if(
                    (label == true_class) & (prediction == predicted_class)
                ).alias(name)
                for name, (true_class, predicted_class) in _CONFUSION_CELLS.items()
            ),
            F.avg((label == prediction).cast("int")).alias("accuracy_score"),
            F.avg(row_log_loss(F.when(label == 1, score).otherwise(1 - score))).alias(
                "log_loss"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            # Force evaluation: Spark commits state only once the batch is consumed, and a replayed merge skips it.
            updates_df.count()
            self.metrics.merge(
                batch_id, updates_df, combine=lambda existing, incoming: incoming
            )

    def result(self) -> DataFrame:
        return self.metrics.read()
