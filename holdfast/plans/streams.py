"""Streaming jobs over the archived topics, the request files and the score log.

Each job processes all available input and returns its output table. When restarted with the same
``work_dir``, it resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.plans import telco
from holdfast.plans.telco import SCORE_REQUESTS, USAGE_FEATURES, USAGE_UPDATES
from holdfast.sources.files import Folder
from holdfast.streaming.broker import RecordFiles, Subscription, read_parquet_stream
from holdfast.streaming.job import StreamJob
from holdfast.streaming.records import RawIngestionJob, OffsetGapJob, last_header
from holdfast.streaming.scoring import (
    DailyMetricsJob,
    RequestScoringJob,
    TopicScoringJob,
)
from holdfast.streaming.tables import (
    RequestDeduplicationJob,
    FeatureUpsertJob,
    LiveLookupJob,
)
from holdfast.workspace import new_folder


def stream_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest every request and usage record into a raw table exactly once, and return each record's metadata."""
    return _consume_topics(
        RawIngestionJob(_folder(spark, work_dir, "landing")), data_dir
    ).select(
        "topic",
        "partition_no",
        "record_offset",
        "record_ts",
        F.hex("record_key").alias("key_hex"),
        F.length("record_value").alias("value_bytes"),
        F.array_size("headers").alias("header_count"),
        F.hex(last_header("origin")).alias("origin_hex"),
    )


def stream_offset_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the topics without failing on data loss, and report the missing offset ranges."""
    return _consume_topics(
        OffsetGapJob(_folder(spark, work_dir, "offset-gaps")), data_dir
    )


def stream_parse_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the request topic into a typed table deduplicated by request ID, quarantining invalid records."""
    return _consume_topics(
        RequestDeduplicationJob(
            _folder(spark, work_dir, "requests"), SCORE_REQUESTS, ["request_id"]
        ),
        data_dir,
    )


def stream_upsert_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert readings and their corrections from the usage topic into a versioned table."""
    keys = ["customer_id", "measured_at"]
    job = FeatureUpsertJob(
        _folder(spark, work_dir, "usage-upserts"), USAGE_UPDATES, keys
    )
    return _consume_topics(job, data_dir).select(*keys, "record_ts", *USAGE_FEATURES)


def stream_feature_lookup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each request record with the latest usage reading published before it."""
    folder = _folder(spark, work_dir, "live-lookup")
    job = LiveLookupJob(
        folder,
        SCORE_REQUESTS,
        USAGE_UPDATES,
        telco.CUSTOMER_KEYS,
        "requested_at",
        "measured_at",
    )
    return _consume_topics(job, data_dir).select(
        "partition_no", "record_offset", "request_id", "measured_at", *USAGE_FEATURES
    )


def score_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every valid record of the request topic with the staged model, training one if there is none."""
    folder = _folder(spark, work_dir, "topic-scoring")
    base_settings = telco.ensure_staged_model(
        spark,
        telco.standard_training_settings(data_dir, work_dir or folder.path),
        carry=["request_id"],
    )
    scoring_settings = replace(base_settings, keys=["partition_no", "record_offset"])
    return _consume_topics(
        TopicScoringJob(folder, SCORE_REQUESTS, scoring_settings), data_dir
    ).drop("model_version")


def score_stream_with_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate and score requests from incoming files, using a model with customer feature lookups."""
    folder = _folder(spark, work_dir, "request-scoring")
    training_settings = telco.prepare_training_with_lookups(
        spark, data_dir, work_dir or folder.path
    )
    scoring_settings = telco.ensure_staged_model(
        spark,
        training_settings,
        carry=["segment", "days_overdue", "usage_id", "dropped_calls"],
    )
    requests_df = read_parquet_stream(
        spark, telco.path(data_dir, "scoring_requests"), telco.REQUEST_FILE_SCHEMA
    )
    return (
        RequestScoringJob(folder, telco.REQUEST_FILE_SCHEMA, scoring_settings)
        .catch_up(requests_df)
        .drop("model_version")
    )


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each cancellation model's daily confusion matrix, accuracy and log loss."""
    job = DailyMetricsJob(
        _folder(spark, work_dir, "daily-metrics"),
        "model_name",
        "scored_at",
        "cancelled",
        "score",
    )
    return job.catch_up(
        read_parquet_stream(
            spark, telco.path(data_dir, "risk_scores"), telco.RISK_SCORE_SCHEMA
        )
    )


def _folder(spark: SparkSession, work_dir: str | None, job_name: str) -> Folder:
    return Folder(
        spark, f"{work_dir}/{job_name}" if work_dir else new_folder(spark, job_name)
    )


def _consume_topics(job: StreamJob, data_dir: str) -> DataFrame:
    archive = RecordFiles(telco.path(data_dir, "topic_records"))
    return job.catch_up(
        archive.subscribe(
            Subscription(telco.TOPICS, starting_offsets="earliest"), job.folder
        )
    )
