"""Streaming sources that read topics from Kafka or from a directory of archived records.

Both produce a stream with ``RECORD_SCHEMA``, so every job can run on either source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.settings import secret_field
from holdfast.sources.batch_tables import AppendTable
from holdfast.sources.files import Folder

_HEADERS = "array<struct<header_key string, header_value binary>>"
RECORD_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, record_ts timestamp_ntz, ts_type int, "
    f"record_key binary, record_value binary, headers {_HEADERS}"
)
PARTITION = ("topic", "partition_no")
_BACKLOG_END_SCHEMA = "topic string, partition_no int, backlog_end bigint"
# A large file backlog is processed in micro-batches of this size, each committed separately.
_BYTES_PER_BATCH = 100 << 30


@dataclass(frozen=True)
class Subscription:
    """Topics and consumer options. ``starting_offsets`` applies only to a job's first run."""

    topics: Sequence[str]
    starting_offsets: str = "latest"
    include_headers: bool = True
    fail_on_data_loss: bool = False

    def __post_init__(self):
        if isinstance(self.topics, str) or not self.topics:
            raise ValueError("topics must be a list of names")


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka source. Reading requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str
    security_protocol: str | None = None
    ssl_truststore_location: str | None = None
    ssl_keystore_location: str | None = None
    keystore_password: str | None = secret_field(default=None)
    truststore_password: str | None = secret_field(default=None)
    key_password: str | None = secret_field(default=None)
    records_per_batch: int | None = None

    def options(self, subscription: Subscription) -> dict[str, object]:
        """Return the connector options. They include passwords, so they must not be logged."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": self.security_protocol,
            "kafka.ssl.truststore.location": self.ssl_truststore_location,
            "kafka.ssl.keystore.location": self.ssl_keystore_location,
            "kafka.ssl.keystore.password": self.keystore_password,
            "kafka.ssl.truststore.password": self.truststore_password,
            "kafka.ssl.key.password": self.key_password,
            "subscribe": ",".join(subscription.topics),
            "failOnDataLoss": subscription.fail_on_data_loss,
            "includeHeaders": subscription.include_headers,
            "startingOffsets": subscription.starting_offsets,
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return {name: value for name, value in options.items() if value is not None}

    def subscribe(self, subscription: Subscription, job_folder: Folder) -> DataFrame:
        """Return the record stream. The connector stores its starting offsets in the job's checkpoint."""
        return from_kafka_columns(
            job_folder.spark.readStream.format("kafka")
            .options(**self.options(subscription))
            .load()
        )


@dataclass(frozen=True)
class RecordFiles:
    """A source that streams records from Parquet files as they arrive. Offset gaps never fail a job."""

    path: str
    bytes_per_batch: int = _BYTES_PER_BATCH

    def subscribe(self, subscription: Subscription, job_folder: Folder) -> DataFrame:
        """Return the record stream. Starting at ``latest`` saves the backlog's end offsets in ``job_folder``."""
        if (
            subscription.starting_offsets not in ("earliest", "latest")
            or subscription.fail_on_data_loss
        ):
            raise ValueError(
                "record files start at 'earliest' or 'latest', and cannot fail on lost data"
            )
        spark = job_folder.spark
        is_subscribed = F.col("topic").isin(*subscription.topics)
        records_df = read_parquet_stream(
            spark, self.path, RECORD_SCHEMA, self.bytes_per_batch
        ).filter(is_subscribed)
        if not subscription.include_headers:
            records_df = records_df.withColumn("headers", F.lit(None).cast(_HEADERS))
        if subscription.starting_offsets == "earliest":
            return records_df

        file_id = F.xxhash64(
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        backlog_files = AppendTable(
            job_folder / "backlog_files", f"file bigint, {_BACKLOG_END_SCHEMA}"
        )
        end_offsets = AppendTable(job_folder / "starting_offsets", _BACKLOG_END_SCHEMA)
        if not backlog_files.has(0):
            backlog_df = (
                spark.read.schema(RECORD_SCHEMA)
                .parquet(self.path)
                .filter(is_subscribed)
            )
            last_offset = F.max("record_offset").alias("backlog_end")
            backlog_files.append(
                0,
                backlog_df.groupBy(file_id.alias("file"), *PARTITION).agg(last_offset),
            )
        end_offsets.append(
            0,
            backlog_files.read()
            .groupBy(*PARTITION)
            .agg(F.max("backlog_end").alias("backlog_end")),
        )

        # Spark applies this filter to its existing file listing, so backlog files are pruned without being opened.
        if skipped_ids := [
            str(file_hash)
            for (file_hash,) in backlog_files.read().select("file").distinct().collect()
        ]:
            records_df = (
                records_df.withColumn("_file", file_id)
                .filter(f"_file NOT IN ({', '.join(skipped_ids)})")
                .drop("_file")
            )
        is_new = F.col("backlog_end").isNull() | (
            F.col("record_offset") > F.col("backlog_end")
        )
        return (
            lookup_join(records_df, PARTITION, end_offsets.read(), PARTITION)
            .filter(is_new)
            .drop("backlog_end")
        )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = _BYTES_PER_BATCH
) -> DataFrame:
    """A stream of the Parquet files that appear at ``path``, read with a declared schema."""
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``RECORD_SCHEMA``, with timestamps in UTC."""
    headers = F.col("headers") if "headers" in kafka_df.columns else F.lit(None)
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
            "record_ts"
        ),
        F.col("timestampType").alias("ts_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        headers.cast(_HEADERS).alias("headers"),
    )
