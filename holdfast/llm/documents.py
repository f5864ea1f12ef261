"""Shared helpers for operators that read document tables with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import get_conf_bytes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the maximum ``content_col`` value for each ID.

    Checks for duplicate IDs first to avoid shuffling full rows when the IDs are already unique.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if not df.groupBy(id_col).count().filter("count > 1").count():
        return df
    return (
        df.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), F.struct(content_col)).alias("row"))
        .select("row.*")
    )


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitized ``text``."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def repartition_if_single_file(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repartition by ID if the input is a single file, since a Parquet file may not be splittable."""
    if len(df.inputFiles()) != 1:
        return df
    return df.repartition(estimate_num_partitions(df), id_col)


def estimate_num_partitions(df: DataFrame, size_in_bytes: int = 0) -> int:
    """Return enough partitions to saturate the cluster and keep each within the maximum scan partition size."""
    spark = df.sparkSession
    partitions_by_size = math.ceil(
        size_in_bytes / get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY)
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        partitions_by_size,
    )
