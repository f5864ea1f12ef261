"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All but
the last preserve the input columns. Null text is treated as empty. From the second stage on, rows with
a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``, keeping the text that sorts last.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.documents import repartition_if_single_file
from holdfast.llm.near_dedup import drop_near_duplicates
from holdfast.llm.runtime import steps
from holdfast.llm.substring_dedup import deduplicate_substrings
from holdfast.workspace import materialize, new_folder, temporary_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression-based quality classifier fitted on the labelled data in ``sf_dir``."""
    model = jobs.fit_quality_model(
        jobs.read(spark, sf_dir, "documents"), jobs.read(spark, sf_dir, "labels")
    )
    return repartition_if_single_file(docs).filter(
        model.score() >= jobs.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings duplicated from an earlier document, and drop documents that end up empty."""
    deduped_df = deduplicate_substrings(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized under its name for the next stage, then its intermediate tables are deleted.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with steps(spark), temporary_steps(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages, and then store the token ids of the packed sequences beside their results."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder that all executors share")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    plan_df = run(spark, arguments.data_dir, arguments.output_dir)
    cleaned_df = spark.read.parquet(f"{arguments.output_dir}/substring_dedup")
    jobs.build_training_sequences(cleaned_df, plan_df).write.parquet(
        f"{arguments.output_dir}/sequences"
    )


if __name__ == "__main__":
    main()
