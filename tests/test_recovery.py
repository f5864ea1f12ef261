"""Test that jobs recover from losing an executor's shuffle files and write intermediates only to shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdfast.operators.asof import History, as_of_join
from holdfast.operators.ordering import Slices, with_position
from holdfast.workspace import materialize, shared_folder
from tests.support import session_settings


def collect_with_shuffle_loss(df):
    """Collect a DataFrame one partition at a time, dropping all shuffle output after the first is fetched."""
    spark = df.sparkSession
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        rows = df.withColumn("task", F.spark_partition_id()).toLocalIterator()
        first_row = next(rows)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows = [first_row, *rows]
    assert len({row.task for row in rows}) > 2
    return rows


def test_ranking_recovers_from_shuffle_loss(spark, as_if_large):
    df = spark.range(2_000).repartition(5)
    ranked_rows = collect_with_shuffle_loss(
        with_position(df, Slices.sample(df, [], ["id"]))
    )
    assert sorted((row.id, row.position) for row in ranked_rows) == [
        (n, n) for n in range(2_000)
    ]


def test_as_of_join_recovers_from_shuffle_loss(spark, as_if_large):
    df = spark.range(2_000).repartition(5).withColumn("key", F.lit(1))
    history = History(df.filter("id % 100 = 0"), ["key"], "id", ["id"])
    joined_rows = collect_with_shuffle_loss(
        as_of_join(df, ["key"], "id", {"version": history})
    )
    assert sorted((row.id, row.version.id) for row in joined_rows) == [
        (n, n - n % 100) for n in range(2_000)
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
