"""Utilities for storing intermediate results and running independent steps concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import Folder, FreshFolder

T = TypeVar("T")

_active_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "temporary_steps", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/holdfast/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps column
    pruning and accurate size statistics. Without a path, the table is written to the shared directory.
    """
    scratch = _active_scratch.get()
    path = path or (
        scratch.path() if scratch else new_folder(rows.sparkSession, "step")
    )
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """A temporary directory on shared storage for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = FreshFolder(
            Folder(spark, f"{shared_folder(spark)}/holdfast"), "scratch"
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame, **options: str) -> DataFrame:
        return materialize(rows, self.path(), **options)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[ScratchSpace]:
    """On exit, delete tables materialized without a path in this block. For jobs that write their own output."""
    with ScratchSpace(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _active_scratch.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run steps that submit Spark jobs in a thread pool, and return their results in input order.

    The steps inherit the caller's job group and ``temporary_steps`` context. If one fails, those that
    have not started are cancelled.
    """
    wrapped_steps = [
        inheritable_thread_target(spark)(partial(copy_context().run, step))
        for step in steps
    ]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda step: step(), wrapped_steps))
