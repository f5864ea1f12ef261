"""Utilities for running NumPy code over size-limited Arrow batches in multi-step Spark jobs."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import holdfast
from holdfast.sources.files import Folder
from holdfast.workspace import ScratchSpace, new_folder

BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(holdfast.__file__).parent
    # A package imported from an archive has already been distributed via --py-files.
    if sc.applicationId in _shipped_applications or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_folder(spark, "library"))
    folder.write_bytes("holdfast-library.zip", zip_buffer.getvalue())
    sc.addPyFile((folder / "holdfast-library.zip").uri())
    _shipped_applications.add(sc.applicationId)


@contextmanager
def steps(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space with shuffle file cleanup enabled.

    Intended for jobs that materialize each step as a table, after which its shuffle files are not needed.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with ScratchSpace(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield lists of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_split_oversized_batches(batches, batch_bytes)):
            yield pa.record_batch(
                [
                    _to_arrow_array(col, dtype)
                    for col, dtype in zip(columns, arrow_schema.types)
                ],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to one batch at a time, using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def batch_column(
    func: Callable[..., Sequence], return_type: str, *cols: Column, once: bool = False
) -> Column:
    """Apply ``func`` as an Arrow UDF with one array per input column; other columns stay in the JVM.

    ``once`` marks the UDF nondeterministic so Spark does not inline it into a later filter and evaluate it twice.
    """
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        chunks = [
            _to_arrow_array(func(*batch.columns), arrow_type)
            for batch in _split_oversized_batches([input_batch], BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    udf = F.arrow_udf(evaluate, spark_type)
    return (udf.asNondeterministic() if once else udf)(*cols)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary array without nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array's raw bytes and n + 1 offsets, given in elements."""
    byte_offsets = np.ascontiguousarray(offsets, np.int64) * values.itemsize
    arrow_buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, arrow_buffers
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert the lengths of n consecutive ranges to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, where group i has ``counts[i]`` items."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _split_oversized_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from _split_oversized_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
