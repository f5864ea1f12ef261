"""Read and write a corpus as binary files of Huffman-coded token ids, ordered by document id.

The output folder contains the data files (see ``token_format``) and ``index``, a Parquet table with
one row per frame. Tasks write uniquely named files, and Spark commits the index last. Readers only
open indexed files, so they never see orphaned output from failed or duplicate task attempts.
The folder must be on a file system that PyArrow can open: mounted, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.documents import deduplicate_by_id, estimate_num_partitions, texts
from holdfast.llm.huffman import HuffmanCode, limited_code_lengths
from holdfast.llm.runtime import to_binary_array, map_partitions, steps
from holdfast.llm.token_format import Frame, build_file_header, read_huffman_code
from holdfast.llm.tokenizing import TOKENIZING_BATCH_BYTES, Tokenizer
from holdfast.operators.ordering import Slices, running_totals
from holdfast.sources.files import Folder

_INDEX_DIR = "index"
_ID_BYTES = 4
_RAW_FRAME_SCHEMA = (
    "shard long, doc_ids binary, lengths binary, id_type string, ids binary"
)
_WRITTEN_FRAME_SCHEMA = "file string, offset long, size long, first_doc_id long, last_doc_id long, n_tokens long"
# Staged rows are megabytes in size, so write one per row group to let readers load one at a time.
_SINGLE_ROW_GROUP_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "1",
}


def write_token_files(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    path: str,
    max_bits: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new folder.

    All files share one Huffman code built from corpus-wide token frequencies. Null or empty text is
    encoded as just ``end_id``. Rows with a null id are dropped, and for duplicate ids the row with the
    greatest text is used.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    texts_df = texts(deduplicate_by_id(documents))
    sorted_df = texts_df.repartitionByRange(
        estimate_num_partitions(texts_df), "doc_id"
    ).sortWithinPartitions("doc_id")
    tokenize = partial(_build_raw_frames, tokenizer=tokenizer, end_id=end_id)
    with steps(spark) as scratch:
        raw_frames_df = map_partitions(
            sorted_df, tokenize, _RAW_FRAME_SCHEMA, TOKENIZING_BATCH_BYTES
        )
        raw_frames_df = scratch.table(raw_frames_df, **_SINGLE_ROW_GROUP_OPTIONS)
        code = HuffmanCode(
            limited_code_lengths(_count_token_frequencies(raw_frames_df), max_bits)
        )
        write_partition = partial(
            _write_frames, folder=folder.uri(), code=code, block_size=block_size
        )
        frames_df = scratch.table(
            map_partitions(raw_frames_df, write_partition, _WRITTEN_FRAME_SCHEMA)
        )
        index_df = running_totals(
            frames_df, Slices.sample(frames_df, [], ["first_doc_id"]), sums=["n_tokens"]
        )
        index_df.select(
            *frames_df.columns, F.col("n_tokens_before").alias("start")
        ).write.parquet((folder / _INDEX_DIR).path)


def read_token_files(
    spark: SparkSession, path: str, first: int = -(1 << 63), last: int = (1 << 63) - 1
) -> DataFrame:
    """Read documents with ids from ``first`` to ``last`` inclusive, skipping unneeded frames and blocks.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    folder = Folder(spark, path)
    index_df = spark.read.parquet((folder / _INDEX_DIR).path)
    frames_df = index_df.filter(
        (F.col("last_doc_id") >= first) & (F.col("first_doc_id") <= last)
    )
    read_partition = partial(_read_frames, folder=folder.uri(), first=first, last=last)
    decoded_bytes = _ID_BYTES * (frames_df.agg(F.sum("n_tokens")).first()[0] or 0)
    repartitioned_df = frames_df.repartition(
        estimate_num_partitions(frames_df, decoded_bytes), "start"
    )
    return map_partitions(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _build_raw_frames(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[list]:
    """Yield one raw frame per batch. A partition's frames are consecutive and use its first doc id as the shard id."""
    shard_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        shard_id = doc_ids[0] if shard_id is None else shard_id
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        downcast_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
        yield [
            [shard_id],
            [doc_ids.tobytes()],
            [np.diff(offsets).tobytes()],
            [downcast_ids.dtype.str],
            [downcast_ids.tobytes()],
        ]


def _count_token_frequencies(plain: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id, collecting at most one row per vocabulary entry to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_counts = np.zeros(0, np.int64)
        for row in _rows(batches):
            counts = np.bincount(
                np.frombuffer(row["ids"], row["id_type"]),
                minlength=len(partition_counts),
            )
            counts[: len(partition_counts)] += partition_counts
            partition_counts = counts
        yield [np.flatnonzero(partition_counts), partition_counts[partition_counts > 0]]

    partial_counts_df = map_partitions(
        plain.select("id_type", "ids"), count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    token_ids = totals["id"].to_numpy()
    counts = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    counts[token_ids] = totals["n"].to_numpy()
    return counts


def _write_frames(
    batches: Iterator[pa.RecordBatch], folder: str, code: HuffmanCode, block_size: int
) -> Iterator:
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    for _, rows in groupby(_rows(batches), itemgetter("shard")):
        frames = (_encode_frame(row, code, block_size) for row in rows)
        frame = next(frames)
        # Offset the first doc id so file names sort in id order, including negative ids.
        file_name = (
            f"{int(frame.doc_ids[0]) + (1 << 63):016x}-{uuid.uuid4().hex[:12]}.tokens"
        )
        index_entries = []
        with fs.open_output_stream(f"{root}/{file_name}") as file:
            file.write(build_file_header(code))
            while frame:
                offset, size = file.tell(), file.write(frame.to_bytes())
                index_entries.append(
                    (
                        file_name,
                        offset,
                        size,
                        frame.doc_ids[0],
                        frame.doc_ids[-1],
                        frame.lengths.sum(),
                    )
                )
                frame = next(frames, None)
        yield list(zip(*index_entries))


def _encode_frame(row: dict, code: HuffmanCode, block_size: int) -> Frame:
    doc_ids, lengths = (
        np.frombuffer(row[name], np.int64) for name in ("doc_ids", "lengths")
    )
    return Frame(
        doc_ids,
        lengths,
        block_size,
        *code.encode(np.frombuffer(row["ids"], row["id_type"]), block_size),
    )


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str, first: int, last: int
) -> Iterator[list]:
    fs, root = _resolve_filesystem(folder)
    for entry in _rows(batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            code = read_huffman_code(file)
            frame = Frame.from_bytes(file.read_at(entry["size"], entry["offset"]))
        low = np.searchsorted(frame.doc_ids, first)
        high = np.searchsorted(frame.doc_ids, last, "right")
        offsets = frame.offsets[low : max(low, high) + 1]
        token_ids = frame.ids(code, offsets[0], offsets[-1]).astype("<u4", copy=False)
        starts = entry["start"] + offsets[:-1]
        yield [
            frame.doc_ids[low:high],
            starts,
            np.diff(offsets),
            to_binary_array(token_ids, offsets - offsets[0]),
        ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
