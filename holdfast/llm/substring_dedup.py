"""Substring deduplication: remove long passages that already appear in an earlier document.

Recompression assigns each sliding window of words an anchor, a high-level symbol shared by equal windows.
Consecutive windows with the same anchor form a run, and only runs are shuffled (about one per dozen
words). Anchors that occur in multiple documents identify candidate duplicates. Identical runs are
matched as a whole, regardless of the number of copies. Where the runs for an anchor differ, at the
boundaries of a duplicate span, the first occurrence of each is compared window by window.

Every aggregation by anchor is a ``min`` or ``max`` with a map-side combine, and the joins back rely on
adaptive skew join handling, so even a passage shared by a third of all documents is not a bottleneck.
Windows are considered equal if their anchors and 64-bit hashes (the ``name`` column) match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import (
    deduplicate_by_id,
    repartition_if_single_file,
    texts,
    sanitize_text,
)
from holdfast.llm.recompression import compute_anchors
from holdfast.llm.runtime import (
    batch_column,
    expand_counts,
    map_batches,
    run_starts,
    steps,
)
from holdfast.llm.words import RangeHasher, Words
from holdfast.workspace import ScratchSpace, materialize

WINDOW_SIZE = 50

_WINDOW_RUN_SCHEMA = "doc_id long, first int, windows int, anchor long, name long"


def find_duplicate_spans(documents: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with a window that also occurs in one with a smaller id.

    Each span has zero-based word positions ``first`` (inclusive) and ``stop`` (exclusive). Spans are
    sorted and may overlap.
    """
    return _find_duplicate_spans(deduplicate_by_id(documents), window)


def remove_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Remove duplicate spans from each document's text.

    Returns ``doc_id``, the cleaned ``text``, ``n_words`` (before removal), ``n_removed`` and ``document``
    (the input row). Windows are compared on the original input, so the first occurrence of a passage is
    always kept, as are repeats within a single document. Whitespace between retained words is preserved.
    Null text has no words and stays null. Rows with a null id are dropped, and for duplicate ids the row
    with the greatest text is used.
    """
    documents = deduplicate_by_id(documents)
    docs_df = repartition_if_single_file(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    text = F.col("document.text")
    cleaned = batch_column(
        _remove_spans,
        "text string, n_words long, n_removed long",
        sanitize_text(text),
        F.col("spans"),
        once=True,
    )
    return (
        docs_df.join(_find_duplicate_spans(documents, window), "doc_id", "left")
        .withColumn("cut", cleaned)
        .select(
            "doc_id",
            F.coalesce("cut.text", text).alias("text"),
            "cut.n_words",
            "cut.n_removed",
            "document",
        )
    )


def deduplicate_substrings(
    documents: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Apply ``remove_duplicate_spans``, keeping the input columns and dropping documents that lose every word."""
    retained_df = remove_duplicate_spans(documents, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return retained_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _find_duplicate_spans(documents: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window must have at least one word")
    texts_df = repartition_if_single_file(texts(documents))
    with steps(documents.sparkSession) as scratch:
        runs_df = scratch.table(
            _with_first_occurrence(
                _find_runs_with_shared_anchors(texts_df, window, scratch), scratch
            )
        )
        unresolved_df = runs_df.filter("doc_id = first_doc_id AND varies")
        windows_df = _with_first_occurrence(
            scratch.table(_split_into_windows(texts_df, unresolved_df, window)), scratch
        )
        candidates_df = runs_df.drop("varies").unionByName(windows_df)
        span = F.struct(
            "first", (F.col("first") + F.col("windows") + (window - 1)).alias("stop")
        )
        spans = F.sort_array(F.collect_list(span)).alias("spans")
        return materialize(
            candidates_df.filter("doc_id > first_doc_id").groupBy("doc_id").agg(spans)
        )


def _find_runs_with_shared_anchors(
    texts_df: DataFrame, window: int, output_scratch: ScratchSpace
) -> DataFrame:
    """Return runs whose anchor occurs in multiple documents; ``varies`` flags anchors whose runs differ."""
    with ScratchSpace(texts_df.sparkSession) as scratch:
        runs_df = scratch.table(
            map_batches(
                texts_df,
                partial(_compute_window_runs, window=window),
                _WINDOW_RUN_SCHEMA,
            )
        )
        is_shared, has_variants = (
            F.min(col_name) < F.max(col_name) for col_name in ("doc_id", "name")
        )
        anchors_df = runs_df.groupBy("anchor").agg(
            is_shared.alias("several"), has_variants.alias("varies")
        )
        shared_anchors_df = scratch.table(anchors_df.filter("several").drop("several"))
        return output_scratch.table(runs_df.join(shared_anchors_df, "anchor"))


def _with_first_occurrence(runs_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``first_doc_id``, the smallest document id among identical runs.

    The aggregate is materialized because Spark only splits a skewed join if it shuffles both sides for that join.
    """
    first_occurrences_df = runs_df.groupBy("anchor", "name").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    return runs_df.join(scratch.table(first_occurrences_df), ["anchor", "name"])


def _compute_window_runs(batch: pa.RecordBatch, window: int) -> list:
    words = Words(batch["text"])
    doc_idx, window_starts = expand_counts(np.maximum(words.counts - window + 1, 0))
    if not len(doc_idx):
        return [[]] * 5
    word_hashes = words.names()
    hasher = RangeHasher(word_hashes)
    positions = words.offsets[doc_idx] + window_starts
    anchors = compute_anchors(word_hashes, hasher, window)[positions]
    run_offsets = np.flatnonzero(run_starts(anchors) | (window_starts == 0))
    # Runs with the same sum of window hashes contain the same windows.
    run_hashes = np.add.reduceat(hasher.of(positions, window), run_offsets)
    run_lengths = np.diff(run_offsets, append=len(positions))
    doc_ids = batch["doc_id"].take(doc_idx[run_offsets])
    return [
        doc_ids,
        window_starts[run_offsets],
        run_lengths,
        anchors[run_offsets].view(np.int64),
        run_hashes.view(np.int64),
    ]


def _split_into_windows(
    texts_df: DataFrame, runs_df: DataFrame, window: int
) -> DataFrame:
    """Re-read the text of the given runs and split them into single-window runs."""

    def split_runs(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"])
        first_words, run_lengths, anchors = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        run_idx, offsets = expand_counts(run_lengths)
        doc_idx = expand_counts(batch["stretches"].value_lengths().to_numpy())[0][
            run_idx
        ]
        starts = first_words[run_idx] + offsets
        hashes = RangeHasher(words.names()).of(words.offsets[doc_idx] + starts, window)
        return [
            batch["doc_id"].take(doc_idx),
            starts,
            np.ones_like(starts),
            anchors[run_idx],
            hashes.view(np.int64),
        ]

    doc_runs_df = runs_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "windows", "anchor")).alias("stretches")
    )
    return map_batches(
        texts_df.join(doc_runs_df, "doc_id"), split_runs, _WINDOW_RUN_SCHEMA
    )


def _remove_spans(batch: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Return each text with its spans removed (null if unchanged), plus total and removed word counts."""
    words = Words(batch)
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    doc_offsets = words.offsets[
        expand_counts(spans.value_lengths().fill_null(0).to_numpy())[0]
    ]
    n_starts, n_stops = (
        np.bincount(doc_offsets + pos, minlength=len(words.starts) + 1)
        for pos in (starts, stops)
    )
    is_removed = np.cumsum(n_starts - n_stops) > 0
    n_removed = np.diff(np.r_[0, np.cumsum(is_removed)][words.offsets])
    cleaned_texts = [
        _remove_words(words, row_idx, is_removed) if count else None
        for row_idx, count in enumerate(n_removed)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), words.counts, n_removed],
        ["text", "n_words", "n_removed"],
    )


def _remove_words(words: Words, row_idx: int, is_removed: np.ndarray) -> bytes:
    """Remove flagged words and their trailing whitespace; right-strip the text if its last word is removed."""
    word_slice = slice(words.offsets[row_idx], words.offsets[row_idx + 1])
    start, end = words.text_offsets[row_idx : row_idx + 2]
    keep_mask = np.repeat(
        np.r_[True, ~is_removed[word_slice]],
        np.diff(np.r_[start, words.starts[word_slice], end]),
    )
    text = words.data[start:end][keep_mask].tobytes()
    return text.rstrip() if is_removed[word_slice][-1] else text
