"""Exact top-k inner product search using Fagin's threshold algorithm.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is one
unit of work. The candidate block is sorted once per dimension. Queries scan each sorted list from its
highest-scoring end and compute the full score of every row they visit. The values at the current depth
give an upper bound for all unvisited rows, so a query stops once that bound cannot beat its k-th result.

Candidate blocks are searched in passes (waves) of increasing size. A query carries its k-th result into
the next pass as a threshold, so it terminates earlier and returns only improvements. Its shuffle output
therefore grows logarithmically rather than linearly with the number of candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import deduplicate_by_id, estimate_num_partitions
from holdfast.llm.runtime import expand_counts, ship_library, steps
from holdfast.workspace import materialize, small_table

_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_BLOCK_CELLS = 1 << 22
_CELL_BYTES = 8
_MIN_ROWS_PER_TASK = 4_096
_PASS_GROWTH_FACTOR = 16
_QUERY_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 2_048
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null if the vector or any component is null or non-finite."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 65_536
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Self-matches (same id) are excluded, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped, and for duplicate ids the
    greatest vector is used. Shorter vectors are zero-padded. Scores are exact, but clamped to the range of
    a long. Each block has at most about ``block_rows`` rows, and fewer if the vectors are high-dimensional
    or there would be too few blocks to keep the cluster busy.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    input_dfs = queries, candidates = _clean_vectors(queries), _clean_vectors(
        candidates
    )
    row_counts, dims = zip(
        *(df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in input_dfs)
    )
    num_dims = max(dim or 1 for dim in dims)
    block_rows = min(block_rows, math.ceil(_BLOCK_CELLS / num_dims))
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(count / block_rows)) for count in row_counts
    )
    wave = range(
        min(
            math.ceil(estimate_num_partitions(queries) / num_query_blocks),
            1 + row_counts[1] // _MIN_ROWS_PER_TASK,
        )
    )
    num_candidate_blocks = max(num_candidate_blocks, len(wave))
    queries = queries.withColumn("row", _block(num_query_blocks))
    candidates = candidates.withColumns(
        {
            "column": _block(num_candidate_blocks),
            "row": _explode_block_ids(range(num_query_blocks)),
        }
    )
    # Each candidate block needs one copy of all queries and is itself replicated once per query block.
    bytes_per_block = (
        _CELL_BYTES
        * num_dims
        * (row_counts[0] + num_query_blocks * row_counts[1] // num_candidate_blocks)
    )

    top_k_df = _select_top_k(small_table(spark, [], _RESULT_SCHEMA), k)
    with steps(spark) as scratch:
        while wave.stop < num_candidate_blocks:
            top_k_df = scratch.table(
                _update_top_k(top_k_df, queries, candidates, wave, k, bytes_per_block)
            )
            wave = range(
                wave.stop, min(num_candidate_blocks, wave.stop * _PASS_GROWTH_FACTOR)
            )
        return materialize(
            _update_top_k(top_k_df, queries, candidates, wave, k, bytes_per_block)
        )


class SortedLists:
    """A candidate matrix with a sorted index per dimension. Ties are broken by input row order."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def search(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k row indices and scores (unordered), and the number of rows scanned.

        ``min_scores`` are per-query thresholds from earlier searches. Results below them may not be the true top k.
        """
        num_rows = len(self._vectors)
        min_scores = np.broadcast_to(min_scores, len(queries))
        k = min(k, num_rows)
        # Encode each result as score * num_rows - row so that a single comparison also breaks ties.
        top_k = np.full((len(queries), k), -math.inf, queries.dtype)
        active = np.arange(len(queries))
        visited = np.zeros(num_rows, bool)
        depth = 0
        while len(active):
            active_queries = queries[active]
            unvisited = ~visited
            prev_depth = depth
            depth = min(num_rows, max(k, 2 * depth))
            visited[
                self._rows[
                    num_rows - depth : num_rows - prev_depth,
                    (active_queries > 0).any(axis=0),
                ]
            ] = True
            # An all-zero query has no preferred direction, so it scans from the low end.
            visited[
                self._rows[
                    prev_depth:depth,
                    (active_queries < 0).any(axis=0)
                    | (not active_queries.any(axis=1).all()),
                ]
            ] = True
            top_k[active] = self._scored(
                active_queries, np.flatnonzero(visited & unvisited), top_k[active]
            )
            if visited.all():
                break
            upper_bound = (
                np.maximum(active_queries, 0) @ self._values[-1 - depth]
                + np.minimum(active_queries, 0) @ self._values[depth]
            )
            active = active[
                (upper_bound * num_rows >= top_k[active].min(axis=1))
                & (upper_bound >= min_scores[active])
            ]
        return (
            (-top_k % num_rows).astype(np.int64),
            -(-top_k // num_rows),
            int(visited.sum()),
        )

    def _scored(
        self, queries: np.ndarray, new_rows: np.ndarray, top_k: np.ndarray
    ) -> np.ndarray:
        """Score the newly visited rows and merge them into ``top_k``."""
        k = top_k.shape[1]
        for start in range(0, len(new_rows), _ROW_BATCH_SIZE):
            row_idx = new_rows[start : start + _ROW_BATCH_SIZE]
            results = (queries * len(self._vectors)) @ self._vectors[row_idx].T
            results -= row_idx.astype(queries.dtype)
            improved = results.max(axis=1) > top_k.min(axis=1)
            top_k[improved] = np.partition(
                np.hstack([top_k[improved], results[improved]]), -k, axis=1
            )[:, -k:]
        return top_k


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_id(
        vectors_df.filter(F.forall("vector", lambda x: x.isNotNull())),
        "vec_id",
        "vector",
    )


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")


def _explode_block_ids(block_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(block_ids[0]), F.lit(block_ids[-1])))


def _select_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _update_top_k(
    top_k_df: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    wave: range,
    k: int,
    bytes_per_block: int,
) -> DataFrame:
    """Search the candidate blocks in ``wave`` and merge the results into the current top k."""
    thresholds_df = (
        top_k_df.filter(F.col("rank") == k)
        .drop("rank")
        .toDF("vec_id", "floor_id", "floor")
    )
    query_blocks = queries.join(thresholds_df, "vec_id", "left").withColumn(
        "column", _explode_block_ids(wave)
    )
    candidate_blocks = candidates.filter(F.col("column").between(wave[0], wave[-1]))
    keys = ["row", "column"]
    num_partitions = estimate_num_partitions(queries, len(wave) * bytes_per_block)
    query_blocks, candidate_blocks = (
        df.repartition(num_partitions, *keys).groupBy(keys)
        for df in (query_blocks, candidate_blocks)
    )
    scores_df = query_blocks.cogroup(candidate_blocks).applyInArrow(
        lambda left, right: _search_block(left, right, k), _RESULT_SCHEMA
    )
    return _select_top_k(top_k_df.drop("rank").union(scores_df), k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Search one pair of blocks and return the results that beat each query's threshold (``floor``)."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_matrix, candidate_matrix = _to_padded_matrices(
            queries["vector"].combine_chunks(), candidates["vector"].combine_chunks()
        )
        index = SortedLists(candidate_matrix)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_ids, kth_ids, min_scores = (
                batch[name].fill_null(0).to_numpy()
                for name in ("vec_id", "floor_id", "floor")
            )
            min_scores = np.where(
                batch["floor"].is_valid(),
                min_scores.astype(query_matrix.dtype),
                -math.inf,
            )
            # Fetch k + 1 results because one may be a self-match.
            row_idx, scores, _ = index.search(
                query_matrix[start : start + len(batch)], k + 1, min_scores
            )
            ids = candidates["vec_id"].to_numpy()[row_idx.T]
            scores = np.clip(scores.T, _INT64_INFO.min, _INT64_INFO.max)
            is_better = (
                (scores > min_scores) | (scores == min_scores) & (ids < kth_ids)
            ) & (ids != query_ids)
            results.append(
                np.stack(
                    [
                        np.broadcast_to(query_ids, ids.shape),
                        ids,
                        scores.astype(np.int64),
                    ]
                )[:, is_better]
            )
    return pa.table(
        list(np.ascontiguousarray(np.hstack(results))),
        names=["query_id", "vec_id", "score"],
    )


def _to_padded_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Zero-pad the vector arrays to matrices of equal width, using float64 if exact and Python ints otherwise."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    num_dims = max(1, *(int(length.max()) for length in lengths))
    matrices = [np.zeros((len(array), num_dims), np.int64) for array in arrays]
    for matrix, array, length in zip(matrices, arrays, lengths):
        matrix[expand_counts(length)] = array.flatten().to_numpy()
    max_score = num_dims * math.prod(
        max(1, int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    fits_float64 = (max_score + 1) * len(arrays[-1]) < 1 << 53
    return [
        matrix.astype(np.float64 if fits_float64 else object) for matrix in matrices
    ]
