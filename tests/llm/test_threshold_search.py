import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from holdfast.llm.threshold_search import SortedLists, quantize, top_inner_products
from holdfast.workspace import small_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows


def table(spark, rows):
    return with_conflicting_columns(
        small_table(spark, list(rows), "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query, vector)))
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def matrices(max_rows):
    return arrays(
        np.int64,
        st.tuples(st.integers(1, max_rows), st.just(3)),
        elements=st.integers(-3, 3),
    )


@given(matrices(4), matrices(60), st.integers(1, 6))
def test_early_termination_preserves_top_k_and_tie_breaking(queries, vectors, k):
    indices, scores, _ = SortedLists(vectors.astype(float)).search(
        queries.astype(float), k
    )
    for query, top_indices, top_scores in zip(queries, indices, scores):
        assert sorted(top_indices) == sorted(
            np.argsort(-(vectors @ query), kind="stable")[:k]
        )
        assert list(top_scores) == list(vectors[top_indices] @ query)


def test_upper_bound_prunes_most_rows_in_low_dimensions():
    vectors = np.random.default_rng(1).normal(0, 100, (5_000, 3)).round()
    *_, rows_read = SortedLists(vectors).search(np.array([[3.0, -2.0, 1.0]]), 5)
    assert rows_read < 1_000


@given(matrices(4), matrices(60), st.integers(1, 6), st.integers(-20, 20))
def test_search_keeps_results_at_or_above_min_score(queries, vectors, k, min_score):
    indices, scores, _ = SortedLists(vectors.astype(float)).search(
        queries.astype(float), k, min_score
    )
    for query, top_indices, top_scores in zip(queries, indices, scores):
        expected = np.argsort(-(vectors @ query), kind="stable")[:k]
        assert sorted(top_indices[top_scores >= min_score]) == sorted(
            expected[vectors[expected] @ query >= min_score]
        )


def test_zero_query_continues_after_other_queries_terminate():
    indices, *_ = SortedLists(np.arange(20.0)[:, None]).search(
        np.array([[1.0], [0.0]]), 1
    )
    assert indices.tolist() == [[19], [0]]


def test_min_score_from_earlier_blocks_prunes_more_rows():
    vectors = np.random.default_rng(1).normal(0, 100, (80_000, 6)).round()
    query = np.array([[3.0, -2, 1, 2, -1, 2]])
    index = SortedLists(vectors[:5_000])
    min_score = np.sort(vectors[5_000:] @ query[0])[-5]
    assert index.search(query, 5, min_score)[2] < index.search(query, 5)[2]


@pytest.mark.parametrize("block_rows", [4, 16, 4_096])
def test_blockwise_search_matches_brute_force(spark, block_rows):
    vectors = np.random.default_rng(2).integers(-4, 5, (150, 6))
    vectors[::3] = vectors[0]
    candidates = dict(enumerate(vectors.tolist(), start=-20))
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 4 == 0
    }
    result_df = top_inner_products(
        table(spark, queries.items()), table(spark, candidates.items()), 5, block_rows
    )
    assert_rows(result_df, brute_force_top_k(queries, candidates, 5))


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid = {
        1: [1, 2],
        2: [],
        3: [0, 0, 7],
        4: [3_000_000_001, 1],
        5: [3_000_000_003, -1],
        6: [5, 5],
    }
    df = table(
        spark,
        [
            *valid.items(),
            (6, [5, 5]),
            (6, [1, 9]),
            (None, [9, 9]),
            (7, None),
            (8, [1, None]),
        ],
    )
    assert_rows(top_inner_products(df, df, 9), brute_force_top_k(valid, valid, 9))
    assert top_inner_products(df, table(spark, []), 3).count() == 0
    assert top_inner_products(table(spark, []), df, 3).count() == 0


def test_min_scores_are_exact_beyond_float_precision(spark):
    candidates = {vec_id: [2**60 + vec_id % 7] for vec_id in range(60)}
    result_df = top_inner_products(
        table(spark, [(99, [1])]), table(spark, candidates.items()), 3, block_rows=2
    )
    assert_rows(result_df, brute_force_top_k({99: [1]}, candidates, 3))


def test_scores_are_clamped_to_long_range(spark):
    df = table(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    assert_rows(
        top_inner_products(df.filter("vec_id = 1"), df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )


def test_quantize_rounds_down_and_rejects_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = small_table(spark, [(vector,) for vector in vectors], "embedding array<float>")
    assert [
        row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()
    ] == [[128, -1], [], *[None] * 4]
