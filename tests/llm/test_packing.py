from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from holdfast.llm.bin_packing import best_fit_decreasing, lower_bound
from holdfast.llm.packing import (
    assemble_sequences,
    summarize_optimality_gaps,
    tokenize_and_split,
    pack,
)
from holdfast.workspace import materialize, small_table
from tests.llm.corpus import texts_by_id, documents, reference_encoder, edge_case_rows

packing_instances = st.integers(1, 30).flatmap(
    lambda capacity: st.tuples(
        st.lists(st.integers(1, capacity), max_size=8), st.just(capacity)
    )
)


def optimal_bin_count(sizes, capacity):
    packings = {()}
    for size in sizes:
        with_empty_bin = [(*loads, 0) for loads in packings]
        candidates = [
            (*loads[:i], load + size, *loads[i + 1 :])
            for loads in with_empty_bin
            for i, load in enumerate(loads)
        ]
        packings = {
            tuple(sorted(filter(None, loads)))
            for loads in candidates
            if max(loads) <= capacity
        }
    return min(map(len, packings))


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return small_table(spark, rows, "doc_id long, piece int, length long")


def validate_and_count_sequences(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    return len(sequences)


@given(packing_instances)
def test_best_fit_assigns_each_item_to_fullest_feasible_bin(instance):
    sizes, capacity = instance
    bins, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    loads = defaultdict(int)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit_load = max(
            (load for load in loads.values() if load + sizes[item] <= capacity),
            default=0,
        )
        assert offsets[item] == loads[bins[item]] == best_fit_load
        loads[bins[item]] += sizes[item]


@given(packing_instances)
def test_lower_bound_is_between_volume_bound_and_optimum(instance):
    sizes, capacity = instance
    assert (
        -(-sum(sizes) // capacity)
        <= lower_bound(np.array(sizes, int), capacity)
        <= optimal_bin_count(sizes, capacity)
    )


@pytest.mark.parametrize(
    "sizes, optimum",
    [([51] * 9, 9), ([34] * 10, 5), ([26] * 12, 4), ([70] * 4 + [35] * 4, 6)],
)
def test_lower_bound_is_tight_when_volume_bound_is_loose(sizes, optimum):
    assert lower_bound(np.array(sizes), 100) == optimum


def test_exchanges_reduce_sequence_count_and_leave_optimal_partitions_unchanged(
    spark, as_if_large
):
    lengths = np.random.default_rng(3).integers(20, 61, 1_500).tolist()
    before_df, after_df = (
        pack(make_pieces_df(spark, lengths), 100, 25, exchanges) for exchanges in (0, 2)
    )
    rows = after_df.collect()

    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(rows, 100) < validate_and_count_sequences(
        before_df.collect(), 100
    )
    optimal_rows = before_df.filter("sequences = lower_bound").collect()
    assert optimal_rows and set(optimal_rows) <= set(rows)
    for summary in summarize_optimality_gaps(after_df).collect():
        partition_rows = [row for row in rows if row.partition == summary.partition]
        assert (
            summary.sequences == validate_and_count_sequences(partition_rows, 100)
            and summary.gap >= 0
        )
        assert summary.lower_bound == lower_bound(
            np.array([row.length for row in partition_rows]), 100
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, [3, 4, 5] * 40)
    assert sorted(pack(pieces_df, 10).collect()) == sorted(
        pack(pieces_df.repartition(7), 10).collect()
    )


def test_edge_case_documents_can_be_reconstructed_from_sequences(spark, tokenizer):
    rows = [
        *edge_case_rows(),
        *((200 + count, " a" * count) for count in (126, 127, 128, 255)),
    ]
    pieces_df = materialize(
        tokenize_and_split(documents(spark, rows), tokenizer, 2, 128)
    )
    placements_df = pack(pieces_df, 128)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df, placements_df).collect()
    }
    placements = sorted(
        placements_df.join(
            pieces_df.drop("length", "ids"), ["doc_id", "piece"]
        ).collect()
    )

    reconstructed = defaultdict(list)
    for row in placements:
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 128
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encode = reference_encoder("byte_bpe_50k.json")
    assert reconstructed == {
        doc_id: [*encode(text), 2] for doc_id, text in texts_by_id(rows).items()
    }
    assert validate_and_count_sequences(placements, 128) == len(sequences)


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer):
    assert (
        pack(tokenize_and_split(documents(spark, []), tokenizer, 2, 128), 128).count()
        == 0
    )
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack(make_pieces_df(spark, [11]), 10)
