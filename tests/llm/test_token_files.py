import heapq
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import token_files
from holdfast.llm.huffman import HuffmanCode, limited_code_lengths
from holdfast.llm.jobs import vocabulary_path
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.token_format import Frame
from holdfast.llm.tokenizing import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    texts_by_id,
    documents,
    reference_encoder,
    edge_case_rows,
    prose,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    reference = reference_encoder(name)
    alphabets = [
        sorted(set("".join(filter(None, EDGE_CASE_TEXTS)))),
        " \n's~Σ\xa0",
        "sT.,' \n1~\u0301",
    ]

    @settings(deadline=None, max_examples=1_000)
    @given(st.lists(st.one_of(st.text(), *map(st.text, alphabets))))
    def check_encoding(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == list(map(reference, texts))

    check_encoding()


def test_encodes_whole_texts_when_tokenizer_crosses_word_boundaries():
    hf_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    hf_tokenizer.normalizer = tokenizers.normalizers.Strip()
    ids, _ = Tokenizer(hf_tokenizer.to_str()).encode(pa.array([" one two "]))
    assert ids.tolist() == hf_tokenizer.encode("one two").ids


@given(st.lists(st.integers(1, 10**9), min_size=2, max_size=20))
def test_non_binding_length_limit_matches_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.array(counts) @ limited_code_lengths(np.array(counts), 20) == cost


@given(st.lists(st.sampled_from([1, 2, 5, 30, 1_000]), min_size=2, max_size=7))
def test_code_is_optimal_under_tight_length_limit(counts):
    codes = [
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(8 >> bits for bits in lengths) <= 8
    ]
    actual = limited_code_lengths(np.array(counts), 3)
    assert (
        tuple(actual) in codes
        and actual @ np.array(counts) == (np.array(codes) @ counts).min()
    )


def test_codes_are_canonical_and_infeasible_length_limit_is_rejected():
    stream, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([0, 1, 3, 4]), 2
    )
    assert f"{int.from_bytes(stream, 'big'):032b}" == "110011110".ljust(
        32, "0"
    ) and checkpoints.tolist() == [0, 4]
    with pytest.raises(ValueError, match="max_bits"):
        limited_code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=200),
    st.integers(1, 40),
    st.data(),
)
def test_frame_supports_random_access_decoding(symbols, block_size, data):
    counts = np.bincount(symbols)
    code = HuffmanCode(limited_code_lengths(counts << np.arange(len(counts)), 16))
    frame = Frame(
        np.array([-5]),
        np.array([len(symbols)]),
        block_size,
        *code.encode(np.array(symbols), block_size),
    )
    start, stop = sorted(data.draw(st.integers(0, len(symbols))) for _ in range(2))
    assert (
        Frame.from_bytes(frame.to_bytes()).ids(code, start, stop).tolist()
        == symbols[start:stop]
    )
    with pytest.raises(ValueError, match="damaged"):
        Frame.from_bytes(frame.to_bytes()[:-1])


def test_token_files_round_trip_in_doc_id_order(
    spark, tokenizer, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(token_files, "TOKENIZING_BATCH_BYTES", 2_000)
    rows = [
        *((900 - seed, prose(seed, seed)) for seed in range(120)),
        *edge_case_rows(),
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), tokenizer, 70_000, str(output_dir), block_size=32
    )
    # Simulate the partial file a task leaves behind when its executor is lost.
    (output_dir / "0000000000000000-lost.tokens").write_bytes(b"HFT1 cut short")

    encode = reference_encoder("byte_bpe_50k.json")
    tokens = {
        doc_id: np.array([*encode(text), 70_000], "<u4")
        for doc_id, text in texts_by_id(rows).items()
    }
    offsets = accumulate(map(len, tokens.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, ids), offset in zip(tokens.items(), offsets)
    ]
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected
    rows_in_range = sorted(
        read_token_files(spark, str(output_dir), first=50, last=850).collect()
    )
    assert rows_in_range == [row for row in expected if 50 <= row[0] <= 850]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), tokenizer, 1, str(output_dir))


@pytest.mark.parametrize("rows", [[], [(3, None)]])
def test_empty_and_single_token_outputs_are_readable(spark, tokenizer, tmp_path, rows):
    write_token_files(documents(spark, rows), tokenizer, 1, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (3, 0, 1, b"\x01\0\0\0")
    ] * len(rows)
