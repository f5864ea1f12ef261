from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.bpe_transducer import MergeRules, Transducer
from holdfast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, StreamingDecoder
from holdfast.llm.jobs import vocabulary_path
from holdfast.llm.utf8 import Utf8StreamDecoder
from holdfast.workspace import small_table
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def vocabulary():
    return ByteBpe.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))


@cache
def library(pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary().ranks(), special_tokens={}
    )


@cache
def merges():
    return MergeRules(vocabulary().ranks())


@settings(deadline=None, max_examples=400)
@given(
    st.text() | st.text("ab -=.0", max_size=80) | st.text("eth inrsoé", max_size=40),
    st.sampled_from([3, 1_000]),
)
def test_transducer_matches_tiktoken_regardless_of_cache_size(text, max_arcs):
    assert list(Transducer(merges(), max_arcs).encode(text.encode())) == library(
        r"(?s).+"
    ).encode_ordinary(text)


@pytest.mark.parametrize("unit", [b"a", b"-", b"the", b"0123"])
def test_state_count_is_bounded_for_repeating_input(unit):
    transducer = Transducer(merges())
    transducer.encode(unit * 1_000)
    initial_state_count = transducer.state_count
    assert list(transducer.encode(unit * 5_000)) == library(r"(?s).+").encode_ordinary(
        unit.decode() * 5_000
    )
    assert transducer.state_count == initial_state_count


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeRules({b"a": 0})
    with pytest.raises(ValueError, match="before one of its parts"):
        MergeRules(SINGLE_BYTES | {b"abc": 256, b"ab": 257})


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x99", b"\x82", b"\xed", b"\xa0", b"\xe2"])
    )
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_buffers_partial_character_until_its_last_token():
    decoder = StreamingDecoder(vocabulary())
    ids = library().encode_ordinary("a𝄞b")
    assert len(ids) > 3
    assert [decoder.feed([token]) for token in ids] == [
        "a",
        *[""] * (len(ids) - 3),
        "𝄞",
        "b",
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark):
    rows = [
        *edge_case_rows(),
        (300, "".join(f"{chr(code)} x{chr(code)}" for code in range(0x800))),
    ]
    encoded_df = documents(spark, rows).select(
        "doc_id", vocabulary().encode("text").alias("ids")
    )
    decoded_df = encoded_df.withColumn("text", vocabulary().decode(F.col("ids")))
    assert_rows(
        decoded_df,
        [
            (doc_id, library().encode_ordinary(text or ""), text or "")
            for doc_id, text in rows
        ],
    )
    assert documents(spark, []).select(vocabulary().encode("text")).collect() == []


def test_invalid_token_sequences_decode_to_replacement_characters(spark):
    id_sequences = [
        None,
        [],
        [64, -1, None, 99_999, 65],
        library().encode_ordinary("𝄞")[:1],
    ]
    df = small_table(spark, [(ids,) for ids in id_sequences], "ids array<int>")
    decoded = [
        text for (text,) in df.select(vocabulary().decode(F.col("ids"))).collect()
    ]
    assert decoded == ["", "", "a���b", "�"]
