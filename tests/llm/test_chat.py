"""All conversations and URIs in this module are synthetic test data."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.chat import format_conversations, text_parts
from holdfast.llm.chat_audit import compute_conversation_digests
from holdfast.llm.chat_parts import PART_TYPE, Flattener, Text, TokenCosts
from holdfast.llm.chat_template import ChatTemplate
from holdfast.workspace import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_encoder,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    *(control[1:] for control in TEMPLATE.controls),
    "[",
    "<",
    "\\",
    "\n",
    "é",
    "user",
]
injection_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def plain_messages(spark, rows):
    df = small_table(spark, rows, "conv_id long, turn int, role string, text string")
    return with_conflicting_columns(df.withColumn("parts", text_parts()))


def conversation_digests(conv_id, turns):
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@given(injection_texts)
def test_escape_neutralizes_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


@given(
    st.lists(
        st.tuples(
            st.sampled_from([*TEMPLATE.roles, None]) | injection_texts,
            st.lists(injection_texts, max_size=3),
        )
    )
)
def test_roles_and_text_parts_cannot_inject_turns(turns):
    flattener = Flattener(TEMPLATE, TokenCosts())
    flattener.begin()
    for role, texts in turns:
        flattener.add_turn(role, map(Text, texts))
    assert TEMPLATE.parse(flattener.text) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(begin="<<BEGIN>>")


def test_attachments_become_ordered_placeholders_with_token_counts(spark, tokenizer):
    question = [
        {"kind": "text", "text": "Compare 🙂 "},
        {"kind": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"kind": "audio", "uri": "cat.wav", "seconds": 2.02},
    ]
    answer = [
        {"kind": None, "text": "See "},
        {"kind": "document", "uri": "cats.pdf", "pages": 2},
        {"kind": "image", "width": -5},
        {"kind": "text", "text": ", not <|image_9|>"},
    ]
    schema = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
    rows = [(7, 1, "assistant", answer), (7, 0, "user", question), (7, 2, "tool", None)]
    (row,) = format_conversations(
        spark.createDataFrame(rows, schema), tokenizer
    ).collect()

    assert row.text == (
        "<s>[INST]Compare 🙂 <|image_1|><|audio_2|>[/INST]"
        "[REPLY]See <|document_3|><|image_4|>, not <\\|image_9|></s>[ROLE]tool[TURN][/TURN]"
    )
    assert [
        (item.uri, item.tokens, row.text[item.start : item.stop])
        for item in row.attachments
    ] == [
        ("cat.png", 3, "<|image_1|>"),
        ("cat.wav", 51, "<|audio_2|>"),
        ("cats.pdf", 1152, "<|document_3|>"),
        (None, 1, "<|image_4|>"),
    ]
    loss_texts = [row.text[start:stop] for start, stop in row.loss_spans]
    assert loss_texts == ["See ", ", not <\\|image_9|>"]
    assert row.text_tokens == sum(
        map(
            len,
            map(reference_encoder("byte_bpe_50k.json"), ["Compare 🙂 ", *loss_texts]),
        )
    )
    assert row.expanded_tokens == row.text_tokens + 3 + 51 + 1152 + 1 + 7


def test_edge_case_rows_become_turns_in_deterministic_order(spark, tokenizer):
    edge_case_turns = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, prose(1, 250_000), "after a very long turn"]
    ]
    tied_turns = [
        (0, None, "no role"),
        (0, "assistant", "same"),
        (0, "assistant", "same"),
        (0, "user", "a"),
        (None, "", "b"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(edge_case_turns)] + [
        (None, *row) for row in tied_turns
    ]
    digests_df = compute_conversation_digests(
        format_conversations(plain_messages(spark, rows[::-1]), tokenizer)
    )
    assert_rows(
        digests_df.select(digests_df.columns[:5]),
        [
            conversation_digests(1, edge_case_turns),
            conversation_digests(None, [row[1:] for row in tied_turns]),
        ],
    )


def test_chunked_conversation_matches_unchunked_output(spark, tokenizer, either_size):
    turns = [(("user", "assistant")[turn % 2], prose(turn, 5)) for turn in range(300)]
    messages_df = plain_messages(
        spark,
        [(1, turn, *message) for turn, message in enumerate(turns)]
        + [(2, 0, *turns[0])],
    )
    chunked_df = format_conversations(messages_df, tokenizer, chunk_bytes=1_000)
    chunks = sorted(
        chunked_df.filter("conv_id = 1").collect(), key=lambda row: row.chunk
    )

    assert len(chunks) > 20 and not any(row.is_whole for row in chunks)
    unchunked_row = (
        format_conversations(messages_df, tokenizer).filter("conv_id = 1").first()
    )
    assert "".join(row.text for row in chunks) == unchunked_row.text
    digests_df = compute_conversation_digests(chunked_df)
    assert_rows(
        digests_df.select(digests_df.columns[:5]),
        [conversation_digests(1, turns), conversation_digests(2, turns[:1])],
    )


def test_empty_input_returns_no_conversations(spark, tokenizer):
    assert (
        compute_conversation_digests(
            format_conversations(plain_messages(spark, []), tokenizer)
        ).count()
        == 0
    )
