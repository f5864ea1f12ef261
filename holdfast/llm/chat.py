"""Format conversations with typed content parts for supervised training."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.chat_parts import (
    ATTACHMENT_KINDS,
    PART_TYPE,
    Flattener,
    TokenCosts,
    typed_part,
)
from holdfast.llm.chat_template import ChatTemplate
from holdfast.llm.documents import sanitize_text
from holdfast.llm.runtime import map_batches, lengths_to_offsets
from holdfast.llm.tokenizing import Tokenizer
from holdfast.operators.ordering import Slices, running_totals

CHUNK_BYTES = 1 << 20

# Size allowance for markers and placeholders, so empty turns also count toward the chunk size.
_OVERHEAD_BYTES = 32
_MESSAGE_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
_FORMATTED_SCHEMA = (
    "conv_id long, chunk long, is_whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start long, stop long>>, "
    "attachments array<struct<number long, kind string, uri string, tokens long, start long, stop long>>, "
    "text_tokens long, expanded_tokens long"
)


def text_parts(text: str | Column = "text") -> Column:
    """Build the ``parts`` array for a plain-text message, treating null as empty."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), sanitize_text(text).alias("text"))
    )


def format_conversations(
    messages: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (any fields of ``PART_TYPE``) as training text.

    Each conversation produces one row with ``is_whole`` set, unless it exceeds ``chunk_bytes``. Larger
    conversations are split at turn boundaries into rows ordered by ``chunk``, so no task holds one
    in memory in full. Each row has ``n_turns``; ``text``; ``loss_spans``, the code point ranges of
    text from trained roles; ``attachments``, each with its URI, placeholder span and token count;
    ``text_tokens``; and ``expanded_tokens``, which adds attachment tokens and one token per marker.

    Every input row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role, then by content hash. Null parts and text are treated as empty, a null role has its own
    markers, and rows with a null ``conv_id`` form one conversation.
    """
    typed_df = messages.select("conv_id", "turn", "role", "parts").to(
        StructType.fromDDL(_MESSAGE_SCHEMA)
    )
    parts = F.array_compact(F.coalesce("parts", F.array()))
    part_bytes = F.transform(
        parts,
        lambda part: F.octet_length(F.concat_ws("", part.text, part.uri)).cast("long"),
    )
    sized_df = typed_df.withColumns(
        {
            "parts": parts,
            "unnumbered": F.isnull("turn"),
            "content": F.xxhash64(F.to_json(parts)),
            "size": F.reduce(
                part_bytes,
                F.lit(_OVERHEAD_BYTES).cast("long"),
                lambda acc, x: acc + x + _OVERHEAD_BYTES,
            ),
            "attached": F.size(
                F.filter(parts, lambda part: part.kind.isin(*ATTACHMENT_KINDS))
            ),
        }
    )
    slices = Slices.sample(
        sized_df, ["conv_id"], ["unnumbered", "turn", "role", "content"]
    )
    chunks_df = (
        running_totals(sized_df, slices, sums=["size", "attached"])
        .groupBy("conv_id", F.expr(f"size_before DIV {chunk_bytes}").alias("chunk"))
        .agg(
            (F.sum("size") == F.max("size_total")).alias("is_whole"),
            F.min("attached_before").alias("attached_before"),
            F.sort_array(
                F.collect_list(F.struct("size_before", "role", "parts"))
            ).alias("turns"),
        )
    )
    return map_batches(
        chunks_df,
        partial(_format_batch, tokenizer=tokenizer, template=template, costs=costs),
        _FORMATTED_SCHEMA,
    )


def _format_batch(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    template: ChatTemplate,
    costs: TokenCosts,
) -> list:
    chunks = [_flatten_turns(row, template, costs) for row in batch.to_pylist()]
    _, offsets = tokenizer.encode(
        pa.array(
            [run for chunk in chunks for run in chunk.text_runs], pa.large_string()
        )
    )
    text_tokens = np.diff(
        offsets[lengths_to_offsets([len(chunk.text_runs) for chunk in chunks])]
    )
    non_text_tokens = [
        chunk.marker_count + sum(item["tokens"] for item in chunk.attachments)
        for chunk in chunks
    ]
    return [
        *batch.select(["conv_id", "chunk", "is_whole"]).columns,
        batch["turns"].value_lengths(),
        [chunk.text for chunk in chunks],
        [chunk.loss_spans for chunk in chunks],
        [chunk.attachments for chunk in chunks],
        text_tokens,
        text_tokens + non_text_tokens,
    ]


def _flatten_turns(row: dict, template: ChatTemplate, costs: TokenCosts) -> Flattener:
    flattener = Flattener(template, costs, row["attached_before"])
    if row["chunk"] == 0:
        flattener.begin()
    for turn in row["turns"]:
        flattener.add_turn(turn["role"], map(typed_part, turn["parts"]))
    return flattener
