"""Parse formatted conversations to verify the integrity of their turns and loss masks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.chat_template import ChatTemplate
from holdfast.llm.runtime import map_partitions

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, expanded_tokens long"
)
_ROWS_PER_BATCH = 1_024


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from ``format_conversations`` output, scanning it twice.

    ``turns_sha256`` covers the role (empty if null) and the text of each parsed turn, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing
    is sequential, so the chunks of a long conversation are streamed in order through a single task.
    """
    sorted_df = (
        formatted_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
    )
    return map_partitions(
        formatted_df.filter("is_whole").union(sorted_df),
        partial(_digest_batches, template=template),
        _DIGEST_SCHEMA,
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[list]:
    chunks = (row for batch in batches for row in batch.to_pylist())
    digests = (
        (conv_id, *_digest_conversation(group, template))
        for conv_id, group in groupby(chunks, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield list(zip(*rows))


def _digest_conversation(chunks: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = expanded_tokens = 0
    for chunk in chunks:
        for role, text in template.parse(chunk["text"]):
            turns_hash.update(f"{role or ''}\n{text}\n".encode())
            n_turns += 1
        for span in chunk["loss_spans"]:
            loss_text = template.unescape(chunk["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(chunk["text"])
        expanded_tokens += chunk["expanded_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        expanded_tokens,
    )
