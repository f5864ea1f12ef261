"""Byte-level BPE for text columns, using a transducer to encode and a UTF-8 state machine to decode."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from holdfast.llm.bpe_transducer import MergeRules, Transducer
from holdfast.llm.documents import repartition_if_single_file, texts, sanitize_text
from holdfast.llm.runtime import batch_column, buffers, map_batches, lengths_to_offsets
from holdfast.llm.utf8 import Utf8StreamDecoder

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_FEED = 2_048


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer defined by a rank file: one line per token, with its Base64 bytes and its rank.

    Encoding and decoding are row-wise and need no shuffle. There are no special tokens.
    """

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file. Only the driver needs the file; its contents are serialized with the tasks."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.rank_file.strip().splitlines())
        return {
            base64.b64decode(token_base64): int(rank) for token_base64, rank in lines
        }

    def encode(self, text: str | Column) -> Column:
        """Encode text to token ids, handling each pattern match independently. Null or empty text yields no ids."""
        return batch_column(self._encode_all, "array<int>", sanitize_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text (empty for a null array). Unknown or null ids and invalid UTF-8 become U+FFFD."""
        return batch_column(self._decode_all, "string", ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode each row in a single Python pass, returning ``doc_id``, ``ids`` and ``decoded``."""

        def encode_and_decode(batch: pa.RecordBatch) -> list:
            ids = self._encode_all(batch["text"])
            return [batch["doc_id"], ids, self._decode_all(ids)]

        return map_batches(
            repartition_if_single_file(texts(documents)),
            encode_and_decode,
            "doc_id long, ids array<int>, decoded string",
        )

    def _encode_all(self, batch: pa.Array) -> pa.ListArray:
        return _get_encoder(self).encode(batch)

    def _decode_all(self, id_lists: pa.ListArray) -> list[str]:
        decoder = StreamingDecoder(self)
        return [
            "" if ids is None else decoder.decode(ids)
            for ids in id_lists.to_numpy(zero_copy_only=False)
        ]


class StreamingDecoder:
    """Decodes token ids incrementally, buffering incomplete UTF-8 characters across token boundaries."""

    def __init__(self, vocabulary: ByteBpe):
        self._spellings = _spellings(vocabulary)
        self._stream = Utf8StreamDecoder()

    def feed(self, ids: Sequence[int]) -> str:
        ids = np.asarray(ids)
        unknown_id = len(self._spellings) - 1
        data, _ = buffers(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
                    np.int32
                )
            )
        )
        return self._stream.feed(data.tobytes())

    def close(self) -> str:
        return self._stream.close()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence and close the stream."""
        parts = [
            self.feed(ids[start : start + _IDS_PER_FEED])
            for start in range(0, len(ids), _IDS_PER_FEED)
        ]
        return "".join(parts) + self.close()


class _Encoder(dict):
    """Caches packed token ids by text piece, running the transducer on a cache miss."""

    def __init__(self, vocabulary: ByteBpe):
        self._ranks = vocabulary.ranks()
        self._transducer = Transducer(MergeRules(self._ranks))
        self._pattern = regex.compile(vocabulary.pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # An exact vocabulary match encodes to that token, even if it is unreachable through merges.
        ids = array(
            "i",
            (
                [self._ranks[data]]
                if data in self._ranks
                else self._transducer.encode(data)
            ),
        ).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(data) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, batch: pa.Array) -> pa.ListArray:
        pretokenize = self._pattern.findall
        encode_piece = self.__getitem__
        packed = [
            b"".join(map(encode_piece, pretokenize(text)))
            for text in batch.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) // ids.itemsize for row in packed]), ids
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: ByteBpe) -> _Encoder:
    """Return the encoder, cached per worker process so transducer states are reused across tasks."""
    return _Encoder(vocabulary)


@lru_cache(maxsize=1)
def _spellings(vocabulary: ByteBpe) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
    bytes_by_id = {
        token: token_bytes for token_bytes, token in vocabulary.ranks().items()
    }
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [bytes_by_id.get(token, replacement) for token in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )
