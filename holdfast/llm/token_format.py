"""Binary format of a token file. All numbers are little-endian.

    file    "HFT1", number of symbols (u32), code length of each symbol (u8), frames
    frame   CRC-32 of the frame body (u32), number of documents (u32), tokens per block (u32),
            id of each document (i64), its token count (u32), bit offset of each block (u64), bitstream

Documents never span frames. Each frame, and each block within it, can be decoded independently.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import lru_cache
from typing import BinaryIO

import numpy as np

from holdfast.llm.huffman import HuffmanCode
from holdfast.llm.runtime import lengths_to_offsets

_MAGIC = b"HFT1"
_FILE_HEADER = struct.Struct("<4sI")
_CHECKSUM = struct.Struct("<I")
_FRAME_HEADER = struct.Struct("<II")


def build_file_header(code: HuffmanCode) -> bytes:
    return _FILE_HEADER.pack(_MAGIC, len(code.lengths)) + code.lengths.tobytes()


def read_huffman_code(file: BinaryIO) -> HuffmanCode:
    """Read the Huffman code from the header. ``file`` must be positioned at the start."""
    magic, num_symbols = _FILE_HEADER.unpack(file.read(_FILE_HEADER.size))
    if magic != _MAGIC:
        raise ValueError("not a token file")
    return _code_from_lengths(file.read(num_symbols))


@dataclass(frozen=True)
class Frame:
    doc_ids: np.ndarray
    lengths: np.ndarray
    block_size: int
    stream: bytes
    checkpoints: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> Frame:
        body = memoryview(data)[_CHECKSUM.size :]
        if _CHECKSUM.pack(zlib.crc32(body)) != data[: _CHECKSUM.size]:
            raise ValueError("a frame of the token file is damaged")
        num_docs, block_size = _FRAME_HEADER.unpack_from(body)
        doc_ids = np.frombuffer(body, "<i8", num_docs, offset := _FRAME_HEADER.size)
        lengths = np.frombuffer(
            body, "<u4", num_docs, offset := offset + doc_ids.nbytes
        )
        checkpoints = np.frombuffer(
            body,
            "<u8",
            -(-int(lengths.sum()) // block_size),
            offset := offset + lengths.nbytes,
        )
        return cls(
            doc_ids,
            lengths,
            block_size,
            body[offset + checkpoints.nbytes :],
            checkpoints,
        )

    def to_bytes(self) -> bytes:
        arrays = (
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<u4"),
            self.checkpoints.astype("<u8"),
        )
        body = b"".join(
            [
                _FRAME_HEADER.pack(len(self.doc_ids), self.block_size),
                *arrays,
                self.stream,
            ]
        )
        return _CHECKSUM.pack(zlib.crc32(body)) + body

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def ids(self, code: HuffmanCode, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
        first_block = start // self.block_size
        decoded = code.decode(
            self.stream,
            self.checkpoints[first_block : -(-stop // self.block_size)],
            self.block_size,
        )
        return decoded[
            start - first_block * self.block_size : stop - first_block * self.block_size
        ]


@lru_cache(maxsize=1)
def _code_from_lengths(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, np.uint8))
