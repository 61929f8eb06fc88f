"""A bit-packed file format that stores token ids at a fixed, minimal bit width.

All numbers are little-endian. The file layout is:

    blocks       the ids, least significant bit first; each block is byte-aligned
    block table  per block, plus an end sentinel: the position of its first id and its byte offset, 2 x int64
    documents    per document: its id and exclusive end position, 2 x int64, and a byte set to 1 if the id is not null
    footer       the block and document counts, 2 x int64, the bits per id, int32, and the magic bytes
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tagtide.llm.words import eight_byte_windows

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16

_FOOTER = struct.Struct("<qqi8s")
_BLOCK = np.dtype([("position", "<i8"), ("offset", "<i8")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into consecutive fixed-width fields of 1 to 32 bits."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit into {bits} bits")
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )[:, :bits]
    return np.packbits(fields, bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack `count` consecutive fields starting at `bit_offset`."""
    starts = np.arange(bit_offset, bit_offset + count * bits, bits)
    windows = eight_byte_windows(data + bytes(8))[starts >> 3]
    return (windows >> (starts & 7).view(np.uint64) & ((1 << bits) - 1)).astype("<u4")


class TokenFileWriter:
    """Appends documents to an open file, holding only their index in memory."""

    def __init__(self, file: BinaryIO, bits: int):
        self._file, self._bits = file, bits
        self._blocks, self._index = [], bytearray()
        self._bytes = self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        documents = np.empty(len(lengths), _DOCUMENT)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["end"] = self.n_tokens + np.cumsum(lengths)
        self._index += documents.tobytes()
        self.n_documents += len(lengths)
        for start in range(0, len(ids), BLOCK_IDS):
            self._blocks.append((self.n_tokens + start, self._bytes))
            self._bytes += self._file.write(
                pack_bits(ids[start : start + BLOCK_IDS], self._bits)
            )
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the block table, the document index and the footer."""
        self._file.write(
            np.array([*self._blocks, (self.n_tokens, self._bytes)], _BLOCK).tobytes()
        )
        self._file.write(self._index)
        self._file.write(
            _FOOTER.pack(len(self._blocks), self.n_documents, self._bits, MAGIC)
        )


class TokenFile:
    """Random-access reader for an open token file. `doc_ids[i]` spans token positions `[bounds[i], bounds[i + 1])`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token file")
        n_blocks, n_documents, self.bits, _ = _FOOTER.unpack(footer)
        tables_size = (
            n_blocks + 1
        ) * _BLOCK.itemsize + n_documents * _DOCUMENT.itemsize
        tables = file.read_at(tables_size, file.size() - _FOOTER.size - tables_size)
        blocks = np.frombuffer(tables, _BLOCK, n_blocks + 1)
        documents = np.frombuffer(tables, _DOCUMENT, n_documents, blocks.nbytes)
        self._positions = blocks["position"].copy()
        self._offsets = blocks["offset"]
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.append(0, documents["end"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions `[start, end)`, fetching only the bytes that contain them."""
        if not 0 <= start <= end <= self._positions[-1]:
            raise IndexError(
                f"The file has {self._positions[-1]} ids, not those from {start} to {end}"
            )
        parts = [np.empty(0, "<u4")]
        block = np.searchsorted(self._positions, start, side="right") - 1
        while start < end:
            count = int(min(end, self._positions[block + 1]) - start)
            byte_offset, bit_offset = divmod(
                int(start - self._positions[block]) * self.bits, 8
            )
            data = self._file.read_at(
                (bit_offset + count * self.bits + 7) // 8,
                self._offsets[block] + byte_offset,
            )
            parts.append(unpack_bits(data, self.bits, count, bit_offset))
            start, block = start + count, block + 1
        return np.concatenate(parts)
