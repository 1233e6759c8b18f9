"""Binary file format for token ids, using byte or bit shuffling to improve compression.

The token ids of consecutive documents are split into fixed-size blocks. Each block is transposed into planes, one per
byte or bit of an id, and each plane is stored as a separate checksummed zstandard frame. All numbers are
little-endian:

    planes of block 0 | planes of block 1 | ... | chunk index | document ids | document lengths | trailer

The chunk index stores the file offset of every plane plus the end offset, allowing random access to any token range.
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import lengths_to_offsets

MAGIC = b"TOKPLAN1"
# Chunk index offset, document count, the three TokenLayout fields, magic bytes.
TRAILER_FORMAT = "<QQIBB8s"
INDEX_DTYPE = "<i8"
COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class TokenLayout:
    """Block layout: token ids per block, bytes per id (2 or 4), and bits of each id per plane (8 or 1)."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"Unsupported {self}")

    @property
    def id_type(self) -> str:
        return f"<u{self.id_bytes}"

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, token_ids: np.ndarray) -> np.ndarray:
        planes = token_ids.view(np.uint8).reshape(-1, self.id_bytes).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: np.ndarray) -> np.ndarray:
        """Decode planes into token ids. Bit planes may pad a file's last block with up to seven trailing zeros."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, bitorder="little"),
                axis=0,
                bitorder="little",
            )
        return np.column_stack(planes).view(self.id_type).ravel()[: self.block_ids]


class TokenWriter:
    """Writes tokenized documents to a stream, buffering less than one block of token ids."""

    def __init__(self, stream: BinaryIO | pa.NativeFile, layout: TokenLayout):
        self.stream, self.layout = stream, layout
        self.compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        )
        self.pending = np.zeros(0, layout.id_type)
        self.plane_sizes = []
        self.doc_ids = []
        self.lengths = []

    def _write_blocks(self, num_tokens: int) -> None:
        for start in range(0, num_tokens, self.layout.block_ids):
            for plane in self.layout.to_planes(
                self.pending[start : start + self.layout.block_ids]
            ):
                self.plane_sizes.append(
                    self.stream.write(self.compressor.compress(plane))
                )
        self.pending = self.pending[num_tokens:]

    def add(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self.doc_ids.append(doc_ids.copy())
        self.lengths.append(lengths)
        self.pending = np.concatenate(
            [self.pending, token_ids.astype(self.layout.id_type)]
        )
        self._write_blocks(
            len(self.pending) - len(self.pending) % self.layout.block_ids
        )

    def finish(self) -> None:
        self._write_blocks(len(self.pending))
        index = lengths_to_offsets(self.plane_sizes)
        self.stream.write(
            np.concatenate([index, *self.doc_ids, *self.lengths])
            .astype(INDEX_DTYPE)
            .tobytes()
        )
        self.stream.write(
            struct.pack(
                TRAILER_FORMAT,
                index[-1],
                sum(map(len, self.doc_ids)),
                *astuple(self.layout),
                MAGIC,
            )
        )


class TokenReader:
    """Reads a token file. Document ``doc_ids[i]`` spans the token range ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        trailer_start = file.size() - struct.calcsize(TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(TRAILER_FORMAT), max(0, trailer_start))
        if trailer_start < 0 or not trailer.endswith(MAGIC):
            raise ValueError("Not a complete token file")
        index_start, num_docs, *layout_fields, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        metadata = np.frombuffer(
            file.read_at(trailer_start - index_start, index_start), INDEX_DTYPE
        )
        self.index, self.doc_ids, lengths = np.split(
            metadata, [len(metadata) - 2 * num_docs, len(metadata) - num_docs]
        )
        self.layout = TokenLayout(*layout_fields)
        self.offsets = lengths_to_offsets(lengths)

    def _block(self, block_index: int) -> np.ndarray:
        bounds = self.index[
            block_index * self.layout.planes : (block_index + 1) * self.layout.planes
            + 1
        ]
        chunk = self.file.read_at(bounds[-1] - bounds[0], bounds[0])
        planes = b"".join(
            self.decompressor.decompress(chunk[start:end])
            for start, end in pairwise(bounds - bounds[0])
        )
        return self.layout.from_planes(
            np.frombuffer(planes, np.uint8).reshape(self.layout.planes, -1)
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} up to {end}")
        first_block, block_offset = divmod(start, self.layout.block_ids)
        blocks = [
            self._block(i)
            for i in range(first_block, (end - 1) // self.layout.block_ids + 1)
        ]
        return np.concatenate(blocks)[block_offset : block_offset + end - start]
