"""A file format for token ids: blocks transposed into planes, each compressed with Zstandard.

A plane holds the same byte, or the same bit, of every id in a block. High-order planes vary little,
so they compress far better than interleaved ids. All numbers are little-endian.

    chunks       one per block of ids: its compressed planes, least significant first
    chunk index  the end offset of each plane of each chunk, 8 bytes each
    footer       number of ids (8 bytes), ids per block (4), bytes per id (1), bits per plane (1),
                 and the magic bytes PLANES01
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"PLANES01"
_FOOTER_FORMAT = "<QIBB8s"


@dataclass(frozen=True)
class Layout:
    block_ids: int = 2**16
    id_bytes: int = 4
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(
                "A block holds ids of 2 or 4 bytes, in planes of 1 or 8 bits"
            )

    @property
    def n_planes(self) -> int:
        return self.id_bytes * 8 // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def to_ids(self, planes: np.ndarray, count: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return sum(
            plane.astype("<u4") << 8 * byte_index
            for byte_index, plane in enumerate(planes)
        )


class PlaneWriter:
    """Writes ids to a stream incrementally, buffering less than one block."""

    def __init__(self, stream: pa.NativeFile, layout: Layout):
        self.n_ids = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._plane_ends: list[int] = []

    def append(self, ids: np.ndarray) -> None:
        if ids.max(initial=0) >= 256**self._layout.id_bytes:
            raise ValueError(f"An id does not fit into {self._layout.id_bytes} bytes")
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        aligned_length = len(ids) - len(ids) % self._layout.block_ids
        for block in ids[:aligned_length].reshape(-1, self._layout.block_ids):
            self._write_chunk(block)
        self._waiting = ids[aligned_length:].copy()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.write(np.array(self._plane_ends, "<u8").tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self.n_ids, *astuple(self._layout), _MAGIC)
        )

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in self._layout.to_planes(block):
            self._stream.write(self._compressor.compress(plane))
            self._plane_ends.append(self._stream.tell())


class PlaneReader:
    """Reads any range of ids, decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_start, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of token planes")
        self.n_ids, *layout, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._layout = Layout(*layout)
        index_size = (
            -(-self.n_ids // self._layout.block_ids) * self._layout.n_planes * 8
        )
        index = file.read_at(index_size, footer_start - index_size)
        self._plane_bounds = [0, *np.frombuffer(index, "<u8").tolist()]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._chunk_number, self._chunk = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read `count` ids from position `start` as little-endian unsigned 32-bit integers."""
        stop = start + count
        block_size = self._layout.block_ids
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {stop} are not among the file's {self.n_ids}"
            )
        slices = [
            self._read_chunk(i)[max(start - i * block_size, 0) : stop - i * block_size]
            for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *slices], dtype="<u4")

    def _read_chunk(self, chunk_number: int) -> np.ndarray:
        if chunk_number != self._chunk_number:
            layout = self._layout
            offsets = self._plane_bounds[chunk_number * layout.n_planes :][
                : layout.n_planes + 1
            ]
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            planes = b"".join(
                self._decompressor.decompress(
                    data[start - offsets[0] : stop - offsets[0]]
                )
                for start, stop in zip(offsets, offsets[1:])
            )
            count = min(layout.block_ids, self.n_ids - chunk_number * layout.block_ids)
            planes = np.frombuffer(planes, np.uint8).reshape(layout.n_planes, -1)
            self._chunk_number, self._chunk = chunk_number, layout.to_ids(planes, count)
        return self._chunk
