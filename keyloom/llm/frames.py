"""Read and write token files, which follow the zstandard seekable format.

    one zstandard frame per document    token ids as little-endian unsigned integers
    a skippable frame                   bytes per token id, null doc id count, non-null doc ids
    the seek table                      per frame: compressed size, uncompressed size and checksum

Any zstandard tool can decompress a file into the concatenated token ids of its documents.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants of the zstandard seekable format; the id frame uses an unused skippable magic number.
_ID_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_SEEK_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"
_ID_HEADER_FORMAT = "<II"


class FrameWriter:
    """Appends documents to a stream. Documents with a null id must be written first."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.doc_ids: list[int | None] = []
        self.tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        null_count = self.doc_ids.count(None)
        id_payload = struct.pack(_ID_HEADER_FORMAT, self._id_bytes, null_count)
        id_payload += np.array(self.doc_ids[null_count:], "<i8").tobytes()
        self._add_frame(_build_skippable_frame(_ID_FRAME_MAGIC, id_payload), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(
                _SEEK_ENTRY_FORMAT,
                len(frame),
                len(uncompressed),
                _checksum(uncompressed),
            )
        )


class FrameReader:
    """Loads the metadata at the end of a file, then reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._between(footer_offset, file.size())
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise OSError("the token file does not end in a seek table")
        seek_table = self._between(
            footer_offset - num_frames * struct.calcsize(_SEEK_ENTRY_FORMAT),
            footer_offset,
        )
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(num_frames, 3).T
        )
        self._bounds = [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]

        id_payload = self._between(*self._bounds[-2:])[
            struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
        ]
        self._id_bytes, null_count = struct.unpack_from(_ID_HEADER_FORMAT, id_payload)
        non_null_ids = pa.array(
            np.frombuffer(id_payload, "<i8", offset=struct.calcsize(_ID_HEADER_FORMAT))
        )
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(null_count, pa.int64()), non_null_ids]
        )
        self.lengths = uncompressed_sizes[:-1].astype(np.int64) // self._id_bytes

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids in a frame, raising ``OSError`` if it is corrupt."""
        try:
            uncompressed = self._decompressor.decompress(
                self._between(*self._bounds[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise OSError(
                f"frame {frame_index} of the token file is damaged"
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise OSError(f"frame {frame_index} of the token file is damaged")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _between(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
