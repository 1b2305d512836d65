"""A file format for token ids that supports reading one document without decompressing the others.

It follows the Zstandard seekable format, so any Zstandard decoder can decompress it to raw little-endian ids:

    frame ...     one independent Zstandard frame for each document
    index         a skippable frame: the bytes per id, and each frame's doc_id
    seek table    a skippable frame: the compressed size, uncompressed size and checksum of each preceding frame,
                  then the frame count, a flag byte and a magic number
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from dunlake.llm.batches import lengths_to_offsets

# Magic numbers and the checksum flag of the seekable format. The index uses the first skippable magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = "<II"
_SEEK_ENTRY = "<III"
_FOOTER = "<IBI"
_INDEX_ENTRY = "<?q"


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated, or a frame fails decompression or checksum verification."""


class TokenFileWriter:
    """Appends documents to a stream. The file is readable only after `finish` is called."""

    def __init__(
        self, stream: BinaryIO, bytes_per_id: int, compression_level: int = 3
    ) -> None:
        self._stream = stream
        self._id_type = f"<u{bytes_per_id}"
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._index = bytearray([bytes_per_id])
        self._seek_table = bytearray()

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(self._id_type, copy=False).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._index += struct.pack(_INDEX_ENTRY, doc_id is not None, doc_id or 0)

    def finish(self) -> None:
        index = zstandard.ZstdCompressor(write_checksum=True).compress(self._index)
        self._write_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        num_frames = len(self._seek_table) // struct.calcsize(_SEEK_ENTRY)
        footer = struct.pack(_FOOTER, num_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._seek_table += struct.pack(
            _SEEK_ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class TokenFileReader:
    """Provides random access to the documents in a seekable stream. Opening it reads only the index and seek table.

    Attributes:
        doc_ids: The document id of each frame.
        starts: The token offset of each frame within the file.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = (
            self._read_seek_table().T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)

        index = self._decompress(
            self._frame(len(compressed_sizes) - 1)[struct.calcsize(_SKIPPABLE_HEADER) :]
        )
        self._id_type = f"<u{index[0]}"
        self.doc_ids = [
            doc_id if has_id else None
            for has_id, doc_id in struct.iter_unpack(_INDEX_ENTRY, index[1:])
        ]
        self.starts = lengths_to_offsets(uncompressed_sizes // index[0])[
            : len(self.doc_ids)
        ]

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids in a frame after verifying its checksum."""
        uncompressed = self._decompress(self._frame(frame_index))
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptTokenFile(
                f"Document {self.doc_ids[frame_index]} does not match its checksum."
            )
        return np.frombuffer(uncompressed, self._id_type)

    def _read_seek_table(self) -> np.ndarray:
        file_size = self._stream.seek(0, 2)
        footer_offset = file_size - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._range(footer_offset, file_size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptTokenFile("The file does not end in a seek table.")
        entries = self._range(
            footer_offset - num_frames * struct.calcsize(_SEEK_ENTRY), footer_offset
        )
        return np.frombuffer(entries, "<u4").reshape(num_frames, 3)

    def _frame(self, frame_index: int) -> bytes:
        return self._range(
            int(self._offsets[frame_index]), int(self._offsets[frame_index + 1])
        )

    def _range(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("The file is cut short.")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"A frame cannot be decompressed: {error}"
            ) from error


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload
