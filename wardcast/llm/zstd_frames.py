"""Zstandard framing for WARC files: a dictionary frame followed by one frame per record."""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers from RFC 8878 and the IIPC's "Zstandard Compression for WARC Files".
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = "<II"
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_DICTIONARY_BYTES = 1 << 16


class DecodedFrame(NamedTuple):
    """A frame's file offset and either its decompressed content or a decoding error."""

    offset: int
    content: bytes | None
    error: str | None = None


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on ``samples`` and return its frame and a compressor that uses it.

    If there are too few samples to train on, the dictionary frame is omitted, as the format allows.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    dict_frame = build_skippable_frame(
        zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
    )
    return dict_frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_frames(archive: bytes, max_bytes: int) -> Iterator[DecodedFrame]:
    """Decode an archive frame by frame. After a corrupt frame, resume at the next magic number."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
            if magic & ~0xF == SKIPPABLE_MAGIC:
                end = _check_bounds(
                    archive, offset + struct.calcsize(_SKIPPABLE_HEADER) + size
                )
                if magic == DICTIONARY_MAGIC:
                    decompressor = _load_dictionary(
                        archive[end - size : end], max_bytes
                    )
            else:
                end = _find_frame_end(archive, offset)
                yield DecodedFrame(
                    offset, _decompress(decompressor, archive[offset:end], max_bytes)
                )
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            yield DecodedFrame(offset, None, f"unreadable frame: {error}")
            if (end := archive.find(zstandard.FRAME_HEADER, offset + 1)) < 0:
                return
        offset = end


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"it holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_frame_end(archive: bytes, start: int) -> int:
    """Find a frame's end offset from its block headers, without decompressing it."""
    header = archive[start : start + _MAX_FRAME_HEADER_BYTES]
    checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
    offset = start + zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        block_header = int.from_bytes(
            archive[offset : _check_bounds(archive, offset + 3)], "little"
        )
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        offset += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
    return _check_bounds(archive, offset + checksum_bytes)


def _check_bounds(archive: bytes, offset: int) -> int:
    if offset > len(archive):
        raise ValueError("the file ends inside it")
    return offset
