"""Splitting a Zstandard stream (RFC 8878) into frames by parsing their headers, without decompressing them."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

DATA_MAGIC = 0xFD2FB528.to_bytes(4, "little")
# Skippable frames have sixteen possible magic numbers. WARC files use this one for the dictionary frame.
DICTIONARY_MAGIC = 0x184D2A5D.to_bytes(4, "little")
SKIPPABLE_HEADER_BYTES = 8

_READ_BYTES = 1 << 20
_CHECKSUM_FLAG = 0b100
_REPEATED_BYTE_BLOCK, _RESERVED_BLOCK = 1, 3


class CorruptArchiveError(ValueError):
    """Raised when part of an archive does not conform to the format."""


class Frame(NamedTuple):
    """The raw frame at `offset`. A corrupt frame has empty `content` and an `error` message."""

    offset: int
    content: bytes
    error: str | None = None

    @property
    def skippable(self) -> bool:
        return _is_skippable(self.content[:4])


def dictionary_frame(dictionary: bytes) -> bytes:
    return DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary


def read_frames(stream: BinaryIO, max_frame_bytes: int) -> Iterator[Frame]:
    """Yield frames, holding one in memory at a time. After corrupt data, resume at the next magic number."""
    buffer = _StreamBuffer(stream)
    while buffer.has(1):
        offset = buffer.offset
        try:
            frame = Frame(offset, buffer.take(_frame_length(buffer, max_frame_bytes)))
        except CorruptArchiveError as error:
            frame = Frame(offset, b"", str(error))
            buffer.skip_to(DATA_MAGIC)
        yield frame


class _StreamBuffer:
    """A lookahead buffer over a stream. `offset` is the stream position of the first unconsumed byte."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._buffer = bytearray()
        self.offset = 0

    def has(self, n_bytes: int) -> bool:
        while len(self._buffer) < n_bytes and (chunk := self._stream.read(_READ_BYTES)):
            self._buffer += chunk
        return len(self._buffer) >= n_bytes

    def peek(self, start: int, n_bytes: int) -> bytes:
        if not self.has(start + n_bytes):
            raise CorruptArchiveError("the frame is cut off")
        return bytes(self._buffer[start : start + n_bytes])

    def take(self, n_bytes: int) -> bytes:
        content = self.peek(0, n_bytes)
        del self._buffer[:n_bytes]
        self.offset += n_bytes
        return content

    def skip_to(self, marker: bytes) -> None:
        self.take(1)
        while self.has(len(marker)):
            if (index := self._buffer.find(marker)) >= 0:
                self.take(index)
                return
            self.take(len(self._buffer) - len(marker) + 1)
        self.take(len(self._buffer))


def _is_skippable(magic: bytes) -> bool:
    return (
        magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == DICTIONARY_MAGIC[0] >> 4
    )


def _frame_length(buffer: _StreamBuffer, limit: int) -> int:
    prefix = buffer.peek(0, 5)
    if _is_skippable(prefix[:4]):
        length = SKIPPABLE_HEADER_BYTES + int.from_bytes(buffer.peek(4, 4), "little")
        at_end = True
    elif prefix.startswith(DATA_MAGIC):
        length = zstandard.frame_header_size(prefix)
        at_end = False
    else:
        raise CorruptArchiveError("no frame starts here")

    while not at_end and length <= limit:
        block_header = int.from_bytes(buffer.peek(length, 3), "little")
        at_end = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        if block_type == _RESERVED_BLOCK or size > zstandard.BLOCKSIZE_MAX:
            raise CorruptArchiveError("a block header is invalid")
        length += (
            3
            + (1 if block_type == _REPEATED_BYTE_BLOCK else size)
            + (4 if at_end and prefix[4] & _CHECKSUM_FLAG else 0)
        )
    if length > limit:
        raise CorruptArchiveError(f"the frame is longer than {limit} bytes")
    return length
