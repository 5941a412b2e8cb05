"""Parse a single WARC record, uncompressed or in its own gzip member, at a given file offset."""

import io
import re
import zlib
from typing import BinaryIO, NamedTuple

from cauris.session import register_pickle_by_value

register_pickle_by_value(__name__)

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAGIC_PATTERN = re.compile(b"|".join(map(re.escape, [*_VERSIONS, _GZIP_MAGIC])))
_VERSION_BYTES = len(_VERSIONS[0])
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS + 16

# The standard defines about twenty fields. The limit keeps a page of fake headers cheap to reject.
_MAX_HEADER_LINES = 256


class WarcRecord(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block and next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The body of an HTTP message, or the entire block for other content types."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def find_candidate_offsets(stream: BinaryIO, start: int, size: int) -> list[int]:
    """Return the offsets in a byte range where a WARC version line or gzip magic number begins."""
    stream.seek(start)
    matches = _MAGIC_PATTERN.finditer(stream.read(size + _VERSION_BYTES))
    return [start + match.start() for match in matches if match.start() < size]


def read_record_at(
    stream: BinaryIO, offset: int, file_size: int, skip_block: bool = False
) -> WarcRecord | None:
    """Return the record at `offset`, or None if its header or terminator is malformed."""
    stream.seek(offset)
    is_compressed = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    try:
        return (
            _read_gzip_record(stream)
            if is_compressed
            else _read_uncompressed_record(stream, file_size, skip_block)
        )
    except (_MalformedRecordError, zlib.error):
        return None


class _MalformedRecordError(Exception):
    """Raised when the bytes at a candidate offset are not a valid record."""


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not (decompressed or self.inflater.eof):
            compressed = self.inflater.unconsumed_tail or self.stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if not compressed:
                raise _MalformedRecordError
            decompressed = self.inflater.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_uncompressed_record(
    stream: BinaryIO, file_size: int, skip_block: bool
) -> WarcRecord:
    fields, content_length = _parse_header(stream)
    block_end = stream.tell() + content_length
    if block_end > file_size:
        raise _MalformedRecordError
    block = b"" if skip_block else stream.read(content_length)
    stream.seek(block_end)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _MalformedRecordError
    return WarcRecord(fields, block, stream.tell())


def _read_gzip_record(stream: BinaryIO) -> WarcRecord:
    member = _GzipMemberReader(stream)
    reader = io.BufferedReader(member)
    (fields, content_length), block = _parse_header(reader), bytearray()
    # Read in chunks, since a header embedded in a payload may declare an arbitrary length.
    while chunk := reader.read(min(content_length - len(block), 2**20)):
        block += chunk
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _MalformedRecordError
    return WarcRecord(
        fields, bytes(block), stream.tell() - len(member.inflater.unused_data)
    )


def _parse_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Return the header fields and content length, leaving the stream at the start of the block."""
    if stream.read(_VERSION_BYTES) not in _VERSIONS:
        raise _MalformedRecordError
    fields, name = {}, ""
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode(errors="replace")
        if fields and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            raw_name, value = line.split(":", 1)
            fields[name := raw_name.lower()] = value.strip()
        else:
            break
    if line != "\r\n" or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _MalformedRecordError
    return fields, int(fields["content-length"])
