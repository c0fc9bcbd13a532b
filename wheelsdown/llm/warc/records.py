"""Byte-level parsing of individual WARC records, either uncompressed or stored as gzip members."""

import io
import zlib
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
PAGE_ID_FIELD = "WARC-Page-ID"
INFLATE_CHUNK_BYTES = 4096


class CorruptRecordError(ValueError):
    """Raised when the bytes at a stream position are not a complete, valid record."""


class RecordFrame(NamedTuple):
    """A record's header fields, keyed by lowercase name, and the offset and length of its content block."""

    fields: dict[str, str]
    block_start: int
    block_length: int


def find_next_offset(
    stream: BinaryIO, offset: int, file_length: int, is_gzip: bool
) -> int | None:
    """Return the offset just past the record at ``offset``, or ``None`` if no valid record starts there."""
    stream.seek(offset)
    try:
        if is_gzip:
            _decompress_member(stream)
        else:
            _read_frame(stream, file_length)
    except CorruptRecordError:
        return None
    return stream.tell()


def read_records(
    stream: BinaryIO, file_length: int, is_gzip: bool
) -> list[tuple[dict[str, str], bytes]]:
    """Read the header fields and block of the next record, or of every record in the next gzip member."""
    if is_gzip:
        content = _decompress_member(stream)
        member_stream, records = io.BytesIO(content), []
        while member_stream.tell() < len(content):
            records += read_records(member_stream, len(content), is_gzip=False)
        return records
    frame = _read_frame(stream, file_length)
    stream.seek(frame.block_start)
    block = stream.read(frame.block_length)
    stream.read(len(RECORD_END))
    return [(frame.fields, block)]


def split_block(fields: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (``None`` if it is not an HTTP message) and its payload."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, _, payload = block.partition(RECORD_END)
    return head.decode("latin-1"), payload


def _read_frame(stream: BinaryIO, file_length: int) -> RecordFrame:
    """Parse a record header, skip the content block and validate the record terminator."""
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline()) != LINE_END:
        text = line.decode(errors="replace")
        if name and text[:1] in (" ", "\t"):
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
            continue
        name, colon, value = text.partition(":")
        if not colon or not line.endswith(LINE_END):
            raise CorruptRecordError("malformed header")
        name = name.lower()
        fields[name] = value.strip(" \t\r\n")

    length = fields.get("content-length", "")
    start = stream.tell()
    if not (
        length.isdecimal() and len(length) < 20 and start + int(length) <= file_length
    ):
        raise CorruptRecordError("no length that fits the file")
    stream.seek(start + int(length))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise CorruptRecordError("no blank lines after the block")
    return RecordFrame(fields, start, int(length))


def _decompress_member(stream: BinaryIO) -> bytes:
    """Decompress the gzip member at the current position. Its content must be empty or start with the WARC magic."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        compressed = stream.read(INFLATE_CHUNK_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("unsound gzip member") from error
        if not compressed or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            raise CorruptRecordError(
                "the gzip member is cut off or holds something else"
            )
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)
