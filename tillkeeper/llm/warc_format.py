"""Serialize and parse WARC 1.1 records, either uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)


class WarcRecord(NamedTuple):
    """A parsed record: header fields by lowercase name, content block and next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def format_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record. Header field values must not contain line breaks."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compress else record


def read_record(
    stream: BinaryIO, offset: int, size: int, compressed: bool, with_block: bool = True
) -> WarcRecord | None:
    """Parse the record at `offset` in a `size`-byte stream; return None if invalid or truncated."""
    stream.seek(offset)
    if compressed:
        member, next_offset = _decompress_gzip_member(stream)
        record = read_record(io.BytesIO(member), 0, len(member), False, with_block)
        is_fully_consumed = record is not None and record.successor == len(member)
        return record._replace(successor=next_offset) if is_fully_consumed else None

    fields = _read_fields(stream)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    if stream.tell() + length + len(BLANK_LINE) > size:
        return None
    block = stream.read(length if with_block else 0)
    stream.seek(length - len(block), io.SEEK_CUR)
    has_terminator = stream.read(len(BLANK_LINE)) == BLANK_LINE
    return WarcRecord(fields, block, stream.tell()) if has_terminator else None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse the WARC header fields, returning an empty dict if the header is malformed."""
    if not _VERSION_PATTERN.fullmatch(stream.readline(len(b"WARC/1.1\r\n"))):
        return {}
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return {}
    return fields


def _decompress_gzip_member(stream: BinaryIO) -> tuple[bytes, int]:
    """Return one gzip member's content (empty if corrupt or truncated) and its end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (data := stream.read(io.DEFAULT_BUFFER_SIZE)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return b"", stream.tell()
    return b"".join(chunks) if decompressor.eof else b"", stream.tell() - len(
        decompressor.unused_data
    )
