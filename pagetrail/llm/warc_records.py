"""Parse and serialise individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_MAX_HEADER_LINES = 1000
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 8192


class WarcRecord(NamedTuple):
    """A parsed record: headers keyed by lowercase name, the content block, and the offset of the next record."""

    headers: dict[str, str]
    block: bytes
    successor: int


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def serialise_record(
    headers: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialise a record to bytes, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_record_at(
    stream: BinaryIO, offset: int, size: int, compressed: bool, with_block: bool = True
) -> WarcRecord | None:
    """Read the record at ``offset`` in a file of ``size`` bytes. Return None if it is invalid or incomplete."""
    stream.seek(offset)
    return (
        _read_gzip_record(stream)
        if compressed
        else _read_plain_record(stream, size, with_block)
    )


def _read_plain_record(
    stream: BinaryIO, size: int, with_block: bool
) -> WarcRecord | None:
    headers = (
        _read_headers(stream)
        if stream.read(len(_VERSION_LINES[0])) in _VERSION_LINES
        else {}
    )
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        return None
    next_offset = stream.tell() + int(length) + len(BLANK_LINE)
    if next_offset > size:
        return None
    block = stream.read(int(length)) if with_block else b""
    stream.seek(next_offset - len(BLANK_LINE))
    return (
        WarcRecord(headers, block, next_offset)
        if stream.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line. Return an empty dict if they are malformed or unterminated."""
    headers, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode(errors="replace")
        if line == "\r\n":
            return headers
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            break
        name = name.lower()
        headers[name] = value.strip()
    return {}


def _read_gzip_record(stream: BinaryIO) -> WarcRecord | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    member = bytearray()
    try:
        while not decompressor.eof and PLAIN_MAGIC.startswith(
            member[: len(PLAIN_MAGIC)]
        ):
            chunk = stream.read(_READ_BYTES)
            if not chunk:
                return None
            member += decompressor.decompress(chunk)
    except zlib.error:
        return None
    record = _read_plain_record(io.BytesIO(member), len(member), with_block=True)
    if record is None or record.successor != len(member):
        return None
    return record._replace(successor=stream.tell() - len(decompressor.unused_data))
