"""Encode and decode single WARC/1.1 records (ISO 28500), plain or as one gzip member each."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Mapping
from urllib.parse import quote

MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_READ_CHUNK_BYTES = 4096

# Reads from a file given (offset, count). Returns fewer than count bytes at EOF.
RangeReader = Callable[[int, int], bytes]


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding control characters in values."""
    fields = (
        f"\r\n{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    )
    record = b"".join(
        [b"WARC/1.1", "".join(fields).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    if not compress:
        return record
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, zlib.DEFLATED, _GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into headers keyed by lowercase name and a payload without HTTP headers."""
    record = zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    head, _, rest = record.partition(BLANK_LINE)
    lines = _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    block = rest[: int(headers["content-length"])]
    if rest[len(block) :] != BLANK_LINE:
        raise ValueError("a gzip member must hold exactly one record")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(BLANK_LINE)[2] if is_http else block


def plain_record_end(read: RangeReader, offset: int) -> int | None:
    """Return the end offset of the record at ``offset``, or None if no valid record starts there."""
    head = read(offset, _READ_CHUNK_BYTES)
    if not _VERSION_LINE.match(head):
        return None
    while BLANK_LINE not in head and (chunk := read(offset + len(head), len(head))):
        head += chunk
    header_size = head.find(BLANK_LINE) + len(BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(head, 0, header_size)
    if not length_match:
        return None
    block_end = offset + header_size + int(length_match[1])
    return (
        block_end + len(BLANK_LINE)
        if read(block_end, len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def gzip_record_end(read: RangeReader, offset: int) -> int | None:
    """Like ``plain_record_end``, for a gzip member whose content starts with the WARC magic bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        compressed = read(offset, _READ_CHUNK_BYTES)
        offset += len(compressed)
        try:
            prefix += decompressor.decompress(compressed)[: len(MAGIC) - len(prefix)]
        except zlib.error:
            return None
        if not compressed or not MAGIC.startswith(prefix):
            return None
    return offset - len(decompressor.unused_data) if prefix == MAGIC else None
