"""Serialize and parse individual WARC records."""

import base64
import functools
import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20

Headers = dict[str, list[str]]


class CorruptArchiveError(ValueError):
    """Raised when the rest of an archive cannot be parsed."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Yield the headers (keyed by lowercase name) and block of each record in an uncompressed or gzipped archive.

    Blocks are delimited by Content-Length, so a payload can safely contain data that looks like a record.
    """
    magic = archive.read(len(GZIP_MAGIC))
    raw_chunks = itertools.chain(
        [magic], iter(functools.partial(archive.read, _READ_CHUNK_BYTES), b"")
    )
    chunks = _decompress_gzip_members(raw_chunks) if magic == GZIP_MAGIC else raw_chunks
    buffer = bytearray()

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while buffer or read_next_chunk():
        if not buffer or buffer[0] in b"\r\n":
            del buffer[:1]
            continue
        while (header_end := buffer.find(BLANK_LINE)) < 0:
            if len(buffer) > _MAX_HEADER_BYTES or not read_next_chunk():
                raise CorruptArchiveError("a record's header does not end")
        headers = _parse_headers(buffer[:header_end].decode(errors="replace"))
        start = header_end + len(BLANK_LINE)
        stop = start + _parse_content_length(headers)
        while len(buffer) < stop:
            if not read_next_chunk():
                raise CorruptArchiveError("a record is shorter than its Content-Length")
        yield headers, bytes(buffer[start:stop])
        del buffer[:stop]


def _parse_headers(text: str) -> Headers:
    version, *lines = text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    headers: Headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        headers.setdefault(name.lower(), []).append(value.strip())
    return headers


def _parse_content_length(headers: Headers) -> int:
    length = headers.get("content-length", [""])[0]
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise CorruptArchiveError("a record has no Content-Length")
    return int(length)


def _decompress_gzip_members(compressed_chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress concatenated gzip members, yielding chunks of bounded size."""
    decompressor = None
    for data in compressed_chunks:
        while data:
            decompressor = decompressor or zlib.decompressobj(GZIP_WBITS)
            try:
                yield decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptArchiveError(f"bad gzip data: {error}") from error
            data = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise CorruptArchiveError("the gzip data is cut off")
