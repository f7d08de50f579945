"""Serialise and parse individual WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_INITIAL_READ_BYTES = 4096
_MAX_READ_BYTES = 64 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024


def base32(digest: bytes) -> str:
    """Encode a digest as base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of a payload."""
    return base32(hashlib.sha1(payload).digest())


def build_record(
    headers: Mapping[str, object], payload_bytes: int, payload: bytes, compress: bool
) -> bytes:
    """Serialise an HTTP response with HTML as a record. A revisit declares ``payload_bytes`` but has no payload."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    block = http_head.encode() + payload
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [b"WARC/1.1", header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, level=1, wbits=_GZIP_FORMAT) if compress else record


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers (with lowercase names) and payload (the block without any HTTP headers)."""
    head, _, body = record.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            "a record does not end where it says; archives must be compressed record by record"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, (
        body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    )


class ArchiveRange:
    """The byte range ``[start, stop)`` of an archive, buffered in one read. Records may extend past ``stop``."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._buffer = file.read_at(
            min(stop + _MAX_READ_BYTES, self._size) - start, start
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_pos = offset - self._start
        if size <= 0:
            return b""
        is_buffered = buffer_pos + size <= len(self._buffer)
        return (
            self._buffer[buffer_pos : buffer_pos + size]
            if is_buffered
            else self._file.read_at(size, offset)
        )

    def _inflated(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress the gzip member at ``offset``, yielding each chunk with the file offset after it."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        read_size = _INITIAL_READ_BYTES
        while not decompressor.eof:
            if not (data := self._read(offset, read_size)):
                raise zlib.error("the file ends inside a member")
            chunk = decompressor.decompress(data)
            offset = offset + len(data) - len(decompressor.unused_data)
            read_size = min(2 * read_size, _MAX_READ_BYTES)
            yield chunk, offset

    def _member_end(self, offset: int) -> int | None:
        prefix, end = b"", None
        try:
            for chunk, end in self._inflated(offset):
                prefix += chunk[: len(_WARC_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        return end if prefix == _WARC_MAGIC else None

    def _plain_end(self, offset: int) -> int | None:
        read_size = _INITIAL_READ_BYTES
        while (
            header_end := (head := self._read(offset, read_size)).find(_BLANK_LINE)
        ) < 0:
            if len(head) < read_size or read_size >= _MAX_HEADER_BYTES:
                return None
            read_size *= 8
        if not (
            length_match := _CONTENT_LENGTH_PATTERN.search(head, 0, header_end + 2)
        ):
            return None
        block_end = offset + header_end + len(_BLANK_LINE) + int(length_match[1])
        return (
            block_end + len(_BLANK_LINE)
            if self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each apparently well-formed record in the range, with the offset of its successor.

        False positives are possible: a payload can contain bytes that are locally indistinguishable from a record.
        """
        magic, find_end = (
            (_GZIP_MAGIC, self._member_end)
            if self._is_compressed
            else (_WARC_MAGIC, self._plain_end)
        )
        buffer_pos = self._buffer.find(magic)
        while 0 <= buffer_pos < self._stop - self._start:
            if (successor := find_end(self._start + buffer_pos)) is not None:
                yield self._start + buffer_pos, successor
            buffer_pos = self._buffer.find(magic, buffer_pos + 1)

    def records(self) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and uncompressed bytes of each record. The range must be aligned to record boundaries."""
        offset = self._start
        while offset < self._stop:
            if self._is_compressed:
                chunks, end_offsets = zip(*self._inflated(offset))
                record, end = b"".join(chunks), end_offsets[-1]
            else:
                end = self._plain_end(offset)
                record = self._read(offset, end - offset)
            yield offset, record
            offset = end
