"""WARC 1.1 records, each in a gzip member of its own, and finding them from any place in a file."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
# DEFLATE stores incompressible data verbatim in blocks of at most this size, separated by block headers.
_STORED_BLOCK = 1 << 16


class Record(NamedTuple):
    """A WARC record whose gzip member spans bytes ``offset`` to ``end`` of its file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header stripped. Transfer encodings are not decoded."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        mtime=0,
    )


def _parse_headers(header_bytes: bytearray) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


class Archive:
    """Buffered reader for a seekable ``.warc.gz`` file of ``size`` bytes."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(self, start: int, end: int) -> Iterator[Record]:
        """Yield each record that starts in ``[start, end)``, even if it ends later. Corrupt members are skipped."""
        position = self._boundary_before(start, end)
        while record := self._next_record(position, end):
            if record.offset >= start:
                yield record
            position = record.end

    def _boundary_before(self, start: int, end: int) -> int:
        """Return an offset from which a forward scan finds the range's records without false positives.

        A payload that is itself an archive may be stored uncompressed, so its members look like top-level records.
        A chain of such nested records always breaks within one stored block. When a chain breaks that early, the scan
        restarts from an earlier offset to resolve the ambiguity.
        """
        scan_start, lookback = start, _STORED_BLOCK
        while scan_start > 0 and (record := self._next_record(scan_start, end)):
            if self._chain_holds(record):
                return record.offset
            scan_start = max(scan_start - lookback, 0)
            lookback = 2 * lookback
        return scan_start if scan_start == 0 else end

    def _chain_holds(self, first_record: Record) -> bool:
        record = first_record
        while record and record.end < min(
            first_record.offset + _STORED_BLOCK, self._size
        ):
            record = self._record_at(record.end)
        return record is not None

    def _next_record(self, position: int, end: int) -> Record | None:
        while position < min(end, self._size):
            magic_index = self._bytes_at(position, _INFLATE_BYTES).find(GZIP_MAGIC)
            if magic_index < 0:
                position += _INFLATE_BYTES - len(GZIP_MAGIC)
            elif position + magic_index < end and (
                record := self._record_at(position + magic_index)
            ):
                return record
            else:
                position += magic_index + 1
        return None

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``, or return None if there is no valid record there.

        A valid record is a complete gzip member with a correct checksum, a WARC header and the declared content length.
        """
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        headers, block_start, block_end = None, 0, 0
        while not decompressor.eof:
            compressed = self._bytes_at(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/1.".startswith(content[:7]):
                return None
            position += len(compressed)
            if headers is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                headers = _parse_headers(content[:header_end])
                block_start = header_end + len(_BLANK_LINE)
                if not (length := headers.get("content-length", "")).isdecimal():
                    return None
                block_end = block_start + int(length)
            if (
                headers
                and offset == 0
                and content.startswith(_BLANK_LINE + b"WARC/", block_end)
            ):
                raise ValueError(
                    "the file is compressed as a whole; each record must be a gzip member of its own"
                )
        if headers is None or block_end > len(content):
            return None
        return Record(
            offset,
            position - len(decompressor.unused_data),
            headers,
            bytes(content[block_start:block_end]),
        )

    def _bytes_at(self, position: int, n_bytes: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if (
            position < self._buffer_start
            or min(position + n_bytes, self._size) > buffer_end
        ):
            self._file.seek(position)
            self._buffer, self._buffer_start = self._file.read(_READ_BYTES), position
        return self._buffer[
            position - self._buffer_start : position - self._buffer_start + n_bytes
        ]
