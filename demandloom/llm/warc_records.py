"""Serialize and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_MAX_HEADER_BYTES = 2**24
_READ_CHUNK_BYTES = 2**14


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields keyed by lower-cased name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a complete WARC record. Header fields must not contain line breaks."""
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _BLANK_LINE
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compress else record


class Split:
    """A reader for the records that start within a byte range of an open archive. Records may extend past the range."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int, compressed: bool):
        self._file = file
        self._size = file.size()
        self._compressed = compressed
        self.start, self.stop = start, min(stop, self._size)
        self._held = file.read_at(self.stop - start + len(_VERSION), start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor of anything that parses as a record, including false positives in payloads."""
        magic = _GZIP_MAGIC if self._compressed else _VERSION
        pos = -1
        while 0 <= (pos := self._held.find(magic, pos + 1)) < self.stop - self.start:
            if record := self._record(self.start + pos, with_block=False):
                yield self.start + pos, record.successor

    def records(self) -> Iterator[tuple[int, WarcRecord]]:
        """Yield ``(offset, record)`` pairs. The split must start at a record boundary."""
        offset = self.start
        while offset < self.stop:
            if not (record := self._record(offset, with_block=True)):
                raise ValueError(f"no whole WARC record at offset {offset}")
            yield offset, record
            offset = record.successor

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self.start
        length = max(0, min(length, self._size - offset))
        if buffer_offset + length <= len(self._held) or not length:
            return self._held[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def _record(self, offset: int, with_block: bool) -> WarcRecord | None:
        return (
            self._member(offset)
            if self._compressed
            else self._plain(offset, with_block)
        )

    def _plain(self, offset: int, with_block: bool) -> WarcRecord | None:
        chunk = self._read(offset, _READ_CHUNK_BYTES)
        if not (
            parsed := _parse_header(
                chunk if _BLANK_LINE in chunk else self._read(offset, _MAX_HEADER_BYTES)
            )
        ):
            return None
        fields, block_start, block_end = parsed
        if self._read(offset + block_end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        block = (
            self._read(offset + block_start, block_end - block_start)
            if with_block
            else b""
        )
        return WarcRecord(fields, block, offset + block_end + len(_BLANK_LINE))

    def _member(self, offset: int) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = self._read(offset, _READ_CHUNK_BYTES)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            if not chunk or not parts[0].startswith(_VERSION):
                return None
            offset += len(chunk) - len(decompressor.unused_data)
        record = b"".join(parts)
        if not (parsed := _parse_header(record)):
            return None
        fields, block_start, block_end = parsed
        return (
            WarcRecord(fields, record[block_start:block_end], offset)
            if record[block_end:] == _BLANK_LINE
            else None
        )


def _parse_header(record: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return the header fields and the content block's start and end offsets, or None if the header is malformed."""
    if not (header := _HEADER_PATTERN.match(record)):
        return None
    fields = {
        name.lower(): value.rstrip()
        for name, value in _FIELD_PATTERN.findall(header[1].decode(errors="replace"))
    }
    length = fields.get("content-length", "")
    return (
        (fields, header.end(), header.end() + int(length))
        if length.isdecimal() and len(length) < 19
        else None
    )
