"""WARC 1.1 record serialization and streaming parsing with lazy decoding."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Gzip member header with the "sl" extra field, which stores the member's compressed and uncompressed lengths.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_LENGTHS = struct.Struct("<II")
_RECORD_END = b"\r\n\r\n"
_MAX_LINE = 1 << 24
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or contains invalid WARC data."""


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None-valued headers and percent-encoding control characters in the rest."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = [
        "WARC/1.1",
        *(_CONTROL_CHARS.sub(lambda match: quote(match[0]), field) for field in fields),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + _RECORD_END
    )


def gzip_member(record: bytes) -> bytes:
    """Compress a record into its own gzip member, storing its length so readers can seek to the next member."""
    body = zlib.compress(record, level=3, wbits=-zlib.MAX_WBITS)
    lengths = _LENGTHS.pack(
        len(_GZIP_MEMBER_HEADER) + 2 * _LENGTHS.size + len(body), len(record)
    )
    return (
        _GZIP_MEMBER_HEADER
        + lengths
        + body
        + _LENGTHS.pack(zlib.crc32(record), len(record))
    )


class _PlainStream:
    def __init__(self, file: BinaryIO):
        self._file = file
        self.read = file.read
        self.offset = 0

    def readline(self, limit: int) -> bytes:
        self.offset = self._file.tell()
        return self._file.readline(limit)

    def skip(self, size: int) -> None:
        self._file.seek(size, io.SEEK_CUR)


class _GzipStream:
    """Multi-member gzip stream that decompresses on demand. `offset` is the file offset of the current member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._buffer = bytearray()
        self._member = None
        self.offset = self._stated_bytes = self._unread = 0

    def readline(self, limit: int) -> bytes:
        while not (end := self._buffer.find(b"\n", 0, limit) + 1):
            if len(self._buffer) >= limit or not self._inflate(
                max(512, len(self._buffer))
            ):
                return self.read(limit)
        return self.read(end)

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size and self._inflate(size - len(self._buffer)):
            pass
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def skip(self, size: int) -> None:
        """Skip `size` bytes, seeking if the record ends at the member boundary and decompressing otherwise."""
        if (
            size
            and self._stated_bytes
            and size + len(_RECORD_END) == len(self._buffer) + self._unread
        ):
            self._file.seek(self.offset + self._stated_bytes - 1)
            self._buffer, self._member = (
                bytearray(_RECORD_END if self._file.read(1) else b""),
                None,
            )
            return
        while size and (data := self.read(min(size, 1 << 20))):
            size -= len(data)

    def _inflate(self, max_bytes: int) -> bool:
        """Decompress up to `max_bytes` bytes into the buffer. Return False at end of file."""
        while True:
            if self._member is None or self._member.eof:
                if not (data := self._start_member()):
                    return False
            else:
                data = self._member.unconsumed_tail or self._file.read(
                    min(max(max_bytes, 1024), 1 << 20)
                )
            try:
                decompressed = self._member.decompress(data, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"Bad gzip data in the member at byte {self.offset}"
                ) from error
            if decompressed:
                self._buffer += decompressed
                self._unread -= len(decompressed)
                return True
            if not data and not self._member.eof:
                raise CorruptArchiveError(
                    f"The gzip member at byte {self.offset} is cut off"
                )

    def _start_member(self) -> bytes:
        self.offset = self._file.seek(
            -len(self._member.unused_data) if self._member else 0, io.SEEK_CUR
        )
        header = self._file.read(len(_GZIP_MEMBER_HEADER) + _LENGTHS.size)
        has_lengths = (
            header[:4] == _GZIP_MEMBER_HEADER[:4]
            and header[12:-8] == _GZIP_MEMBER_HEADER[12:]
        )
        self._stated_bytes, self._unread = (
            _LENGTHS.unpack(header[-8:]) if has_lengths else (0, 0)
        )
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return header


class Record:
    """A WARC record with parsed headers, keyed by lowercase name, and a lazily read content block."""

    def __init__(self, stream: _PlainStream | _GzipStream):
        self._stream, self._is_closed = stream, False
        self.offset, self.headers = stream.offset, {}
        name = None
        while (
            line := stream.readline(_MAX_LINE).decode(errors="replace").rstrip("\r\n")
        ):
            if name and line[0] in " \t":
                self.headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                self.headers[name := name.lower()] = value.strip(" \t")
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"The record at byte {self.offset} has no length")
        self.length = self._left = int(self.headers["content-length"])

    def read_http_head(self) -> str | None:
        """Read the HTTP start line and headers, or return None for a non-HTTP block. Call before `read_rest`."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None
        lines = []
        while self._left and (line := self._stream.readline(self._left)):
            self._left -= len(line)
            if not line.strip():
                break
            lines.append(line)
        return b"".join(lines).decode("latin-1").rstrip("\r\n")

    def read_rest(self) -> bytes:
        """Read the remaining raw bytes of the content block."""
        data = self._stream.read(self._left)
        if len(data) < self._left:
            raise CorruptArchiveError(f"The record at byte {self.offset} is cut off")
        self._left = 0
        self.close()
        return data

    def close(self) -> None:
        """Skip any unread content. Reading to the end of a gzip member verifies its checksum."""
        if self._is_closed:
            return
        self._is_closed = True
        self._stream.skip(self._left)
        if self._stream.readline(2) not in (b"\r\n", b"\n"):
            raise CorruptArchiveError(
                f"The record at byte {self.offset} does not end where its length says"
            )


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield records from an uncompressed or gzipped archive. Each is valid only until the iterator advances."""
    stream = (
        _GzipStream(file)
        if file.peek(2).startswith(_GZIP_MEMBER_HEADER[:2])
        else _PlainStream(file)
    )
    while line := stream.readline(_MAX_LINE):
        if line.startswith(b"WARC/"):
            record = Record(stream)
            yield record
            record.close()
        elif line.strip():
            raise CorruptArchiveError(f"No record starts at byte {stream.offset}")
