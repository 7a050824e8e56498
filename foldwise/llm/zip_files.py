"""Lists the members of a ZIP archive using range reads, following the PKWARE APPNOTE specification."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"The archive is damaged: a record {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)


# Signature and struct format of each record type. Unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED_FLAG = 1


class ZipMember(NamedTuple):
    """A file in the archive, with its data ``offset``, compressed ``size`` and compression ``method``."""

    name: str
    offset: int
    size: int
    method: int


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


def open_random_access(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the archive's members. Raises ``ValueError`` for a corrupt, encrypted or multi-disk archive."""
    n_members, size, offset = _find_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_members):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _CENTRAL_HEADER.unpack(directory, pos)
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_len].decode(errors="replace")
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The member {name!r} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[pos + name_len : pos + name_len + extra_len]
        )
        _, compressed_size, header_offset = [
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (file_size, compressed_size, header_offset)
        ]
        pos += name_len + extra_len + comment_len
        # The local header's extra fields may differ from those in the central directory.
        local_lengths = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield ZipMember(
            name,
            header_offset + _LOCAL_HEADER.size + sum(local_lengths),
            compressed_size,
            method,
        )


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The signature can also appear in the archive comment. The real EOCD record is the one whose comment ends at EOF.
    pos = tail.rfind(
        _EOCD.signature, 0, max(tail_len - _EOCD.size + len(_EOCD.signature), 0)
    )
    while pos >= 0 and pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] != tail_len:
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("The end of the central directory is missing")
    disk, n_members, size, offset, _ = _EOCD.unpack(tail, pos)
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        (zip64_eocd_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
        disk, n_members, size, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset)
        )
    if disk:
        raise ValueError("The archive spans several disks")
    return n_members, size, offset


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, pos + 4)
        pos += 4 + size
