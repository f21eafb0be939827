"""Locate the members of a ZIP file from its central directory using range reads, without extracting them."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Layout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# Signatures and struct formats of the five ZIP record types. Unused fields are skipped as padding.
_END = _Layout(b"PK\x05\x06", "<4xH6xIIH")
_END64_LOCATOR = _Layout(b"PK\x06\x07", "<8xQ4x")
_END64 = _Layout(b"PK\x06\x06", "<16xI20xQQ")
_ENTRY = _Layout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26xHH")

_LONGEST_COMMENT = 0xFFFF
_IN_ZIP64_FIELD = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member whose data occupies ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 file. Raise ``ValueError`` if it is corrupt, encrypted or multi-volume."""
    size, start = _find_directory(file)
    directory, offset = file.read_at(size, start), 0
    while offset < size:
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(_ENTRY, directory, offset)
        name_offset = offset + _ENTRY.size
        name = directory[name_offset : name_offset + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[
            name_offset + name_size : name_offset + name_size + extra_size
        ]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header repeats the name and has an extra field of its own.
        local_field_sizes = _unpack(
            _LOCAL_HEADER, file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_field_sizes),
            compressed_size,
        )
        offset = name_offset + name_size + extra_size + comment_size


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, read from the end record whose comment ends at EOF."""
    tail_size = min(file.size(), _END64_LOCATOR.size + _END.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = len(tail) - _END.size + 1
    while (
        offset > 0
        and (offset := tail.rfind(_END.signature, 0, offset + len(_END.signature) - 1))
        >= 0
    ):
        disk_number, size, start, comment_size = _unpack(_END, tail, offset)
        if offset + _END.size + comment_size != len(tail):
            continue
        locator_offset = offset - _END64_LOCATOR.size
        if locator_offset >= 0 and tail.startswith(
            _END64_LOCATOR.signature, locator_offset
        ):
            disk_number, size, start = _unpack(
                _END64,
                file.read_at(
                    _END64.size, *_unpack(_END64_LOCATOR, tail, locator_offset)
                ),
            )
        if disk_number or start + size > file.size():
            raise ValueError("the central directory lies outside this file")
        return size, start
    raise ValueError("no end of a ZIP central directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Resolve values that overflowed 32 bits from the ZIP64 extra field, which stores only those values."""
    num_overflowed = values.count(_IN_ZIP64_FIELD)
    offset = 0
    while num_overflowed and offset + 4 + 8 * num_overflowed <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        offset += 4 + size
    return values


def _unpack(layout: _Layout, data: bytes, offset: int = 0) -> tuple[int, ...]:
    if not data.startswith(layout.signature, offset) or offset + layout.size > len(
        data
    ):
        raise ValueError(f"expected a ZIP record that starts with {layout.signature!r}")
    return struct.unpack_from(layout.fields, data, offset)
