"""Locate the members of a ZIP file by parsing its central directory with a few range reads."""

import zlib
from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts. Fields the reader does not need are skipped.
_END, _END_LAYOUT = b"PK\x05\x06", "<4s8xIIH"
_LOCATOR = b"PK\x06\x07"
_LOCATOR_LAYOUT = "<4s4xQ4x"
_END64, _END64_LAYOUT = b"PK\x06\x06", "<4s36xQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = "<4s4xHH8xIIHHH8xI"
_LOCAL, _LOCAL_LAYOUT = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_BLOCK_BYTES = 1 << 20


class Member(NamedTuple):
    name: str
    method: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP or ZIP64 file. Raises ValueError if it is invalid, truncated or encrypted."""
    size, offset = _locate_central_directory(file)
    directory = read_range(file, offset, size)
    members = []
    pos = 0
    while pos < size:
        (
            flags,
            method,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_record(
            directory[pos : pos + calcsize(_ENTRY_LAYOUT)], _ENTRY, _ENTRY_LAYOUT
        )
        pos += calcsize(_ENTRY_LAYOUT)
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"Member {name} is encrypted")
        zip64_values = _zip64_values(
            directory[pos + name_size : pos + name_size + extra_size]
        )
        values = [
            next(zip64_values, n) if n == _ZIP64_SENTINEL else n
            for n in (file_size, stored_size, header_offset)
        ]
        members.append(Member(name, method, *values))
        pos += name_size + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Extra fields may differ between its local header and its directory entry."""
    header = read_range(file, member.header_offset, calcsize(_LOCAL_LAYOUT))
    return (
        member.header_offset
        + calcsize(_LOCAL_LAYOUT)
        + sum(_unpack_record(header, _LOCAL, _LOCAL_LAYOUT))
    )


def iter_member_blocks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"Member {member.name} has the unknown compression method {member.method}"
        )
    decode = (
        bytes
        if member.method == STORED
        else zlib.decompressobj(-zlib.MAX_WBITS).decompress
    )
    start = data_offset(file, member)
    for offset in range(0, member.stored_size, _BLOCK_BYTES):
        yield decode(
            read_range(
                file, start + offset, min(_BLOCK_BYTES, member.stored_size - offset)
            )
        )


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if not 0 <= offset <= offset + size <= file.size():
        raise ValueError(f"Bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(
        file.size(),
        calcsize(_LOCATOR_LAYOUT) + calcsize(_END_LAYOUT) + _MAX_COMMENT_BYTES,
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature, so only accept a record whose comment ends at EOF.
    pos = tail_size - calcsize(_END_LAYOUT) + 1
    while pos > 0 and (pos := tail.rfind(_END, 0, pos + len(_END) - 1)) >= 0:
        _, size, offset, comment_size = unpack_from(_END_LAYOUT, tail, pos)
        if pos + calcsize(_END_LAYOUT) + comment_size == tail_size:
            locator = tail[max(pos - calcsize(_LOCATOR_LAYOUT), 0) : pos]
            if not locator.startswith(_LOCATOR):
                return size, offset
            (end_offset,) = _unpack_record(locator, _LOCATOR, _LOCATOR_LAYOUT)
            return _unpack_record(
                read_range(file, end_offset, calcsize(_END64_LAYOUT)),
                _END64,
                _END64_LAYOUT,
            )
    raise ValueError("The end of the ZIP directory is missing")


def _unpack_record(data: bytes, signature: bytes, layout: str) -> tuple[int, ...]:
    if len(data) < calcsize(layout) or not data.startswith(signature):
        raise ValueError(f"Expected a ZIP record that begins with {signature!r}")
    return unpack_from(layout, data)[1:]


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield an entry's ZIP64 values: whichever of its size, stored size and offset overflow 32 bits."""
    while len(extra) >= 4:
        header_id, size = unpack_from("<HH", extra)
        field = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if header_id == _ZIP64_EXTRA:
            yield from unpack_from(f"<{len(field) // 8}Q", field)
