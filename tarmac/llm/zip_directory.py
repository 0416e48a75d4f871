"""Locate ZIP members using range reads. Follows the ZIP specification (APPNOTE) and supports ZIP64."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_TAG = 1
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BLOCK_BYTES = 2**18


class _Layout(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of its fields. Unused fields are skipped as padding."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        data = read_range(file, offset, self.size)
        if not data.startswith(self.signature):
            raise ValueError(
                f"Damaged ZIP file: no {self.signature!r} at byte {offset}"
            )
        return struct.unpack_from(self.fields, data, len(self.signature))


# Disk number, entry count, central directory offset, comment length.
_END = _Layout(b"PK\5\6", "<H4xH4xLH")
# Offset of the ZIP64 end of central directory record.
_ZIP64_LOCATOR = _Layout(b"PK\6\7", "<4xQ4x")
# Disk number, entry count, central directory offset.
_ZIP64_END = _Layout(b"PK\6\6", "<12xL12xQ8xQ")
# Flags, method, compressed size, uncompressed size, name, extra field and comment lengths, local header offset.
_ENTRY = _Layout(b"PK\1\2", "<4xHH8xLLHHH8xL")
# Name and extra field lengths.
_LOCAL_HEADER = _Layout(b"PK\3\4", "<22xHH")


class ZipMember(NamedTuple):
    """A ZIP member whose data occupies ``stored_size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    stored_size: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or offset + length > file.size():
        raise ValueError(
            f"Damaged ZIP file: it has no bytes {offset} to {offset + length}"
        )
    return file.read_at(length, offset)


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Raise ValueError for a corrupt, split or encrypted archive."""
    n_entries, position = _locate_central_directory(file)
    for _ in range(n_entries):
        (
            flags,
            method,
            stored_size,
            size,
            name_length,
            extra_length,
            comment_length,
            start,
        ) = _ENTRY.read(file, position)
        if flags & 1:
            raise ValueError("Encrypted ZIP members are not supported")
        name_and_extra = read_range(
            file, position + _ENTRY.size, name_length + extra_length
        )
        size, stored_size, start = _resolve_zip64_values(
            (size, stored_size, start), name_and_extra[name_length:]
        )
        name = name_and_extra[:name_length].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        yield ZipMember(
            name,
            method,
            start + _LOCAL_HEADER.size + sum(_LOCAL_HEADER.read(file, start)),
            stored_size,
        )
        position += _ENTRY.size + name_length + extra_length + comment_length


def read_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, which may be a gzip file, reading one block at a time."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    end = member.offset + member.stored_size
    blocks = (
        read_range(file, pos, min(_READ_BLOCK_BYTES, end - pos))
        for pos in range(member.offset, end, _READ_BLOCK_BYTES)
    )
    if member.method == DEFLATED:
        blocks = _inflate_blocks(blocks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        blocks = _inflate_blocks(blocks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the entry count and offset of the central directory.

    An end of central directory (EOCD) record is accepted only if its comment ends exactly at the end of the file.
    """
    tail_start = max(file.size() - _END.size - _MAX_COMMENT_BYTES, 0)
    tail = read_range(file, tail_start, file.size() - tail_start)
    eocd_pos = max(len(tail) - _END.size + len(_END.signature), 0)
    while (eocd_pos := tail.rfind(_END.signature, 0, eocd_pos)) >= 0:
        disk, n_entries, directory_offset, comment_length = _END.read(
            file, tail_start + eocd_pos
        )
        if eocd_pos + _END.size + comment_length == len(tail):
            break
    else:
        raise ValueError("Not a ZIP file: it has no end record")
    locator_offset = tail_start + eocd_pos - _ZIP64_LOCATOR.size
    if (
        locator_offset >= 0
        and read_range(file, locator_offset, 4) == _ZIP64_LOCATOR.signature
    ):
        disk, n_entries, directory_offset = _ZIP64_END.read(
            file, *_ZIP64_LOCATOR.read(file, locator_offset)
        )
    if disk:
        raise ValueError("ZIP files that are split into parts are not supported")
    return n_entries, directory_offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace sentinel values, in order, with the 64-bit values from the entry's ZIP64 extra field."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD_TAG:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return tuple(
                next(zip64_values, value) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + length :]
    return values


def _inflate_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
