"""Locate the members of a ZIP file from its central directory, using a few small range reads.

Record layouts follow PKWARE's APPNOTE.TXT, section 4.3. Unused fields are skipped as padding.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_IN_ZIP64_FIELD, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("A ZIP record is damaged")
        return struct.unpack_from(self.layout, data, offset)


_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<16xI20xQQ")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_END = _RecordLayout(b"PK\x05\x06", "<4xH6xIIH")


class Member(NamedTuple):
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    crc32: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        header = read_range(file, self.header_offset, _LOCAL_HEADER.size)
        return self.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield decompressed chunks. A CRC mismatch raises ValueError after the last chunk."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} uses the unsupported compression method {self.method}"
            )
        start, checksum = self.data_offset(file), 0
        chunks = (
            read_range(file, start + offset, min(_CHUNK_BYTES, self.size - offset))
            for offset in range(0, self.size, _CHUNK_BYTES)
        )
        for chunk in (
            decompress_chunks(chunks, -zlib.MAX_WBITS)
            if self.method == DEFLATED
            else chunks
        ):
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != self.crc32:
            raise ValueError(f"{self.name} has the wrong checksum")


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return all members of a ZIP or ZIP64 file. Raise ValueError for any other format."""
    size, offset = _directory_extent(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    while pos < len(directory):
        flags, method, crc32, size, uncompressed_size, *lengths, offset = _ENTRY.unpack(
            directory, pos
        )
        name_pos = pos + _ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, size, offset = _apply_zip64_extra([uncompressed_size, size, offset], extra)
        members.append(Member(name, method, crc32, size, offset))
    return members


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes at `offset`. Raise ValueError if the range is out of bounds."""
    if offset < 0 or size < 0 or offset + size > file.size():
        raise ValueError("A ZIP record points outside the file")
    return file.read_at(size, offset)


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    in_stream = False
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            in_stream = not decompressor.eof
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    if in_stream:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("A compressed stream is cut off")


def _directory_extent(file: pa.NativeFile) -> tuple[int, int]:
    """Read the directory's size and offset from the end of central directory records."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. Find the record whose comment ends at EOF.
    pos = tail.rfind(
        _END.signature, 0, max(len(tail) - _END.size + len(_END.signature), 0)
    )
    while pos >= 0 and pos + _END.size + _END.unpack(tail, pos)[-1] != len(tail):
        pos = tail.rfind(_END.signature, 0, pos)
    if pos < 0:
        raise ValueError("The file does not end with a ZIP directory")
    disk, size, offset, _ = _END.unpack(tail, pos)
    locator = tail[:pos][-_ZIP64_LOCATOR.size :]
    if locator.startswith(_ZIP64_LOCATOR.signature):
        (record_offset,) = _ZIP64_LOCATOR.unpack(locator)
        disk, size, offset = _ZIP64_END.unpack(
            read_range(file, record_offset, _ZIP64_END.size)
        )
    if disk:
        raise ValueError("The ZIP file is one of several volumes")
    return size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    zip64_data, pos = b"", 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_data = extra[pos + 4 : pos + 4 + size]
        pos += 4 + size
    count = values.count(_IN_ZIP64_FIELD)
    if len(zip64_data) < 8 * count:
        raise ValueError("A ZIP64 field is missing")
    replacements = iter(struct.unpack_from(f"<{count}Q", zip64_data))
    return [
        next(replacements) if value == _IN_ZIP64_FIELD else value for value in values
    ]
