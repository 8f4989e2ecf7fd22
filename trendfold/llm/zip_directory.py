"""Finding stored members of a ZIP file by range reads, without extracting it."""

from __future__ import annotations

import struct
from dataclasses import dataclass

from trendfold.llm.stores import RangeReader

#: Record signatures and layouts of the ZIP format, little-endian.
END_OF_DIRECTORY = b"PK\x05\x06"
ZIP64_LOCATOR = b"PK\x06\x07"
ZIP64_END = b"PK\x06\x06"
CENTRAL_ENTRY = b"PK\x01\x02"
LOCAL_HEADER = b"PK\x03\x04"
END_SIZE, LOCATOR_SIZE, ZIP64_END_SIZE, CENTRAL_SIZE, LOCAL_SIZE = 22, 20, 56, 46, 30
LONGEST_COMMENT = 0xFFFF
IN_ZIP64 = 0xFFFFFFFF
STORED = 0


@dataclass(frozen=True)
class Member:
    """A member's name, size and method, and where its local header begins."""

    name: str
    size: int
    method: int
    header_at: int


def _directory_span(reader: RangeReader) -> tuple[int, int]:
    """Offset and length of the central directory, from the ZIP64 end record where there is one."""
    tail_at = max(0, reader.size - END_SIZE - LONGEST_COMMENT - LOCATOR_SIZE)
    tail = reader.read(tail_at, reader.size - tail_at)
    end = tail.rfind(END_OF_DIRECTORY)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    locator = end - LOCATOR_SIZE
    if locator >= 0 and tail[locator : locator + 4] == ZIP64_LOCATOR:
        (record_at,) = struct.unpack_from("<Q", tail, locator + 8)
        record = reader.read(record_at, ZIP64_END_SIZE)
        if record[:4] != ZIP64_END:
            raise ValueError("damaged ZIP file: the ZIP64 end record is not where its locator says")
        length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def _wide_fields(extra: bytes, size: int, packed: int, header_at: int) -> tuple[int, int]:
    """Size and header offset, taken from the ZIP64 extra field where the entry defers to it."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            size = next(wide) if size == IN_ZIP64 else size
            if packed == IN_ZIP64:
                next(wide)
            header_at = next(wide) if header_at == IN_ZIP64 else header_at
        at += 4 + length
    return size, header_at


def members(reader: RangeReader) -> dict[str, Member]:
    """Every member of the file by name."""
    offset, length = _directory_span(reader)
    directory, at, found = reader.read(offset, length), 0, {}
    while at < length:
        if directory[at : at + 4] != CENTRAL_ENTRY:
            raise ValueError("damaged ZIP file: its central directory breaks off")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, size, *lengths = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at = struct.unpack_from("<I", directory, at + 42)[0]
        name_at = at + CENTRAL_SIZE
        name = directory[name_at : name_at + lengths[0]].decode()
        extra = directory[name_at + lengths[0] : name_at + lengths[0] + lengths[1]]
        size, header_at = _wide_fields(extra, size, packed, header_at)
        found[name] = Member(name, size, method, header_at)
        at = name_at + sum(lengths)
    return found


def data_offset(reader: RangeReader, member: Member) -> int:
    """Where a stored member's bytes begin in the file."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed in the archive and cannot be read in ranges")
    header = reader.read(member.header_at, LOCAL_SIZE)
    if header[:4] != LOCAL_HEADER:
        raise ValueError(f"damaged ZIP file: no local header for {member.name}")
    return member.header_at + LOCAL_SIZE + sum(struct.unpack_from("<HH", header, 26))
