"""Finding stored members of a ZIP archive by range reads, ZIP64 included.

Any file object with ``size()`` and ``read_at(count, offset)`` will do, so an
archive in an object store is never fetched whole.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF  # "see the ZIP64 field"


class Member(NamedTuple):
    name: str
    header: int  # where its local header begins
    size: int
    stored: bool


def _directory(file) -> tuple[int, int]:
    """Offset and length of the central directory."""
    size = file.size()
    start = max(0, size - 22 - FULL16)  # the end record and the longest comment
    tail = file.read_at(size - start, start)
    at = tail.rfind(END)
    while at >= 0 and (len(tail) < at + 22 or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(END, 0, at)  # the mark stood inside the comment
    if at < 0:
        raise ValueError("not a ZIP archive: no end record")
    entries, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if entries == FULL16 or FULL32 in (length, offset):
        where = start + at - 20
        locator = file.read_at(20, where) if where >= 0 else b""
        if locator[:4] == LOCATOR64:
            record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
            if record[:4] != END64:
                raise ValueError("damaged ZIP archive: no ZIP64 end record")
            length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def list_members(file) -> dict[str, Member]:
    """All members by name, from the central directory."""
    offset, length = _directory(file)
    data, at, found = file.read_at(length, offset), 0, {}
    while at < len(data):
        if data[at:at + 4] != ENTRY:
            raise ValueError("damaged ZIP archive: central directory")
        flags, method = struct.unpack_from("<HH", data, at + 8)
        packed, size, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", data, at + 20)
        header = struct.unpack_from("<I", data, at + 42)[0]
        name = data[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = data[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, only the values that did not fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size = next(wide) if size == FULL32 else size
                packed = next(wide) if packed == FULL32 else packed
                header = next(wide) if header == FULL32 else header
            extra = extra[4 + n:]
        found[name] = Member(name, header, packed, method == 0 and packed == size)
        at += 46 + n_name + n_extra + n_comment
    return found


def data_offset(file, member: Member) -> int:
    """Where a stored member's bytes begin, so that parts of it can be read in place."""
    header = file.read_at(30, member.header)
    if header[:4] != LOCAL or not member.stored:
        raise ValueError(f"{member.name}: not a stored member")
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))
