"""Members of ZIP files, found by the directory at a file's end.

Only the directory is read, so a file of any size in any store that can read
ranges costs a few small reads.  Members that are stored, not compressed, can then
be read in ranges themselves, without extracting them.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

STORED = 0

END = struct.Struct("<4s4H2LH")
END64_PLACE = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
#: Values this large stand for one in the entry's ZIP64 field.
IN_ZIP64 = 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int  # where its local header begins


def _directory_place(read: Callable[[int, int], bytes], size: int) -> tuple[int, int]:
    """Where the directory begins, and its length."""
    tail_at = max(0, size - END.size - 0xFFFF)  # a comment of up to 64 KB may follow
    tail = read(tail_at, size - tail_at)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and (len(tail) - at < END.size or at + END.size + END.unpack_from(tail, at)[-1] != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: no end of directory")
    length, start = END.unpack_from(tail, at)[5:7]
    place = tail_at + at - END64_PLACE.size
    if place >= 0:
        mark, _, end64, _ = END64_PLACE.unpack(read(place, END64_PLACE.size))
        if mark == b"PK\6\7":
            length, start = END64.unpack(read(end64, END64.size))[-2:]
    return start, length


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """``values`` (size, packed size, header) with those that the ZIP64 field holds."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            held = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(held) if v == IN_ZIP64 else v for v in values]
        at += 4 + length
    return values


def members(read: Callable[[int, int], bytes], size: int) -> list[Member]:
    """The members of a ZIP file of ``size`` bytes; ``read`` takes an offset and a length."""
    start, length = _directory_place(read, size)
    directory, at, found = read(start, length), 0, []
    while at < len(directory):
        entry = ENTRY.unpack_from(directory, at)
        if entry[0] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        flags, method, packed, unpacked = entry[3], entry[4], entry[8], entry[9]
        name_size, extra_size, comment_size, header = entry[10], entry[11], entry[12], entry[16]
        name_at = at + ENTRY.size
        name = directory[name_at:name_at + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[name_at + name_size:name_at + name_size + extra_size]
        unpacked, packed, header = _wide(extra, [unpacked, packed, header])
        found.append(Member(name, method, packed, header))
        at = name_at + name_size + extra_size + comment_size
    return found


def content_place(read: Callable[[int, int], bytes], member: Member) -> int:
    """Where the bytes of a stored ``member`` begin in the ZIP file."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed and has to be extracted")
    header = LOCAL.unpack(read(member.header, LOCAL.size))
    return member.header + LOCAL.size + header[-2] + header[-1]
