"""Locate stored members of ZIP files, so that parts of them can be read in place.

Works on any file object with ``seek`` and ``read``. Reads the end of the file,
the central directory (also in its ZIP64 form) and a member's local header;
member data is never read here.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

END = struct.Struct("<4s4H2LH")
END64_PLACE = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF


class BadArchive(ValueError):
    """A file that isn't a readable ZIP archive."""


@dataclass(frozen=True)
class Member:
    name: str
    stored: bool
    size: int
    header: int

    def start(self, file) -> int:
        """Where the member's data begins; only stored members can be read in place."""
        if not self.stored:
            raise BadArchive(f"{self.name} is compressed or encrypted as a whole")
        head = _read(file, self.header, LOCAL.size)
        signature, *_, name, extra = LOCAL.unpack(head)
        if signature != b"PK\3\4":
            raise BadArchive(f"no local header for {self.name}")
        return self.header + LOCAL.size + name + extra


def _read(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise BadArchive(f"the file ends within {size} bytes from {start}")
    return data


def _directory(file, size: int) -> tuple[int, int, int]:
    """Entries, bytes and start of the central directory."""
    tail_start = max(0, size - END.size - LONGEST_COMMENT)
    tail = _read(file, tail_start, size - tail_start)
    at = len(tail)
    while (at := tail.rfind(b"PK\5\6", 0, at)) >= 0:
        if at + END.size <= len(tail):
            *_, count, length, start, comment = END.unpack_from(tail, at)
            if at + END.size + comment == len(tail):  # else the signature stands in a comment
                break
    else:
        raise BadArchive("no end of central directory")
    if FULL16 == count or FULL32 in (length, start):
        place = tail_start + at - END64_PLACE.size
        signature, _, end64, _ = END64_PLACE.unpack(_read(file, place, END64_PLACE.size)) if place >= 0 else (b"",) * 4
        if signature == b"PK\6\7":
            *_, count, length, start = END64.unpack(_read(file, end64, END64.size))
    return count, length, start


def members(file, size: int) -> dict[str, Member]:
    """The members of an archive of ``size`` bytes by name."""
    count, length, start = _directory(file, size)
    data, at, found = _read(file, start, length), 0, {}
    for _ in range(count):
        if data[at : at + 4] != b"PK\1\2":
            raise BadArchive("the central directory is damaged")
        (_, _, _, flags, method, _, _, _, packed, plain, n_name, n_extra, n_comment, _, _, _, header) = (
            ENTRY.unpack_from(data, at))
        name_end = at + ENTRY.size + n_name
        name = data[at + ENTRY.size : name_end].decode("utf-8" if flags & 0x800 else "cp437")
        extra = data[name_end : name_end + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values, in this order, of the fields that are full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(values) if x == FULL32 else x for x in (plain, packed, header))
            extra = extra[4 + n :]
        found[name] = Member(name, method == 0 and not flags & 1, packed, header)
        at = name_end + n_extra + n_comment
    return found
