"""Read a gzip archive member by member, past damaged places.

Crawl archives hold one gzip member per record, one after another. A bad disk or a
broken transfer damages a few of them; the others can still be read, if the
reader finds where the next good one starts.
"""

from __future__ import annotations

import zlib

CHUNK = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_GZIP = 31  # zlib's window size for data with a gzip header and checksum


class GzipMembers:
    """The decompressed bytes of the seekable file ``raw``.

    At a damaged place reading ends as at the end of the file, with ``damaged``
    set, after the last byte that could be decompressed. :meth:`resume` goes on at
    the next member. ``began`` is the position at which the latest member began.
    """

    def __init__(self, raw):
        self.raw, self.damaged, self.began = raw, False, 0
        self._data, self._at, self._before = b"", 0, 0  # decompressed, how much of it is read, how much came earlier
        self._packed, self._place = b"", raw.tell()  # compressed and not used yet, and where in the file it lies
        self._inflater, self._member = None, 0

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.raw.close()

    def tell(self) -> int:
        """How many decompressed bytes have been read."""
        return self._before + self._at

    def _fill(self) -> bool:
        """Decompress some more; False at the end and at damage."""
        while not self.damaged:
            self._packed = self._packed or self.raw.read(CHUNK)
            if self._inflater is None:
                rest = self._packed.lstrip(b"\0")  # padding between members
                self._place += len(self._packed) - len(rest)
                if rest:
                    self._inflater, self._member = zlib.decompressobj(_GZIP), self._place
                    self.began = self._before + len(self._data)
                elif not self._packed:
                    return False
                self._packed = rest
            elif not self._packed:
                self.damaged = True
            elif data := self._inflate():
                self._before += self._at
                self._data, self._at = self._data[self._at:] + data, 0
                return True
        return False

    def _inflate(self) -> bytes:
        saved = self._inflater.copy()
        try:
            data = self._inflater.decompress(self._packed)
        except zlib.error:
            self.damaged = True
            return _readable(saved, self._packed)
        rest = self._inflater.unused_data
        self._place += len(self._packed) - len(rest)
        self._packed = rest
        if self._inflater.eof:
            self._inflater = None
        return data

    def readline(self) -> bytes:
        searched = self._at
        while (end := self._data.find(b"\n", searched)) < 0:
            unread = len(self._data) - self._at
            if not self._fill():
                return self.read(unread)
            searched = self._at + unread
        return self._take(end + 1 - self._at)

    def read(self, size: int) -> bytes:
        parts = []
        while size > (left := len(self._data) - self._at):
            parts.append(self._take(left))
            size -= left
            if not self._fill():
                return b"".join(parts)
        return b"".join([*parts, self._take(size)])

    def _take(self, size: int) -> bytes:
        data = self._data[self._at:self._at + size]
        self._at += len(data)
        return data

    def resume(self, start: bytes) -> bool:
        """Go on at the first member after the damaged one whose content begins with ``start``; False if there is none.

        The damaged place counts as one byte, so that what follows has another position.
        """
        place, tail = self._member + 1, b""
        self.raw.seek(place)
        while block := self.raw.read(CHUNK):
            place, block = place - len(tail), tail + block
            found = block.find(_MAGIC)
            while found >= 0:
                self.raw.seek(place + found)
                if _readable(zlib.decompressobj(_GZIP), self.raw.read(CHUNK)).startswith(start):
                    self.raw.seek(place + found)
                    self._packed, self._place, self._inflater, self.damaged = b"", place + found, None, False
                    self._before += 1
                    return True
                found = block.find(_MAGIC, found + 1)
            tail = block[1 - len(_MAGIC):]
            place += len(block)
            self.raw.seek(place)
        return False


def _readable(inflater, packed: bytes) -> bytes:
    """What can be decompressed of ``packed`` before its first error."""
    parts, at, size = [], 0, 1 << len(packed).bit_length()
    while size:
        saved = inflater.copy()
        try:
            parts.append(inflater.decompress(packed[at:at + size]))
            at += size
        except zlib.error:
            inflater = saved
        size //= 2
    return b"".join(parts)
