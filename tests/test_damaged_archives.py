"""Gzip archives with deliberately corrupted bytes: all readable records come back, each damage is flagged once."""

from __future__ import annotations

import gzip
import random

import pytest

from quarry.sources import warc
from tests.test_sources import HTML_HTTP, record

# Made-up records, some larger than the reader's chunks and hard to compress.
RECORDS = [record("response", random.Random(i).randbytes(200_000 if i % 4 == 1 else 300 * i), url=f"http://s{i}.nl/", http=HTML_HTTP) for i in range(9)]
MEMBERS = [gzip.compress(r) for r in RECORDS]
URLS = [f"http://s{i}.nl/" for i in range(9)]


def scanned(path, content: bytes) -> tuple[list[str], list[tuple]]:
    """URLs of the good records, whose bytes are checked, and the flagged rows."""
    path.write_bytes(content)
    rows = list(warc.archive_records(str(path)))
    assert len({r[1] for r in rows}) == len(rows)  # offsets still tell records apart
    good = [r for r in rows if r[-1] is None]
    for r in good:
        assert RECORDS[URLS.index(r[4])].endswith(b"\r\n\r\n" + r[11] + b"\r\n\r\n")
    return [r[4] for r in good], [r for r in rows if r[-1] is not None]


def test_whole_archive(tmp_path):
    assert scanned(tmp_path / "a.gz", b"".join(MEMBERS)) == (URLS, [])
    assert scanned(tmp_path / "b.gz", b"\0\0".join(MEMBERS) + b"\0" * 100) == (URLS, [])  # padding is no damage
    assert scanned(tmp_path / "c.gz", gzip.compress(b"".join(RECORDS))) == (URLS, [])


@pytest.mark.parametrize("keep", [1, 9, 12, 200, 100_000, -1, -8, -9])
def test_cut_short(tmp_path, keep):
    good, flagged = scanned(tmp_path / "a.gz", b"".join(MEMBERS[:5]) + MEMBERS[5][:keep])
    assert good == URLS[:5] and len(flagged) == 1


@pytest.mark.parametrize("k", [0, 1, 3, 8])
def test_damage_in_one_member(tmp_path, k):
    rng = random.Random(k)
    for _ in range(25):
        bad = bytearray(MEMBERS[k])
        at = rng.choice([rng.randrange(10, len(bad)), rng.randrange(4), len(bad) - 1 - rng.randrange(8)])
        if 3 <= at < 10:
            continue  # flags, time stamp and system in the header don't matter
        if rng.random() < 0.5:
            bad[at] ^= 1 << rng.randrange(8)
        else:
            bad[at:at + 500] = rng.randbytes(min(500, len(bad) - at))
        good, flagged = scanned(tmp_path / "a.gz", b"".join([*MEMBERS[:k], bytes(bad), *MEMBERS[k + 1:]]))
        assert good == URLS[:k] + URLS[k + 1:] and len(flagged) == 1, at


def test_stray_bytes(tmp_path):
    for stray in (b"x", b"<html>not an archive</html>", b"\x1f\x8b\x08 no", RECORDS[2]):
        good, flagged = scanned(tmp_path / "a.gz", b"".join(MEMBERS) + stray)
        assert good == URLS and [r[-1] for r in flagged] == ["damaged"]
        good, flagged = scanned(tmp_path / "a.gz", b"".join(MEMBERS[:4]) + stray + b"".join(MEMBERS[4:]))
        assert good == URLS and [r[-1] for r in flagged] == ["damaged"]


def test_one_member_for_all_records_is_read_up_to_the_damage(tmp_path):
    rng = random.Random(2)
    pages = [record("response", " ".join(rng.choices(["<p>", "made", "up", "text"], k=9000)).encode(), url=u, http=HTML_HTTP) for u in URLS]
    packed = bytearray(gzip.compress(b"".join(pages)))
    at = len(packed) * 3 // 4
    packed[at:at + 64] = bytes(64)
    (tmp_path / "a.gz").write_bytes(packed)
    rows = list(warc.archive_records(str(tmp_path / "a.gz")))
    assert [r[4] for r in rows if r[-1] is None] == URLS[:len(rows) - 1] and rows[-1][-1] and len(rows) >= 6


def test_other_files_are_unaffected(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(MEMBERS))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(MEMBERS)[:-5])
    (tmp_path / "c.warc.gz").write_bytes(MEMBERS[0][:40] + b"".join(MEMBERS[1:]))
    rows = warc.warc_scan(spark, str(tmp_path / "*.gz"), include_digest=False).select("file", "error", "block_sha1").collect()
    assert {name: sum(r.error is None for r in rows if r.file.endswith(name)) for name in ("a.warc.gz", "b.warc.gz", "c.warc.gz")} == {
        "a.warc.gz": 9, "b.warc.gz": 8, "c.warc.gz": 8}
    assert len(rows) == 27 and not any(r.block_sha1 for r in rows)
