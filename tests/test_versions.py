"""Versions of pages, on captures made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from quarry.operators.versions import page_versions
from tests.conftest import rows_of

SCHEMA = "file string, record_offset long, warc_type string, url string, http_header string, warc_date timestamp, payload binary"
T0 = dt.datetime(2025, 3, 1, 10, 30)


def plain_versions(rows):
    """Walk through each page's captures in order."""
    found = {}
    for file, offset, kind, url, header, seen, payload in sorted(set(rows), key=lambda r: (r[5], r[0], r[1])):
        if kind not in ("response", "revisit") or url is None or header is None:
            continue
        versions = found.setdefault(url, [])
        if kind == "response" and (not versions or versions[-1]["payload"] != payload):
            versions.append({"payload": payload, "seen": [], "place": (file, offset)})
        if versions:
            versions[-1]["seen"].append(seen)
    return [(url, n + 1, min(v["seen"]), max(v["seen"]), len(v["seen"]), *v["place"])
            for url, versions in found.items() for n, v in enumerate(versions)]


def test_versions_equal_a_walk_through_the_captures(spark):
    rng = random.Random(8)
    rows = [(f"f{k % 3}", k, rng.choice(["response"] * 3 + ["revisit"] * 3 + ["request"]), rng.choice(["a", "A", "b ", "", None]),
             rng.choice(["h", "h", "h", None]), T0 + dt.timedelta(minutes=rng.randint(0, 400)), rng.choice([b"", b"x", b"y"]))
            for k in range(600)]
    # Seen in three hours without a change, back to older content, and a revisit before any response.
    rows += [("g", k, kind, "c", "h", T0 + dt.timedelta(hours=k), body) for k, (kind, body) in enumerate(
        [("revisit", b""), ("response", b"1"), ("response", b"1"), ("revisit", b""), ("response", b"2"), ("response", b"1")])]
    got = page_versions(spark.createDataFrame(rows + rows[:50], SCHEMA))
    assert rows_of(got.collect()) == rows_of(plain_versions(rows))
    assert [tuple(r)[1:5:3] for r in got.where("url = 'c'").orderBy("version").collect()] == [(1, 3), (2, 1), (3, 1)]
