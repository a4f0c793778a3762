"""Link ranks against a plain solution, and the crawl frontier, over made-up records and the regular tables."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import links
from quarry.plans import links as jobs

COLUMNS = "warc_type string, url string, payload binary"


def plain_links(rows):
    """Links between hosts, read line by line."""
    def host(url):
        return url.split("/")[2] if url and url.count("/") >= 2 else ""

    found = set()
    for kind, url, payload in rows:
        for line in bytes(payload or b"").decode(errors="replace").split("\n") if kind == "metadata" else []:
            if line.startswith("outlink: "):
                found.add((host(url), host(line[9:].rstrip("\r").split(" ")[0])))
    return sorted((a, b) for a, b in found if a and b and a != b)


def plain_rank(edges):
    """The solution of the rank equations, with dense matrices."""
    hosts = sorted({h for e in edges for h in e})
    at, n = {h: k for k, h in enumerate(hosts)}, len(hosts)
    step = np.zeros((n, n))
    for a, b in edges:
        step[at[b], at[a]] = 1
    out = step.sum(0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(hosts, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def check(df, rows):
    edges = plain_links(rows)
    got, want = {r.host: r for r in df.collect()}, plain_rank(edges) if edges else {}
    assert got.keys() == want.keys()
    for host, r in got.items():
        assert r["rank"] == pytest.approx(want[host], rel=1e-3)
        assert (r.in_links, r.out_links) == (sum(b == host for _, b in edges), sum(a == host for a, _ in edges))


def test_rank_on_cycles_dead_ends_and_odd_records(spark):
    def record(source, *targets):
        return "metadata", source, "".join(f"outlink: {t} L a/@href\r\n" for t in targets).encode()

    rows = [record("http://a/", "http://b/x", "http://c", "http://b/y", "http://a/self"), record("http://b/1", "http://a/"), record("http://c/", "http://d/"),
            record("http://e/?q", "http://a/", "nowhere", "http:///none"), record(None, "http://f/"), ("response", "http://g/", b"outlink: http://a/ "),
            ("metadata", "http://h/", None), ("metadata", "http://i/", b"x outlink: http://a/\noutlink: http://c/\xff z")]
    rows += rows[:3]
    check(links.site_link_rank(spark.createDataFrame(rows, COLUMNS)), rows)
    assert links.site_link_rank(spark.createDataFrame([], COLUMNS)).collect() == []


def test_rank_of_the_crawl(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/crawl_records.parquet").select("warc_type", "url", "payload").where("warc_type = 'metadata'").collect()
    check(jobs.site_link_rank(spark, sf001), rows)


def test_frontier_knows_all_spellings(spark):
    payload = b"outlink: http://A.NL/ x\noutlink: http://new.nl/1 x\noutlink: http://NEW.nl:80/2 x\noutlink: http://xn--bcher-kva.io/ x\noutlink: http://seen.de/"
    rows = [("metadata", "http://p.nl/", payload), ("metadata", "http://P.nl./2", payload), ("metadata", "http://q.nl/", b"outlink: http://new.nl/1"),
            ("response", "https://a.nl:8080/x", None), ("request", "http://seen.de", None)]
    countries = spark.createDataFrame([("nl", "Nether\\lands")], "tld string, country string")
    got = links.crawl_frontier(spark.createDataFrame(rows + rows[:1], COLUMNS), countries).collect()
    assert sorted(map(tuple, got)) == [("bücher.io", "", 1, 1), ("new.nl", "Netherlands", 2, 2)]
