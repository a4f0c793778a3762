"""Crawl operators on literal rows and, where no SQL can state the result,
against brute-force Python over the test tables."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import Row

from quarry.functions import web
from quarry.functions.punycode import decode_label, encode_label
from quarry.operators import crawl
from quarry.plans import crawl as crawl_jobs
from quarry.plans.site_flags import canonical_sites
from quarry.sources import places
from quarry.sources.tables import CRAWL_RECORDS, read_table

LINK_CASES = {
    # case: (head html, flagged)
    "L1": ('<link rel="stylesheet" href="bootstrap.min.css"/>', True),
    "L2": ("<link rel='stylesheet' href='bootstrap.css' />", True),
    "L3": ('<link href="bootstrap.css" rel="stylesheet"/>', False),
    "L4": ('<link rel="stylesheet" href="bootstrap.css">', False),
    "L5": ('<link rel="stylesheet" href="bootstrap.css"><meta a="b"/>', True),
    "L6": ('<link rel="stylesheet" href="a.css"/><link rel="stylesheet" href="b.css"/>', False),
    "L7": ('<link rel="stylesheet" href="a.css"/><!-- bootstrap.css --><br/>', True),
    "L8": ('<link rel="stylesheet"\nhref="bootstrap.css"/>', False),
    "L9": ('<body><link rel="stylesheet" href="bootstrap.css"/>', False),
    "L10": ('<BODY><link rel="stylesheet" href="bootstrap.css"/>', True),
    "L11": ('<link rel="stylesheet" href="bootstrap-theme.css"/>', False),
}


def records(spark, rows):
    """Crawl records from dicts; missing columns are NULL."""
    full = [{f.name: r.get(f.name) for f in CRAWL_RECORDS.fields} for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], CRAWL_RECORDS)


def page(i, url, html, ct="text/html"):
    return {"file": "f", "record_offset": i, "url": url, "content_type": ct,
            "payload": bytearray(html.encode("utf-8")), "warc_type": "response"}


def test_host_and_suffix(spark):
    cases = [
        ("http://a.b.nl/x/y", "a.b.nl", "nl"), ("http://a.nl./x", "a.nl.", "nl"),
        ("http://u@a.nl/", "u@a.nl", "nl"), ("http://A.NL/x", "A.NL", "NL"),
        ("http://a.nl:8080/x", "a.nl:8080", "nl:8080"), ("http://a.nl?q=1", "a.nl?q=1", "nl?q=1"),
        ("http://пример.рф/", "пример.рф", "рф"), ("http://x.xn--p1ai/", "x.xn--p1ai", "xn--p1ai"),
        ("dns:a.nl", None, None), (None, None, None), ("http://localhost", "localhost", "localhost"),
    ]
    df = spark.createDataFrame([(u,) for u, _, _ in cases], "url string")
    got = df.select(web.host_of("url").alias("h")).select("h", web.tld_of("h").alias("t")).collect()
    assert [(r.h, r.t) for r in got] == [(h, t) for _, h, t in cases]


def test_mime():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    vals = ["text/html; charset=UTF-8", "TEXT/HTML", " Text/Html ;x", None, "application/json"]
    got = [r.m for r in spark.createDataFrame([(v,) for v in vals], "c string")
           .select(web.mime_of("c").alias("m")).collect()]
    assert got == ["text/html", "text/html", " text/html ", None, "application/json"]


def test_stylesheet_cases(spark):
    rows = [page(i, f"http://s{i}.nl/", f"<html><head>{html}</head><body>x</body></html>")
            for i, (html, _) in enumerate(LINK_CASES.values())]
    flagged = {r.record_offset for r in crawl.filter_framework_pages(records(spark, rows)).collect()}
    assert flagged == {i for i, (_, want) in enumerate(LINK_CASES.values()) if want}


def test_stylesheet_matches_are_greedy_per_line(spark):
    head = '<link rel="stylesheet" href="a.css"/> x <br/>\n<link rel=\'stylesheet\' href="b.css"/>'
    rows = [page(0, "http://a.nl/", head + "<body>")]
    got = crawl.with_stylesheets(records(spark, rows)).collect()[0].stylesheets
    assert got == ['<link rel="stylesheet" href="a.css"/> x <br/>', "<link rel='stylesheet' href=\"b.css\"/>"]


def test_sites_count_hosts_once_and_threshold(spark):
    rows = [page(i, f"http://www.a.nl/p{i}", '<link rel="stylesheet" href="bootstrap.css"/>') for i in range(5)]
    rows += [page(10 + i, f"http://h{i}.de/", "<p>plain</p>") for i in range(3)]
    rows += [page(20, "http://h0.de/again", '<link rel="stylesheet" href="bootstrap.min.css"/>')]
    rows += [page(30 + i, f"http://x{i}.fr/", "<p/>") for i in range(2)]
    rows.append(dict(rows[0]))  # an exact copy of a record
    df = records(spark, rows)
    dim = spark.createDataFrame([("nl", "Nether\\lands"), ("de", "Germany"), ("fr", "France")],
                                "tld string, country string")
    got = {r.tld: r for r in crawl.framework_adoption(df, dim, min_sites=2).collect()}
    assert set(got) == {"de", "fr"}
    assert (got["de"].sites, got["de"].framework_sites, got["de"].ratio) == (3, 1, 1 / 3)
    assert (got["fr"].framework_sites, got["fr"].ratio) == (0, 0.0)
    nl = crawl.framework_adoption(df, dim, min_sites=1).where("tld = 'nl'").collect()[0]
    assert (nl.country, nl.sites, nl.framework_sites) == ("Netherlands", 1, 1)
    assert crawl.framework_adoption(df, dim, min_sites=4).count() == 0


def test_by_country_adds_suffixes(spark):
    rows = [page(i, f"http://s{i}.uk/", '<link rel="stylesheet" href="bootstrap.css"/>') for i in range(2)]
    rows += [page(10 + i, f"http://t{i}.gb/", "<p/>") for i in range(3)]
    dim = spark.createDataFrame([("uk", "United Kingdom"), ("gb", "United Kingdom")], "tld string, country string")
    got = crawl.framework_adoption_by_country(records(spark, rows), dim, min_sites=5).collect()
    assert [(r.country, r.tlds, r.framework_sites, r.sites) for r in got] == [
        ("United Kingdom", ["gb", "uk"], 2, 5)]


def test_report_lines_use_java_double_text(spark):
    df = spark.createDataFrame([(1, "nl", "India", 0.08475), (2, "cn", "China", 0.00089), (3, "x", "Y", 0.0)],
                               "rank int, tld string, country string, ratio double")
    assert [r.line for r in crawl.report_lines(df).orderBy("rank").collect()] == [
        "India \t 0.08475", "China \t 8.9E-4", "Y \t 0.0"]


def test_report_written_in_rank_order(spark, sf001, tmp_path):
    out = str(tmp_path / "adoption")
    crawl_jobs.framework_adoption(spark, sf001, min_sites=5, out_dir=out)
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    ranked = crawl.report_lines(crawl.rank_by_ratio(spark.read.parquet(f"{out}/adoption"))).orderBy("rank")
    assert lines == [r.line for r in ranked.collect()] and lines


def _b32(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _python_records(spark, tables_dir):
    rows = read_table(spark, tables_dir, "crawl_records").collect()
    seen = {}
    for r in rows:
        seen.setdefault((r.file, r.record_offset), r)
    return list(seen.values())


def test_digest_audit_matches_hashlib(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        expect = Counter()
        for r in _python_records(spark, tables_dir):
            payload = bytes(r.payload)
            block = (r.http_header or "").encode("utf-8") + payload
            expect[(r.file, "records")] += 1
            expect[(r.file, "block")] += r.block_digest is not None and r.block_digest != _b32(block)
            expect[(r.file, "payload")] += r.payload_digest is not None and r.payload_digest != _b32(payload)
            expect[(r.file, "undeclared")] += r.block_digest is None
        got = crawl_jobs.warc_digest_audit(spark, tables_dir).collect()
        for g in got:
            assert (g.records, g.block_mismatch, g.payload_mismatch, g.undeclared) == (
                expect[(g.file, "records")], expect[(g.file, "block")],
                expect[(g.file, "payload")], expect[(g.file, "undeclared")])
        assert sum(g.block_mismatch + g.payload_mismatch for g in got) > 0


def test_ingest_errors_match_python(spark, odd, tmp_path):
    bad = re.compile(r"[^A-Za-z0-9._~:/?#\[\]@!$&'()*+,;=%-]")

    def error(r):
        payload = bytes(r.payload)
        block = (r.http_header or "").encode("utf-8") + payload
        if r.block_digest is not None and r.block_digest != _b32(block):
            return "block_digest"
        if r.payload_digest is not None and r.payload_digest != _b32(payload):
            return "payload_digest"
        if r.http_header is not None and len(r.http_header.encode("utf-8")) > 32768:
            return "http_header_size"
        if r.url is not None and bad.search(r.url):
            return "uri"
        return None

    expect = {(r.file, r.record_offset): error(r) for r in _python_records(spark, odd)}
    out = str(tmp_path / "ingest")
    got = {(r.file, r.record_offset): r.error for r in crawl_jobs.crawl_record_ingest(spark, odd, out).collect()}
    assert got == expect
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == sum(e is not None for e in expect.values()) > 0
    crawl_jobs.crawl_record_ingest(spark, odd, out)
    assert spark.read.parquet(f"{out}/records").count() == len(expect)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_html_pages_and_head_match_python_decoding(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    dim = {r.tld for r in read_table(spark, tables_dir, "tld_countries").collect()}
    pages, heads = {}, {}
    for r in _python_records(spark, tables_dir):
        if r.content_type is None or "text/html" not in r.content_type:
            continue
        html = bytes(r.payload).decode("utf-8", "replace")
        heads[(r.file, r.record_offset)] = html.split("<body", 1)[0]
        parts = r.url.split("/") if r.url else []
        if len(parts) >= 3 and parts[2].rstrip(".").split(".")[-1] in dim:
            pages[(r.file, r.record_offset)] = (r.url, html)
    got = {(r.file, r.record_offset): (r.url, r.html) for r in crawl_jobs.html_pages(spark, tables_dir).collect()}
    assert got == pages
    got_heads = {(r.file, r.record_offset): r.head for r in crawl_jobs.with_html_head(spark, tables_dir).collect()}
    assert got_heads == heads


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_word_count_matches_python(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    dim = {r.tld for r in read_table(spark, tables_dir, "tld_countries").collect()}
    expect = Counter()
    for r in _python_records(spark, tables_dir):
        if r.content_type is None or "text/html" not in r.content_type or r.url is None:
            continue
        parts = r.url.split("/")
        if len(parts) < 3:
            continue
        tld = parts[2].rstrip(".").split(".")[-1]
        if tld in dim:
            for w in re.split("[ \t\n\r\f]+", bytes(r.payload).decode("utf-8", "replace")):
                if w:
                    expect[(tld, w)] += 1
    out = str(tmp_path / "pwc")
    got = {(r.tld, r.word): r.n for r in crawl_jobs.page_word_count(spark, tables_dir, out).collect()}
    assert got == dict(expect)
    assert spark.read.text(f"{out}/lines").count() == len(expect)


def test_approx_sites_within_five_percent(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        exact = {r.tld: r.sites for r in crawl_jobs.sites_per_tld(spark, tables_dir).collect()}
        approx = {r.tld: r.sites_estimate for r in crawl_jobs.sites_per_tld_approx(spark, tables_dir).collect()}
        assert set(approx) == set(exact)
        assert all(abs(approx[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_flagship_plan_scans_once_and_broadcasts_dimension(spark, sf001):
    df = crawl_jobs.rank_by_ratio(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("crawl_records") == 1
    assert "BroadcastHashJoin" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "crawl_records" in line][0]
    assert "payload" in scan and "http_header" not in scan


def _java_shortest(x: float) -> str:
    """Shortest round-trip decimal of ``x`` in Java's Double.toString layout."""
    from decimal import Decimal

    if x == 0:
        return "0.0"
    _, digit_tuple, exp = Decimal(repr(x)).as_tuple()
    all_digits = "".join(map(str, digit_tuple))
    point = len(all_digits) + exp
    digits = all_digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return "0." + "0" * (-point) + digits
        if point >= len(digits):
            return digits + "0" * (point - len(digits)) + ".0"
        return digits[:point] + "." + digits[point:]
    return digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)


def test_ratio_text_is_shortest_round_trip(spark):
    ratios = sorted({p / q for q in range(1, 160) for p in range(q + 1)})
    df = spark.createDataFrame([(i + 1, "x", "C", v) for i, v in enumerate(ratios)],
                               "rank int, tld string, country string, ratio double")
    got = {r.rank: r.line for r in crawl.report_lines(df).collect()}
    assert all(got[i + 1] == "C \t " + _java_shortest(v) for i, v in enumerate(ratios))


def test_stylesheets_match_python_regex(spark, sf001, odd):
    # Java's '.' stops at \n, \r, U+0085, U+2028 and U+2029
    pattern = re.compile("<link rel=('stylesheet'|\"stylesheet\")[^\n\r\u0085\u2028\u2029]*/>")
    for tables_dir in (sf001, odd):
        expect = {}
        for r in _python_records(spark, tables_dir):
            if r.content_type is not None and "text/html" in r.content_type:
                head = bytes(r.payload).decode("utf-8", "replace").split("<body", 1)[0]
                expect[(r.file, r.record_offset)] = [m.group(0) for m in pattern.finditer(head)]
        got = {(r.file, r.record_offset): r.stylesheets for r in crawl_jobs.with_stylesheets(spark, tables_dir).collect()}
        assert got == expect
        assert any(expect.values())


def test_adoption_by_day_uses_utc_days(spark):
    import datetime as dt

    def at(i, url, html, when):
        r = page(i, url, html)
        r["warc_date"] = when
        return r
    rows = [at(0, "http://a.nl/", '<link rel="stylesheet" href="bootstrap.css"/>', dt.datetime(2026, 2, 6, 23, 30)),
            at(1, "http://a.nl/x", "<p/>", dt.datetime(2026, 2, 7, 0, 30)),
            at(2, "http://b.nl/", "<p/>", dt.datetime(2026, 2, 7, 1, 0))]
    dim = spark.createDataFrame([("nl", "Netherlands")], "tld string, country string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = records(spark, rows)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((str(r.day), r.framework_sites, r.sites) for r in crawl.adoption_by_day(df, dim).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2026-02-06", 1, 1), ("2026-02-07", 0, 2)]


def test_head_cut_on_bytes_equals_cut_on_text(spark):
    # made-up payloads with invalid UTF-8 next to the body tag
    payloads = [b"<head>\xe9\xff</head><body>x", b"\xe2\x82<body>\xe2\x82", b"caf\xc3\xa9<BODY>no cut",
                b"\xf0\x9f\x98<body", b"", b"<body><body>", b"\xc3<body>"]
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "p binary")
    got = [r.h for r in df.select(web.payload_head("p").alias("h")).collect()]
    assert got == [p.decode("utf-8", "replace").split("<body", 1)[0] for p in payloads]


def test_normalized_hosts_merge_spellings(spark):
    urls = ["http://A.NL:8080/x", "http://u@a.nl./y", "http://a.nl?q=1", "http://www.a.nl/", "http://a.nl?mail=x@b.com", "dns:a.nl"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.h for r in df.select(web.normalized_host_of("u").alias("h")).collect()]
    assert got == ["a.nl", "a.nl", "a.nl", "www.a.nl", "a.nl", None]
    rows = [page(i, u, "<p/>") for i, u in enumerate(["http://A.nl/x", "http://a.nl/", "http://www.a.nl/"])]
    dim = spark.createDataFrame([("nl", "Netherlands")], "tld string, country string")
    as_written = crawl.framework_adoption(records(spark, rows), dim, min_sites=1).collect()
    normalized = crawl.framework_adoption(records(spark, rows), dim, min_sites=1, normalize=True).collect()
    assert [(r.tld, r.sites) for r in as_written] == [("nl", 3)]
    assert [(r.tld, r.sites) for r in normalized] == [("nl", 2)]  # a.nl and www.a.nl


def test_punycode_hosts_find_their_country_when_normalized(spark):
    rows = [page(i, u, "<p/>") for i, u in enumerate(["http://пример.рф/", "http://XN--E1AFMKFD.xn--p1ai/x", "http://a.xn--p1ai/"])]
    dim = spark.createDataFrame([("рф", "Russia")], "tld string, country string")
    as_written = crawl.framework_adoption(records(spark, rows), dim, min_sites=1).collect()
    normalized = crawl.framework_adoption(records(spark, rows), dim, min_sites=1, normalize=True).collect()
    assert [(r.tld, r.sites) for r in as_written] == [("рф", 1)]
    assert [(r.tld, r.country, r.sites) for r in normalized] == [("рф", "Russia", 2)]


def test_labels_that_are_no_punycode_stay():
    for label in ["xn--", "xn---a", "xn--é", "xn--99999999", "plain", ""]:
        assert decode_label(label) == label
    assert decode_label("xn--p1ai") == "рф" and encode_label("рф") == "xn--p1ai" and encode_label("nl") == "nl"


def test_canonical_sites_merge_spellings(spark, tmp_path):
    urls = ["http://A.NL", "http://a.nl.:8080/x", "http://a.nl?m=x@b.com", "http://a.nl/y", "http://u@v@a.nl/",
            "http://пример.рф/", "http://xn--e1afmkfd.xn--p1ai/", "http:///none", "http://./", "dns:a.nl", None]
    rows = [page(i, u, '<link rel="stylesheet" href="bootstrap.css"/>' if i == 1 else "<p/>") for i, u in enumerate(urls)]
    records(spark, rows + rows[:2]).write.parquet(str(tmp_path / "crawl_records.parquet"))
    spark.createDataFrame([("nl", "Nether\\lands")], "tld string, country string").write.parquet(str(tmp_path / "tld_countries.parquet"))
    got = {r.site: tuple(r)[1:] for r in canonical_sites(spark, str(tmp_path)).collect()}
    assert got == {"a.nl": ("nl", "Netherlands", 5, 5, True), "пример.рф": ("рф", "", 2, 2, False)}


def test_copies_are_dropped_in_one_read_without_a_shuffle_of_pages(spark, tmp_path):
    rows = [page(i, f"http://s{i}.nl/", f"<p>{i}</p>") for i in range(20)]
    records(spark, rows + rows[:7] + rows[:3]).repartition(4).write.parquet(str(tmp_path / "crawl_records.parquet"))
    kept = crawl.drop_copies(read_table(spark, str(tmp_path), "crawl_records"))
    assert sorted(r.record_offset for r in kept.collect()) == list(range(20))
    plan = kept.select("*")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("payload" in scan for scan in scans) == 1 and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("max_bitmaps", [1, 3, 1000])
def test_a_table_listed_twice_in_full(spark, tmp_path, monkeypatch, max_bitmaps):
    """Copies in many files and blocks, dropped in as many passes as the bound on broadcasts asks for."""
    monkeypatch.setattr(places, "BITMAP_ROWS", 16)
    rows = [page(i, f"http://s{i}.nl/", f"<p>{i}</p>") for i in range(150)]
    once = records(spark, rows).repartition(3)
    path = str(tmp_path / "crawl_records.parquet")
    once.write.parquet(path)
    once.union(records(spark, rows[:9])).repartition(2).write.mode("append").parquet(path)
    table = read_table(spark, str(tmp_path), "crawl_records")
    kept = crawl.drop_copies(table, max_bitmaps)
    assert kept.schema == table.schema
    assert sorted((r.record_offset, r.url) for r in kept.collect()) == sorted((r.record_offset, r.url) for r in once.collect())
