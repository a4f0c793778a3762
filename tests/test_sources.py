"""Archive, SequenceFile, CSV and text sources, and the sinks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from quarry.operators import crawl
from quarry.plans import text as text_jobs
from quarry.sources import files, warc
from quarry.sources.sinks import write_ordered_lines


def record(kind: str, body: bytes, url: str | None = "http://a.nl/", http: bytes | None = None,
           extra: str = "") -> bytes:
    """A WARC record; ``http`` is the HTTP header (ending in CRLF) before the body."""
    block = (http + b"\r\n" + body) if http is not None else body
    ct = "application/http; msgtype=response" if http is not None else "application/warc-fields"
    head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{len(body)}>\r\n"
            f"WARC-Date: 2026-02-06T01:02:03Z\r\n" + (f"WARC-Target-URI: {url}\r\n" if url else "")
            + extra + f"Content-Type: {ct}\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


HTML_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n"
# A made-up payload that itself holds the text of a WARC header (and a byte that
# is not UTF-8), to show framing uses Content-Length.
TRICKY = b"<html>WARC/1.0\r\nWARC-Type: response\r\n\r\ncaf\xe9</html>"


def test_warc_plain_and_gzip(spark, tmp_path):
    recs = [record("warcinfo", b"software: test\r\n", url=None),
            record("response", TRICKY, http=HTML_HTTP),
            record("request", b"", url="http://a.nl/ x", http=b"GET / HTTP/1.1\r\n"),
            record("metadata", b"outlink: x\n")]
    plain = tmp_path / "a.warc"
    plain.write_bytes(b"".join(recs))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in recs))
    df = warc.warc_scan(spark, str(tmp_path / "*.warc*"))
    assert df.rdd.getNumPartitions() == 2
    rows = sorted(df.collect(), key=lambda r: (r.file, r.record_offset))
    assert len(rows) == 8
    a = [r for r in rows if r.file.endswith("a.warc")]
    assert [r.warc_type for r in a] == ["warcinfo", "response", "request", "metadata"]
    assert a[0].record_offset == 0 and a[1].record_offset == len(recs[0])
    resp = a[1]
    assert resp.payload == TRICKY and resp.http_status == 200
    assert resp.content_type == "text/html; charset=ISO-8859-1" and resp.http_header == HTML_HTTP.decode()
    assert a[2].error == "uri" and a[0].content_type is None and a[0].url is None
    gz = [r for r in rows if r.file.endswith(".gz")]
    assert [(r.record_offset, r.payload) for r in gz] == [(r.record_offset, r.payload) for r in a]


def test_warc_truncated_and_empty(spark, tmp_path):
    # a made-up archive whose second record is cut short, and an empty file
    whole = record("response", b"0123456789", http=b"HTTP/1.1 200 OK\r\n")
    (tmp_path / "t.warc").write_bytes(whole + whole[:-20])
    (tmp_path / "e.warc").write_bytes(b"")
    rows = warc.warc_scan(spark, str(tmp_path / "*.warc")).collect()
    assert sorted(r.error or "" for r in rows) == ["", "truncated"]


def test_warc_without_payload_option(spark, tmp_path):
    (tmp_path / "p.warc").write_bytes(record("response", b"<p>x</p>", http=HTML_HTTP))
    row = warc.warc_scan(spark, str(tmp_path / "p.warc"), include_payload=False).collect()[0]
    assert row.payload is None and row.payload_length == 8


def test_sequencefile_records_once_across_splits(spark, tmp_path):
    recs = [record("response", f"<p>{i}</p>".encode() * (i + 1), url=f"http://s{i}.nl/", http=HTML_HTTP)
            for i in range(200)]
    path = str(tmp_path / "seq")
    spark.sparkContext.parallelize([(i * 1000, r.decode()) for i, r in enumerate(recs)], 2).saveAsSequenceFile(path)
    df = warc.read_sequencefiles(spark, path, min_splits=16)
    assert df.rdd.getNumPartitions() > 2  # more splits than files: some file is split
    rows = df.collect()
    assert sorted(r.record_offset for r in rows) == [i * 1000 for i in range(200)]
    assert all(r.error is None for r in rows)
    assert {r.url for r in rows} == {f"http://s{i}.nl/" for i in range(200)}


def test_address_csv_round_trip(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/addresses.parquet")
    path = str(tmp_path / "addr_csv")
    (table.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = files.address_export(spark, path)

    def rows(df):  # CSV keeps no difference between an empty value and NULL
        return sorted((tuple(None if v == "" else v for v in r) for r in df.collect()), key=repr)
    assert rows(back) == rows(table)
    assert all(t == "string" for c, t in back.dtypes if c != "adres_id")


def test_text_folder_word_count(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_text("to be or\nnot to be\n")
    (folder / "b.txt").write_text("be\n\n")
    got = {r.word: r.n for r in text_jobs.word_count_files(spark, str(folder), str(tmp_path / "out")).collect()}
    assert got == {"to": 2, "be": 3, "or": 1, "not": 1}


def test_ordered_lines_sink(spark, tmp_path):
    df = spark.createDataFrame([(i, f"line {i}") for i in range(50, 0, -1)], "rank int, line string").repartition(7)
    path = str(tmp_path / "lines")
    write_ordered_lines(df, path)
    write_ordered_lines(df, path)
    assert [r.value for r in spark.read.text(path).collect()] == [f"line {i}" for i in range(1, 51)]


def test_expand_lists_local_and_uri_globs(tmp_path):
    (tmp_path / "x").mkdir()
    for name in ("a.warc.gz", "b.warc.gz", "c.txt", "x/d.warc.gz"):
        (tmp_path / name).write_bytes(b"")
    local = warc.expand(str(tmp_path / "*.warc.gz"))
    assert [p.rsplit("/", 1)[1] for p in local] == ["a.warc.gz", "b.warc.gz"]
    uris = warc.expand(f"file://{tmp_path}/*.warc.gz")
    assert [p.rsplit("/", 1)[1] for p in uris] == ["a.warc.gz", "b.warc.gz"]
    listed = warc.expand_uri(f"file://{tmp_path}/*.warc.gz")
    assert [p.rsplit("/", 1)[1] for p in listed] == ["a.warc.gz", "b.warc.gz", "d.warc.gz"]  # '*' spans folders
    assert all(p.startswith("file://") for p in listed)


def test_sequencefile_bytes_values_keep_every_byte(spark, tmp_path):
    recs = [record("response", b"caf\xe9 " * (i + 1), url=f"http://s{i}.nl/", http=HTML_HTTP) for i in range(20)]
    path = str(tmp_path / "seqb")
    spark.sparkContext.parallelize([(i, bytearray(r)) for i, r in enumerate(recs)], 2).saveAsSequenceFile(path)
    rows = sorted(warc.read_sequencefiles(spark, path, min_splits=4).collect(), key=lambda r: r.record_offset)
    assert [bytes(r.payload) for r in rows] == [b"caf\xe9 " * (i + 1) for i in range(20)]
    assert all(r.error is None for r in rows)


def test_warc_header_limits_are_options(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX-Pad: " + b"a" * 100 + b"\r\n"
    (tmp_path / "l.warc").write_bytes(record("response", b"<p/>", http=http))
    path = str(tmp_path / "l.warc")
    assert warc.warc_scan(spark, path).collect()[0].error is None
    assert warc.warc_scan(spark, path, http_header_max_bytes=64).collect()[0].error == "http_header_size"
    assert warc.warc_scan(spark, path, warc_header_max_bytes=64).collect()[0].error == "warc_header_size"


@pytest.mark.parametrize("length", ["", "Content-Length: many\r\n", "Content-Length: -1\r\n"])
def test_records_after_a_bad_length_are_returned(length):
    """The damaged record is made up for the test."""
    whole = "WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    broken = f"WARC/1.0\r\nWARC-Type: metadata\r\n{length}\r\nsome text\r\n\r\n"
    rows = list(warc.iter_records(io.BytesIO((whole + broken + whole + whole).encode()), "f"))
    assert [r[-1] for r in rows] == [None, "content_length", None, None]
    assert rows[2][1] == len(whole + broken)


def test_csv_keeps_commas_and_doubled_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,title,year\n1,"Beeld ""De, Vrouw""",1973\n2,plain,1980\n')
    for rows in (files.csv_scan(spark, str(tmp_path)), files.csv_scan_inferred(spark, str(tmp_path))):
        assert [(r.title, str(r.year)) for r in rows.orderBy("id").collect()] == [('Beeld "De, Vrouw"', "1973"), ("plain", "1980")]


def test_sequencefiles_with_equal_offsets_keep_all_records(spark, tmp_path):
    for name in ("one", "two"):
        value = record("response", b"<p/>", url=f"http://{name}.nl/", http=HTML_HTTP).decode()
        spark.sparkContext.parallelize([(0, value)], 1).saveAsSequenceFile(str(tmp_path / name))
    df = warc.read_sequencefiles(spark, f"{tmp_path}/*")
    assert {r.host for r in crawl.with_host(df).collect()} == {"one.nl", "two.nl"}
    assert {r.file.split("/")[-2] for r in df.collect()} == {"one", "two"}


def test_digests_are_checked_on_the_raw_block(spark, tmp_path):
    """One record declares the digest of its block, header byte outside UTF-8 included, and one a wrong digest."""
    http = HTML_HTTP + b"X-Town: caf\xe9\r\n"

    def digest(data):
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    good = f"WARC-Block-Digest: {digest(http + b'\r\n<p/>')}\r\nWARC-Payload-Digest: {digest(b'<p/>')}\r\n"
    bad = f"WARC-Block-Digest: {digest(b'other')}\r\n"
    (tmp_path / "d.warc").write_bytes(b"".join(record("response", b"<p/>", http=http, extra=e) for e in (good, bad)))
    row = crawl.warc_digest_audit(warc.warc_scan(spark, str(tmp_path / "d.warc"))).collect()[0]
    assert (row.records, row.block_mismatch, row.payload_mismatch, row.undeclared) == (2, 1, 0, 0)


def test_large_records_end_a_batch(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 100)
    (tmp_path / "b.warc").write_bytes(record("metadata", b"x" * 60) * 5)
    reader = warc.WarcReader({"path": str(tmp_path / "b.warc")})
    assert [b.num_rows for b in reader.read(reader.partitions()[0])] == [2, 2, 1]


def test_pattern_without_files_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="no archive file matches"):
        warc.warc_scan(spark, str(tmp_path / "*.warc")).collect()
