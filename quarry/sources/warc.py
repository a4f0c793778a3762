"""Crawl archives (WARC, WAT, WET; plain or gzip) as record tables.

``spark.read.format("warc").load(glob)`` (after :func:`register`) plans one
task per archive file: WARC files are not splittable, and a gzip archive is a
series of members that can only be read from the start. Each task streams its
file and yields records in Arrow batches of bounded size, so memory stays
flat however large the archive. Records are framed by their
``Content-Length`` (never by searching for ``WARC/1.0``, which may occur in a
payload). ``record_offset`` is the record's offset in the decompressed
stream.

The output has the columns of the crawl record table plus ``error``: NULL
for a well-formed record, else the first broken reader limit
('warc_header_size', 'http_header_size', 'uri'), 'content_length',
'truncated' or 'damaged'; and ``block_sha1``, the digest of the record's block as it is in
the archive, to compare with the declared ``block_digest``. (The block can't be
rebuilt from ``http_header`` and ``payload``: the blank line between them is
left out, and header bytes that aren't UTF-8 are replaced.)

A gzip archive that is cut short, damaged in the middle or followed by stray
bytes gives every record that can be read, and for each damaged place one row
with an ``error``: the record it lies in, as far as that can be read, or a row
without any record. Reading goes on at the next member that starts a record.
(A member's checksum comes last: where many records share one member, altered
bytes that can still be decompressed show only in their records' digests.)

SequenceFiles holding one record per ``Text`` value are read with
:func:`read_sequencefiles`; Hadoop splits them at sync marks, so each record
is read once even when a file spans several splits.
"""

from __future__ import annotations

import base64
import glob as _glob
import hashlib
import io
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quarry.functions.web import URI_BAD_CHAR
from quarry.session import local_path
from quarry.sources.gzip_members import GzipMembers

WARC_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("record_offset", T.LongType()),
    T.StructField("warc_type", T.StringType()), T.StructField("record_id", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("warc_date", T.TimestampType()),
    T.StructField("ip_address", T.StringType()), T.StructField("content_type", T.StringType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("payload_length", T.LongType()),
    T.StructField("http_header", T.StringType()), T.StructField("payload", T.BinaryType()),
    T.StructField("block_digest", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("block_sha1", T.StringType()), T.StructField("error", T.StringType()),
])

# Reader limits: WARC header and HTTP header sizes in bytes.
WARC_HEADER_MAX_BYTES = 8_192
HTTP_HEADER_MAX_BYTES = 32_768
_URI_BAD = re.compile(URI_BAD_CHAR)
_RECORD_START = re.compile(rb"WARC/\d+\.\d+\s*$")
# Arrow batches end at whichever comes first.
BATCH_ROWS, BATCH_BYTES = 512, 32 << 20


def _parse_date(text: str | None) -> datetime | None:
    if not text:
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def _split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP header (through the CRLF ending its last line) and body of a block."""
    end = block.find(b"\r\n\r\n")
    if end < 0:
        return None, block
    return block[:end + 2], block[end + 4:]


def _http_fields(header: bytes) -> tuple[int | None, str | None]:
    lines = header.split(b"\r\n")
    status = None
    first = lines[0].split(b" ")
    if len(first) >= 2 and first[0].startswith(b"HTTP/") and first[1].isdigit():
        status = int(first[1])
    content_type = None
    for line in lines[1:]:
        name, sep, value = line.partition(b":")
        if sep and name.strip().lower() == b"content-type":
            content_type = value.strip().decode("latin-1")
            break
    return status, content_type


def record_row(file: str, offset: int, headers: dict[str, str], block: bytes,
               warc_header_bytes: int, include_payload: bool = True, error: str | None = None,
               limits: tuple[int, int] = (WARC_HEADER_MAX_BYTES, HTTP_HEADER_MAX_BYTES), digest: bool = True) -> tuple:
    """One output row from a parsed WARC header and its content block.

    ``limits`` are the largest WARC header and HTTP header, in bytes, that
    count as well formed.
    """
    warc_max, http_max = limits
    warc_content_type = headers.get("content-type", "")
    http_header = status = content_type = None
    payload = block
    if warc_content_type.startswith("application/http"):
        raw_header, payload = _split_http(block)
        if raw_header is not None:
            status, content_type = _http_fields(raw_header)
            http_header = raw_header.decode("utf-8", "replace")
            if error is None and len(raw_header) > http_max:
                error = "http_header_size"
    url = headers.get("warc-target-uri")
    if error is None and warc_header_bytes > warc_max:
        error = "warc_header_size"
    if error is None and url is not None and _URI_BAD.search(url):
        error = "uri"
    return (file, offset, headers.get("warc-type"), headers.get("warc-record-id"), url,
            _parse_date(headers.get("warc-date")), headers.get("warc-ip-address"), content_type,
            status, len(payload), http_header, payload if include_payload else None,
            headers.get("warc-block-digest"), headers.get("warc-payload-digest"),
            "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode() if digest else None, error)


def iter_records(stream, file: str, include_payload: bool = True,
                 limits: tuple[int, int] = (WARC_HEADER_MAX_BYTES, HTTP_HEADER_MAX_BYTES),
                 digest: bool = True, offset: int = 0):
    """Yield one row per record of a decompressed WARC byte stream, which starts at ``offset``.

    A record without a usable ``Content-Length`` is returned empty and flagged, and
    reading goes on at the next line that starts a record.
    """
    lost = False
    while True:
        line = stream.readline()
        if lost and line and not _RECORD_START.match(line):
            offset += len(line)
            continue
        lost = False
        if not line:
            return
        if line in (b"\r\n", b"\n"):
            offset += len(line)
            continue
        start = offset
        offset += len(line)
        headers: dict[str, str] = {}
        header_bytes = len(line)
        while True:
            h = stream.readline()
            if not h:
                yield record_row(file, start, headers, b"", header_bytes, include_payload, "truncated", limits, digest)
                return
            offset += len(h)
            header_bytes += len(h)
            if h in (b"\r\n", b"\n"):
                break
            name, _, value = h.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        try:
            length = int(headers.get("content-length", ""))
            if length < 0:
                raise ValueError(length)
        except ValueError:
            yield record_row(file, start, headers, b"", header_bytes, include_payload, "content_length", limits, digest)
            lost = True
            continue
        block = stream.read(length)
        offset += len(block)
        if len(block) < length:
            yield record_row(file, start, headers, block, header_bytes, include_payload, "truncated", limits, digest)
            return
        yield record_row(file, start, headers, block, header_bytes, include_payload, None, limits, digest)


def parse_single(data: bytes, file: str, offset: int) -> tuple:
    """One row from bytes holding exactly one record (a SequenceFile value).

    The block is everything after the header, less the closing blank lines;
    when its size disagrees with ``Content-Length`` (bytes replaced on the
    way in), ``error`` is 'content_length'.
    """
    stream = io.BytesIO(data)
    first = stream.readline()
    headers: dict[str, str] = {}
    header_bytes = len(first)
    while True:
        h = stream.readline()
        header_bytes += len(h)
        if not h or h in (b"\r\n", b"\n"):
            break
        name, _, value = h.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    block = stream.read()
    if block.endswith(b"\r\n\r\n"):
        block = block[:-4]
    error = None if headers.get("content-length") == str(len(block)) else "content_length"
    return record_row(file, offset, headers, block, header_bytes, True, error)


def open_archive(path: str):
    """A decompressed byte stream of a local or remote (URI) archive file."""
    if "://" in path and not path.startswith("file:"):
        import pyarrow.fs as pafs
        fs, inner = pafs.FileSystem.from_uri(path)
        raw = io.BufferedReader(fs.open_input_file(inner))
    else:
        raw = open(local_path(path), "rb")
    head = raw.read(5)
    raw.seek(0)
    packed = head[:2] == b"\x1f\x8b" or path.endswith(".gz") and head != b"WARC/"  # its very first bytes may be damaged
    return GzipMembers(raw) if packed else raw


def archive_records(path: str, include_payload: bool = True,
                    limits: tuple[int, int] = (WARC_HEADER_MAX_BYTES, HTTP_HEADER_MAX_BYTES), digest: bool = True):
    """Yield one row per record of an archive file, and one flagged row per damaged place."""
    with open_archive(path) as stream:
        while True:
            held: list[tuple] = []  # the latest two rows
            for row in iter_records(stream, path, include_payload, limits, digest, stream.tell()):
                held.append(row)
                if len(held) > 2:
                    yield held.pop(0)
            if not getattr(stream, "damaged", False):
                yield from held
                return
            hit = [row for row in held if row[1] >= stream.began]  # from the damaged member
            yield from held[:len(held) - len(hit)]
            if not hit:
                hit = [record_row(path, stream.tell(), {}, b"", 0, include_payload, None, limits, digest)]
            elif len(hit) == 2 and hit[1][2:4] == (None, None):  # no record, but what the one before it should have held
                hit.pop()
            yield from hit[:-1]
            yield (*hit[-1][:-1], hit[-1][-1] or "damaged")
            if not stream.resume(b"WARC/"):
                return


def expand_uri(pattern: str) -> list[str]:
    """Files matching a URI glob, listed through pyarrow's file systems, sorted.

    The folder before the first wildcard is listed recursively and each
    file's URI is matched against the whole pattern.
    """
    import fnmatch

    import pyarrow.fs as pafs

    first_wild = min((i for i, ch in enumerate(pattern) if ch in "*?["), default=len(pattern))
    base_uri = pattern[:first_wild].rsplit("/", 1)[0]
    fs, base = pafs.FileSystem.from_uri(base_uri)
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
    uris = (base_uri + i.path[len(base):] for i in infos if i.type == pafs.FileType.File)
    return sorted(u for u in uris if fnmatch.fnmatchcase(u, pattern))


def expand(pattern: str) -> list[str]:
    """Files matching a local glob or a remote URI glob, sorted."""
    if "://" in pattern and not pattern.startswith("file:"):
        return expand_uri(pattern)
    return sorted(p for p in _glob.glob(local_path(pattern), recursive=True)
                  if not p.endswith((".crc", "_SUCCESS")))


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.pattern = options.get("path", "")
        self.include_payload = options.get("include_payload", "true").lower() != "false"
        self.include_digest = options.get("include_digest", "true").lower() != "false"
        self.limits = (int(options.get("warc_header_max_bytes", WARC_HEADER_MAX_BYTES)),
                       int(options.get("http_header_max_bytes", HTTP_HEADER_MAX_BYTES)))

    def partitions(self):
        files = expand(self.pattern)
        if not files:
            raise FileNotFoundError(f"no archive file matches {self.pattern!r}")
        return [_FilePartition(p) for p in files]

    def read(self, partition):
        import pyarrow as pa

        arrow_schema = pa.schema([
            ("file", pa.string()), ("record_offset", pa.int64()), ("warc_type", pa.string()),
            ("record_id", pa.string()), ("url", pa.string()), ("warc_date", pa.timestamp("us", tz="UTC")),
            ("ip_address", pa.string()), ("content_type", pa.string()), ("http_status", pa.int32()),
            ("payload_length", pa.int64()), ("http_header", pa.string()), ("payload", pa.binary()),
            ("block_digest", pa.string()), ("payload_digest", pa.string()), ("block_sha1", pa.string()),
            ("error", pa.string()),
        ])

        def batch(rows: list[tuple]):
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(col, type=field.type) for col, field in zip(columns, arrow_schema)],
                schema=arrow_schema)

        rows: list[tuple] = []
        size = 0
        for row in archive_records(partition.path, self.include_payload, self.limits, self.include_digest):
            rows.append(row)
            size += row[9]  # payload_length
            if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)


class WarcDataSource(DataSource):
    """``format("warc")``: options ``path`` (a glob), ``include_payload``,
    ``include_digest`` (false saves hashing every block), and the limits
    ``warc_header_max_bytes`` (default 8192) and ``http_header_max_bytes`` (default 32768) beyond which a record's ``error`` is set."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self):
        return WARC_SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and make this package importable on executors."""
    from quarry.session import ship_package
    ship_package(spark)
    spark.dataSource.register(WarcDataSource)


def warc_scan(spark: SparkSession, pattern: str, include_payload: bool = True,
              warc_header_max_bytes: int = WARC_HEADER_MAX_BYTES,
              http_header_max_bytes: int = HTTP_HEADER_MAX_BYTES, include_digest: bool = True) -> DataFrame:
    """Records of every archive file matching ``pattern``, one task per file."""
    register(spark)
    return (spark.read.format("warc").option("include_payload", str(include_payload).lower())
            .option("include_digest", str(include_digest).lower())
            .option("warc_header_max_bytes", warc_header_max_bytes)
            .option("http_header_max_bytes", http_header_max_bytes)
            .load(pattern))


def read_sequencefiles(spark: SparkSession, path: str, min_splits: int | None = None) -> DataFrame:
    """Records stored one per value in SequenceFiles keyed by offset.

    Key and value classes are read from the file header (``LongWritable`` or
    ``IntWritable`` keys; ``Text`` or ``BytesWritable`` values); the key is
    the record's offset and ``file`` the SequenceFile that holds it. A ``Text``
    value arrives as a Python string, so payload bytes that were not valid
    UTF-8 are already replaced and such records are flagged 'content_length';
    ``BytesWritable`` values keep every byte.
    """
    from quarry.session import ship_package
    ship_package(spark)
    sc = spark.sparkContext
    pairs = sc.sequenceFile(path, minSplits=min_splits or sc.defaultMinPartitions)

    def parse(pair):
        key, value = pair
        return parse_single(value.encode("utf-8") if isinstance(value, str) else bytes(value), "", int(key))

    records = spark.createDataFrame(pairs.map(parse), WARC_SCHEMA, verifySchema=False)
    return records.withColumn("file", F.input_file_name()).select(WARC_SCHEMA.names)
