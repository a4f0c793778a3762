"""Shared fixtures: a local Spark session, the test-table folders, and a
comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = ["crawl_records", "tld_countries", "addresses", "artworks", "trade_lines",
          "click_train", "click_val", "text_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("quarry-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quarry-tests-"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def norm(v):
    """A comparable form of a result value: doubles to 9 significant digits,
    timestamps to naive UTC, lists to tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, column names included."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:3]


def ordered_feed(spark, tables_dir: str, files: int = 6) -> str:
    """The trade-line table replayed as time-ordered files (oldest first by
    modification time), for streaming one file per trigger."""
    import glob
    import time

    out = tempfile.mkdtemp(prefix="feed-") + "/lines"
    (spark.read.parquet(f"{tables_dir}/trade_lines.parquet").repartitionByRange(files, "received")
     .sortWithinPartitions("received").write.parquet(out))
    base = time.time() - 3600
    for i, path in enumerate(sorted(glob.glob(f"{out}/part-*.parquet"))):
        os.utime(path, (base + i, base + i))
    return out
