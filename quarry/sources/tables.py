"""Declared schemas of the input tables and a reader that never infers types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import table_path

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per archive record, as read from crawl archive files.
CRAWL_RECORDS = _schema(
    ("file", S), ("record_offset", L), ("warc_type", S), ("record_id", S), ("url", S),
    ("warc_date", TS), ("ip_address", S), ("content_type", S), ("http_status", I),
    ("payload_length", L), ("http_header", S), ("payload", B),
    ("block_digest", S), ("payload_digest", S),
)

# Host suffix to country name.
TLD_COUNTRIES = _schema(("tld", S), ("country", S))

# Address export: every value text except the id.
ADDRESSES = _schema(
    ("adres_id", L), ("straat", S), ("huisnummer", S), ("postcode", S),
    ("wijk_oms", S), ("x_coord", S), ("y_coord", S),
)

# Artwork export: every value text except the id.
ARTWORKS = _schema(
    ("kunstwerk_id", L), ("naam", S), ("kunstenaar", S), ("latitude", S),
    ("longitude", S), ("bouwjaar", S), ("materiaal", S),
)

# Trade feed lines in arrival order.
TRADE_LINES = _schema(("seq", L), ("received", TS), ("sold_at", TS), ("value", S))

# Job-site clicks (both splits share the schema).
CLICKS = _schema(
    ("candidate_number", L), ("vacancy_number", L), ("function_name", S),
    ("ecom_action", I), ("clicked_at", TS),
)

# Lines of text files.
TEXT_LINES = _schema(("doc", S), ("line_no", L), ("value", S))

SCHEMAS: dict[str, T.StructType] = {
    "crawl_records": CRAWL_RECORDS,
    "tld_countries": TLD_COUNTRIES,
    "addresses": ADDRESSES,
    "artworks": ARTWORKS,
    "trade_lines": TRADE_LINES,
    "click_train": CLICKS,
    "click_val": CLICKS,
    "text_lines": TEXT_LINES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
