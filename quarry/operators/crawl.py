"""Crawl operators: from archive records to per-suffix framework adoption.

Every operator takes a record DataFrame with (a subset of) the columns of
``quarry.sources.tables.CRAWL_RECORDS`` and returns a new DataFrame. Records
are keyed by ``(file, record_offset)``; an archive listed twice yields exact
copies, so operators that return one row per record project the few columns
they need first and then drop copies on the key (a shuffle of small rows,
pre-aggregated map-side). Where rows carry page text, none is shuffled
(:func:`drop_copies`). Operators that count
distinct hosts need no such step: copies cannot change a distinct count.

Aggregates run as partial (map-side) plus final aggregates, so a host or
suffix holding a large share of the records is collapsed inside each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import web
from quarry.functions.punycode import ascii_host, unicode_host
from quarry.session import bounded_broadcast, stored
from quarry.sources.places import MAX_BITMAPS, PLACE, with_places, without_rows

KEY = ["file", "record_offset"]
# Copied keys, each with the path of its archive, that are broadcast to find the rows to drop.
MAX_BROADCAST_KEYS = 100_000


def distinct_records(records: DataFrame, *cols: str) -> DataFrame:
    """Key columns plus ``cols``, one row per ``(file, record_offset)``."""
    return records.select(*KEY, *cols).dropDuplicates(KEY)


def drop_copies(records: DataFrame, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """``records`` with one row per ``(file, record_offset)``, read once and without a shuffle of page text.

    Used where rows carry page text. A first pass over the keys chooses one
    stored row of every key; the others are dropped by their place in the
    table's files (:func:`quarry.sources.places.without_rows`), which takes
    bounded memory however many they are.
    """
    placed = with_places(records)
    places = placed.select(*KEY, F.struct(*PLACE).alias("place"))
    copied = stored(places.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("place").alias("kept")).where("n > 1"), "copied-keys")
    dropped = places.join(bounded_broadcast(copied, MAX_BROADCAST_KEYS), KEY).where("place != kept")
    return without_rows(placed, dropped.select("place.*"), max_bitmaps)


# ---------------------------------------------------------------- dimension

def country_dimension(tld_countries: DataFrame) -> DataFrame:
    """The suffix-to-country table with backslashes removed from names.

    Suffixes that share a country stay separate rows; nothing else changes.
    """
    return tld_countries.select("tld", F.translate("country", "\\", "").alias("country"))


def _dim(tld_countries: DataFrame) -> DataFrame:
    return bounded_broadcast(country_dimension(tld_countries))


# ---------------------------------------------------------------- column adders

def with_mime(records: DataFrame) -> DataFrame:
    """Per record: the content type and its media type (before ';', lower-cased)."""
    return distinct_records(records, "content_type").withColumn("mime", web.mime_of("content_type"))


def with_host(records: DataFrame) -> DataFrame:
    """Per record: the URL and its host, kept exactly as written."""
    return distinct_records(records, "url").withColumn("host", web.host_of("url"))


def with_tld(records: DataFrame) -> DataFrame:
    """Per record: host and its last label, the suffix used to find a country."""
    return (distinct_records(records, "url")
            .select(*KEY, web.host_of("url").alias("host"))
            .withColumn("tld", web.tld_of("host")))


def filter_html(records: DataFrame) -> DataFrame:
    """Records whose HTTP content type contains 'text/html' (case-sensitive)."""
    return (records.where(web.is_html("content_type"))
            .select(*KEY, "url", "content_type", "http_status")
            .dropDuplicates(KEY))


def with_html_head(records: DataFrame) -> DataFrame:
    """HTML records with the decoded page text before the first '<body'."""
    return (drop_copies(records.where(web.is_html("content_type")))
            .select(*KEY, web.payload_head("payload").alias("head")))


def with_stylesheets(records: DataFrame, pattern: str = web.STYLESHEET_PATTERN) -> DataFrame:
    """HTML records with every stylesheet-link match in the page head."""
    return (drop_copies(records.where(web.is_html("content_type")))
            .select(*KEY, web.stylesheets_of(web.payload_head("payload"), pattern).alias("stylesheets")))


def filter_framework_pages(records: DataFrame,
                           markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """HTML records whose head links a stylesheet match containing a marker."""
    return (records.where(web.is_html("content_type") & web.uses_framework("payload", markers))
            .select(*KEY, "url")
            .dropDuplicates(KEY))


# ---------------------------------------------------------------- country joins

def country_semi_join(records: DataFrame, tld_countries: DataFrame) -> DataFrame:
    """Records whose host suffix equals a dimension key exactly."""
    return (records.select(*KEY, "url")
            .withColumn("tld", web.tld_of(web.host_of("url")))
            .join(_dim(tld_countries).select("tld"), "tld", "left_semi")
            .select(*KEY, "url", "tld")
            .dropDuplicates(KEY))


def country_lookup(records: DataFrame, tld_countries: DataFrame) -> DataFrame:
    """Every record with its suffix and country name ('' when unknown)."""
    return (records.select(*KEY, web.tld_of(web.host_of("url")).alias("tld"))
            .dropDuplicates(KEY)
            .join(_dim(tld_countries), "tld", "left")
            .select(*KEY, "tld", F.coalesce("country", F.lit("")).alias("country")))


def html_pages(records: DataFrame, tld_countries: DataFrame) -> DataFrame:
    """HTML records of country-suffix hosts as ``(url, html)`` pages.

    The suffix filter is a broadcast semi-join applied before the payload is
    decoded, and no page text is shuffled.
    """
    return (drop_copies(records.where(web.is_html("content_type")))
            .select(*KEY, "url", "payload", web.tld_of(web.host_of("url")).alias("tld"))
            .join(_dim(tld_countries).select("tld"), "tld", "left_semi")
            .select(*KEY, "url", web.html_of("payload").alias("html")))


# ---------------------------------------------------------------- pages and sites

def pages(records: DataFrame, normalize: bool = False) -> DataFrame:
    """HTML records with a host: ``url, host, tld`` plus the remaining columns.

    Hosts are kept as written; ``normalize=True`` reduces them to lower-case
    names first (:func:`quarry.functions.web.normalized_host_of`).
    """
    host = web.normalized_host_of("url") if normalize else web.host_of("url")
    return (records.where(web.is_html("content_type"))
            .withColumn("host", host)
            .where(F.col("host").isNotNull())
            .withColumn("tld", web.tld_of("host")))


def distinct_sites(records: DataFrame) -> DataFrame:
    """One row per host with at least one HTML page, hosts compared exactly."""
    return pages(records.select("url", "content_type")).select("host", "tld").distinct()


def site_flags(records: DataFrame, markers: Sequence[str] = web.BOOTSTRAP_MARKERS,
               countries: DataFrame | None = None, normalize: bool = False) -> DataFrame:
    """One row per site: ``tld, host, framework`` (some page links a marker).

    With ``countries`` (a dimension with a ``tld`` column), only hosts whose
    suffix is a key are kept, and the filter runs before any payload is
    decoded. ``normalize=True`` compares hosts by lower-case Unicode name, so
    a host or suffix spelled with ``xn--`` labels is the one it stands for.
    """
    spark = records.sparkSession
    p = pages(records.select("url", "content_type", "payload"), normalize)
    if countries is not None:
        keys = countries.select("tld")
        if normalize:
            keys = bounded_broadcast(keys.union(keys.select(ascii_host(spark, "tld"))).distinct())
        p = p.join(keys, "tld", "left_semi")
    flags = (p.select("tld", "host", web.uses_framework("payload", markers).alias("fw"))
             .groupBy("tld", "host").agg(F.bool_or("fw").alias("framework")))
    if normalize:
        flags = (flags.select(unicode_host(spark, "host").alias("host"), "framework")
                 .groupBy(web.tld_of("host").alias("tld"), "host").agg(F.bool_or("framework").alias("framework")))
    return flags


def sites_per_tld(records: DataFrame) -> DataFrame:
    """Exact distinct hosts with an HTML page per suffix."""
    return (pages(records.select("url", "content_type")).select("tld", "host").distinct()
            .groupBy("tld").agg(F.count("*").alias("sites")))


def sites_per_tld_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per suffix.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    inside 5% of the exact count. Sketches merge map-side, so no host list
    is ever shuffled.
    """
    return (pages(records.select("url", "content_type"))
            .groupBy("tld")
            .agg(F.approx_count_distinct("host", rsd).cast("double").alias("sites_estimate")))


def tld_counts(flags: DataFrame) -> DataFrame:
    """From site flags: ``tld, framework_sites, sites``."""
    return flags.groupBy("tld").agg(
        F.count_if("framework").alias("framework_sites"), F.count("*").alias("sites"))


def framework_sites_per_tld(records: DataFrame,
                            markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """Distinct hosts per suffix with at least one framework page (0 if none)."""
    return tld_counts(site_flags(records, markers)).select("tld", "framework_sites")


def with_ratio(counts: DataFrame) -> DataFrame:
    """Adds ``ratio = framework_sites / sites``."""
    return counts.withColumn("ratio", F.col("framework_sites") / F.col("sites"))


def adoption_ratio(records: DataFrame,
                   markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """Per suffix (countries or not): framework sites over all sites."""
    return with_ratio(tld_counts(site_flags(records, markers))).select(
        "tld", "framework_sites", "sites", "ratio")


def min_support(sites: DataFrame, min_sites: int = 100) -> DataFrame:
    """Suffixes (or countries) with at least ``min_sites`` sites."""
    return sites.where(F.col("sites") >= min_sites)


def framework_adoption(records: DataFrame, tld_countries: DataFrame,
                       markers: Sequence[str] = web.BOOTSTRAP_MARKERS,
                       min_sites: int = 100, normalize: bool = False) -> DataFrame:
    """Share of each country suffix's sites whose page head links the framework.

    One pass over the records: filter HTML pages, keep country suffixes with
    a broadcast semi-join, flag each page, reduce to one flag per host, then
    count per suffix. Columns ``tld, country, framework_sites, sites, ratio``.
    ``normalize=True`` compares hosts by name (see :func:`site_flags`).
    """
    dim = _dim(tld_countries)
    counts = min_support(tld_counts(site_flags(records, markers, dim, normalize)), min_sites)
    return (with_ratio(counts).join(dim, "tld")
            .select("tld", "country", "framework_sites", "sites", "ratio"))


def framework_adoption_by_country(records: DataFrame, tld_countries: DataFrame,
                                  markers: Sequence[str] = web.BOOTSTRAP_MARKERS,
                                  min_sites: int = 100, normalize: bool = False) -> DataFrame:
    """Adoption per country: suffixes sharing a country add up before the threshold.

    A host belongs to exactly one suffix, so summing per-suffix distinct
    counts equals a distinct count over the country's hosts.
    """
    dim = _dim(tld_countries)
    per_tld = tld_counts(site_flags(records, markers, dim, normalize)).join(dim, "tld")
    by_country = per_tld.groupBy("country").agg(
        F.sort_array(F.collect_list("tld")).alias("tlds"),
        F.sum("framework_sites").alias("framework_sites"),
        F.sum("sites").alias("sites"))
    return with_ratio(min_support(by_country, min_sites)).select(
        "country", "tlds", "framework_sites", "sites", "ratio")


def rank_by_ratio(adoption: DataFrame) -> DataFrame:
    """Adoption rows ranked 1, 2, ... by ratio ascending, ties by suffix.

    The input is one row per qualifying country suffix, bounded by the
    dimension, so a single ordered window over it is small.
    """
    w = Window.orderBy("ratio", "tld")
    return adoption.select(F.row_number().over(w).alias("rank"), "tld", "country", "ratio")


def report_lines(ranked: DataFrame) -> DataFrame:
    """``rank, line`` with line = country, space, TAB, space, ratio as Java prints a double."""
    return ranked.select(
        "rank", F.concat(F.col("country"), F.lit(" \t "), F.col("ratio").cast("string")).alias("line"))


# ---------------------------------------------------------------- record profiles

def warc_record_summary(records: DataFrame) -> DataFrame:
    """``url, length, mime`` per record; length and mime NULL without an HTTP message."""
    has_http = F.col("http_header").isNotNull()
    return (records.select(*KEY, "url",
                           F.when(has_http, F.col("payload_length")).alias("length"),
                           F.when(has_http, web.mime_of("content_type")).alias("mime"))
            .dropDuplicates(KEY))


def record_type_profile(records: DataFrame) -> DataFrame:
    """Records and payload bytes per ``(warc_type, mime)``; NULL mime is a group."""
    return (distinct_records(records, "warc_type", "content_type", "payload_length")
            .groupBy("warc_type", web.mime_of("content_type").alias("mime"))
            .agg(F.count("*").alias("records"), F.sum("payload_length").alias("payload_bytes")))


def block_digest_of(records: DataFrame) -> F.Column:
    """Digest of each record's block: the one an archive reader took from the raw
    bytes (``block_sha1``), or else that of the HTTP header and the payload."""
    if "block_sha1" in records.columns:
        return F.col("block_sha1")
    return web.sha1_base32(web.block_bytes("http_header", "payload"))


def digest_flags(records: DataFrame) -> DataFrame:
    """Per record: whether declared block and payload digests disagree with the bytes.

    Hashing happens map-side on each row; only the key and three flags are
    shuffled to drop copies.
    """
    block = block_digest_of(records)
    payload = web.sha1_base32("payload")
    return (records.select(
        *KEY,
        F.coalesce(F.col("block_digest") != block, F.lit(False)).alias("block_mismatch"),
        F.coalesce(F.col("payload_digest") != payload, F.lit(False)).alias("payload_mismatch"),
        F.col("block_digest").isNull().alias("undeclared"))
        .dropDuplicates(KEY))


def warc_digest_audit(records: DataFrame) -> DataFrame:
    """Per file: records, block and payload digest mismatches, undeclared digests."""
    return digest_flags(records).groupBy("file").agg(
        F.count("*").alias("records"),
        F.count_if("block_mismatch").alias("block_mismatch"),
        F.count_if("payload_mismatch").alias("payload_mismatch"),
        F.count_if("undeclared").alias("undeclared"))


def warc_validity_audit(records: DataFrame) -> DataFrame:
    """Per file: records, URLs with characters outside RFC 3986, oversized HTTP headers."""
    return (records.select(*KEY, web.has_bad_uri("url").alias("bad_uri"),
                           web.big_http_header("http_header").alias("big"))
            .dropDuplicates(KEY)
            .groupBy("file").agg(F.count("*").alias("records"),
                                 F.count_if("bad_uri").alias("bad_uri"),
                                 F.count_if("big").alias("big_http_header")))


def typed_records(records: DataFrame) -> DataFrame:
    """The typed record table with ``mime``, ``host`` and the first failed check.

    ``error`` is, in order: 'block_digest', 'payload_digest',
    'http_header_size', 'uri', else NULL.
    """
    block = block_digest_of(records)
    payload = web.sha1_base32("payload")
    error = (F.when(F.col("block_digest").isNotNull() & (F.col("block_digest") != block), "block_digest")
             .when(F.col("payload_digest").isNotNull() & (F.col("payload_digest") != payload),
                   "payload_digest")
             .when(web.big_http_header("http_header"), "http_header_size")
             .when(web.has_bad_uri("url"), "uri"))
    return (records.select(*KEY, "warc_type", "url", "warc_date", "content_type",
                           web.mime_of("content_type").alias("mime"),
                           web.host_of("url").alias("host"), "payload_length",
                           error.alias("error"))
            .dropDuplicates(KEY))


def page_word_count(records: DataFrame, tld_countries: DataFrame) -> DataFrame:
    """Token counts per ``(tld, word)`` over the decoded HTML of country-suffix pages.

    Copies of a record would double its words, so they are dropped before
    tokenising; the count then pre-aggregates per task.
    """
    from quarry.functions.text import tokens

    p = (pages(drop_copies(records.where(web.is_html("content_type"))))
         .join(_dim(tld_countries).select("tld"), "tld", "left_semi"))
    return (p.select("tld", F.explode(tokens(web.html_of("payload"))).alias("word"))
            .groupBy("tld", "word").agg(F.count("*").alias("n")))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def adoption_by_day(records: DataFrame, tld_countries: DataFrame,
                    markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """Framework adoption per capture day (UTC) and country suffix.

    ``day, tld, country, framework_sites, sites, ratio``: for each day, the
    distinct hosts with an HTML page captured that day and those with a
    framework page that day. Same page, host and stylesheet rules as
    :func:`framework_adoption`, no support threshold.
    """
    dim = _dim(tld_countries)
    p = (pages(records.select("url", "content_type", "payload", "warc_date"))
         .join(dim.select("tld"), "tld", "left_semi"))
    flags = (p.select(utc_day("warc_date").alias("day"), "tld", "host",
                      web.uses_framework("payload", markers).alias("fw"))
             .groupBy("day", "tld", "host").agg(F.bool_or("fw").alias("framework")))
    counts = flags.groupBy("day", "tld").agg(
        F.count_if("framework").alias("framework_sites"), F.count("*").alias("sites"))
    return (with_ratio(counts).join(dim, "tld")
            .select("day", "tld", "country", "framework_sites", "sites", "ratio"))
