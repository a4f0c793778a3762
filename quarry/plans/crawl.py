"""Crawl jobs over ``crawl_records`` and ``tld_countries``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import web
from quarry.operators import crawl, versions
from quarry.session import fresh_dir
from quarry.sources.sinks import write_counts, write_ordered_lines
from quarry.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_records")


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tld_countries")


def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suffix-to-country dimension, names cleaned of backslashes."""
    return crawl.country_dimension(_dim(spark, tables_dir))


def with_mime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its media type (content type before ';', lower-cased)."""
    return crawl.with_mime(_records(spark, tables_dir))


def with_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with the host part of its URL, kept as written."""
    return crawl.with_host(_records(spark, tables_dir))


def with_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its host and the host's last label."""
    return crawl.with_tld(_records(spark, tables_dir))


def filter_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose HTTP content type contains 'text/html'."""
    return crawl.filter_html(_records(spark, tables_dir))


def with_html_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML records with the decoded page text before the first '<body'."""
    return crawl.with_html_head(_records(spark, tables_dir))


def with_stylesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML records with the stylesheet-link matches of their page head."""
    return crawl.with_stylesheets(_records(spark, tables_dir))


def filter_framework_pages(spark: SparkSession, tables_dir: str,
                           markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """HTML records whose page head links a Bootstrap stylesheet."""
    return crawl.filter_framework_pages(_records(spark, tables_dir), markers)


def country_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose host suffix is a country key."""
    return crawl.country_semi_join(_records(spark, tables_dir), _dim(spark, tables_dir))


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its suffix and country name ('' when unknown)."""
    return crawl.country_lookup(_records(spark, tables_dir), _dim(spark, tables_dir))


def html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML records of country-suffix hosts as decoded (url, html) pages."""
    return crawl.html_pages(_records(spark, tables_dir), _dim(spark, tables_dir))


def distinct_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per host that served an HTML page."""
    return crawl.distinct_sites(_records(spark, tables_dir))


def sites_per_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct HTML-serving hosts per suffix."""
    return crawl.sites_per_tld(_records(spark, tables_dir))


def sites_per_tld_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct HTML-serving hosts per suffix."""
    return crawl.sites_per_tld_approx(_records(spark, tables_dir))


def framework_sites_per_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts per suffix with at least one Bootstrap page."""
    return crawl.framework_sites_per_tld(_records(spark, tables_dir))


def adoption_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap hosts over all hosts per suffix, countries or not."""
    return crawl.adoption_ratio(_records(spark, tables_dir))


def min_support(spark: SparkSession, tables_dir: str, min_sites: int = 100) -> DataFrame:
    """Suffixes with at least ``min_sites`` distinct hosts."""
    return crawl.min_support(crawl.sites_per_tld(_records(spark, tables_dir)), min_sites)


def framework_adoption(spark: SparkSession, tables_dir: str, min_sites: int = 100,
                       markers: Sequence[str] = web.BOOTSTRAP_MARKERS,
                       out_dir: str | None = None, normalize: bool = False) -> DataFrame:
    """The flagship crawl job: adoption per country suffix, plus its text report.

    The records are scanned once; the small adoption table is written to
    ``out_dir/adoption`` and the report lines (``country TAB ratio``,
    lowest ratio first) to ``out_dir/report``, both replacing earlier output.
    ``normalize=True`` counts all spellings of a host as one site.
    """
    out_dir = out_dir or fresh_dir(spark, "framework_adoption")
    adoption = crawl.framework_adoption(_records(spark, tables_dir), _dim(spark, tables_dir),
                                        markers, min_sites, normalize)
    adoption.write.mode("overwrite").parquet(f"{out_dir}/adoption")
    written = spark.read.parquet(f"{out_dir}/adoption")
    write_ordered_lines(crawl.report_lines(crawl.rank_by_ratio(written)), f"{out_dir}/report")
    return written


def page_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The successive versions of every page, when each was seen and where its bytes lie."""
    return versions.page_versions(_records(spark, tables_dir))


def rank_by_ratio(spark: SparkSession, tables_dir: str, min_sites: int = 100) -> DataFrame:
    """Qualifying country suffixes ranked by adoption, lowest first."""
    return crawl.rank_by_ratio(crawl.framework_adoption(
        _records(spark, tables_dir), _dim(spark, tables_dir), min_sites=min_sites))


def adoption_report(spark: SparkSession, tables_dir: str, min_sites: int = 100,
                    out_dir: str | None = None) -> DataFrame:
    """Report lines ``rank, line`` of the adoption ranking, also written as text."""
    out_dir = out_dir or fresh_dir(spark, "adoption_report")
    written = framework_adoption(spark, tables_dir, min_sites, out_dir=out_dir)
    return crawl.report_lines(crawl.rank_by_ratio(written))


def framework_adoption_by_country(spark: SparkSession, tables_dir: str, min_sites: int = 100,
                                  markers: Sequence[str] = web.BOOTSTRAP_MARKERS,
                                  normalize: bool = False) -> DataFrame:
    """Adoption per country, suffixes of one country added up first."""
    return crawl.framework_adoption_by_country(_records(spark, tables_dir), _dim(spark, tables_dir),
                                               markers, min_sites, normalize)


def warc_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (url, length, mime) row per record."""
    return crawl.warc_record_summary(_records(spark, tables_dir))


def record_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per record type and media type."""
    return crawl.record_type_profile(_records(spark, tables_dir))


def warc_digest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, records whose declared digests disagree with the bytes."""
    return crawl.warc_digest_audit(_records(spark, tables_dir))


def warc_validity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, records with bad URI characters or oversized HTTP headers."""
    return crawl.warc_validity_audit(_records(spark, tables_dir))


def crawl_record_ingest(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Typed record table to ``out_dir/records``; failing records also to ``out_dir/quarantine``.

    Both are overwritten, so a rerun replaces earlier output. The quarantine
    is filtered from the written table, not recomputed from the archives.
    """
    out_dir = out_dir or fresh_dir(spark, "crawl_record_ingest")
    crawl.typed_records(_records(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out_dir}/records")
    written = spark.read.parquet(f"{out_dir}/records")
    written.where("error IS NOT NULL").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return written


def page_word_count(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Word counts per suffix over country pages, written as ``tld TAB word TAB n`` parts."""
    out_dir = out_dir or fresh_dir(spark, "page_word_count")
    counts = crawl.page_word_count(_records(spark, tables_dir), _dim(spark, tables_dir))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    written = spark.read.parquet(f"{out_dir}/counts")
    write_counts(written, f"{out_dir}/lines", "tld", "word", "n")
    return written


def adoption_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framework adoption per UTC capture day and country suffix."""
    return crawl.adoption_by_day(_records(spark, tables_dir), _dim(spark, tables_dir))
