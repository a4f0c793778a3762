"""A per-host table of pages and framework use, merged as archive files arrive.

Every per-host value is associative (page counts add up, first and last
capture times take the min and max), so a merge never rewrites the table:
it writes only the per-host aggregate of the new files as a delta, and the
table is the combination of a compacted base and the deltas after it.
State lives under one folder:

* ``deltas/v=N``: per-host aggregate of the files merge N added;
* ``merged/v=N``: those files. Written last, it is the commit of merge N: a
  delta without it does not exist, and is rewritten by the next merge;
* ``base/v=N``: the whole table as of merge N, written by :meth:`SiteTable.compact`.

A merge reads the committed file list, skips files already merged, and
writes version N+1. A stop at any point leaves the last commit intact, so
no file is skipped or counted twice. Merges cost the size of their files,
not of the table; compaction (every ``compact_every`` merges) bounds the
number of deltas a read combines. Every version is read from storage, so
lineage never grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import web
from quarry.functions.punycode import unicode_host
from quarry.operators import crawl
from quarry.session import bounded_broadcast, fresh_dir, shared_dir
from quarry.sources.tables import read_table
from quarry.streaming.batch_table import path_exists

HOST_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("tld", T.StringType()),
    T.StructField("pages", T.LongType()), T.StructField("framework_pages", T.LongType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
])


def host_pages(records: DataFrame, markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """Per host: pages, framework pages, first and last capture time.

    Pages are distinct ``(file, record_offset)``; the flag is computed before
    copies are dropped, so only key, host, time and flag are shuffled.
    """
    p = crawl.pages(records.select(*crawl.KEY, "url", "content_type", "payload", "warc_date"))
    flags = (p.select(*crawl.KEY, "host", "tld", "warc_date",
                      web.uses_framework("payload", markers).alias("fw"))
             .dropDuplicates(crawl.KEY))
    return flags.groupBy("host").agg(
        F.first("tld").alias("tld"), F.count("*").alias("pages"),
        F.count_if("fw").alias("framework_pages"),
        F.min("warc_date").alias("first_seen"), F.max("warc_date").alias("last_seen"))


def fold(hosts: DataFrame) -> DataFrame:
    """Per-host rows from several deltas (or a base and deltas) added up by host."""
    return hosts.groupBy("host").agg(
        F.first("tld").alias("tld"), F.sum("pages").alias("pages"),
        F.sum("framework_pages").alias("framework_pages"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def with_use(hosts: DataFrame) -> DataFrame:
    """Adds ``uses_framework``: the host has at least one framework page."""
    return hosts.withColumn("uses_framework", F.col("framework_pages") > 0)


class SiteTable:
    """The host table under ``root``, merged from archive files in batches."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark, self.root, self.compact_every = spark, root.rstrip("/"), compact_every
        shared_dir(spark)

    def _committed(self) -> list[int]:
        if not path_exists(self.spark, f"{self.root}/merged"):
            return []
        log = self.spark.read.parquet(f"{self.root}/merged")
        versions = sorted(r["v"] for r in log.select("v").distinct().collect())
        return [v for v in versions if path_exists(self.spark, f"{self.root}/merged/v={v}/_SUCCESS")]

    def _base_of(self, committed: list[int]) -> int:
        """The newest committed version with a complete base, or 0."""
        for v in reversed(committed):
            if path_exists(self.spark, f"{self.root}/base/v={v}/_SUCCESS"):
                return v
        return 0

    def version(self) -> int:
        done = self._committed()
        return done[-1] if done else 0

    def merged_files(self) -> DataFrame:
        committed = self._committed()
        if not committed:
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.parquet(f"{self.root}/merged").where(F.col("v").isin(committed)).select("file")

    def table(self) -> DataFrame:
        """The host table as of the newest committed merge."""
        committed = self._committed()
        if not committed:
            return self.spark.createDataFrame([], HOST_SCHEMA)
        base = self._base_of(committed)
        deltas = [f"{self.root}/deltas/v={v}" for v in committed if v > base]
        if not deltas:
            return self.spark.read.parquet(f"{self.root}/base/v={base}")
        rows = self.spark.read.parquet(*deltas)
        if base:
            rows = self.spark.read.parquet(f"{self.root}/base/v={base}").unionByName(rows)
        return fold(rows)

    def compact(self) -> None:
        """Write the current table as the base of the newest version."""
        committed = self._committed()
        if committed and self._base_of(committed) != committed[-1]:
            self.table().write.mode("overwrite").parquet(f"{self.root}/base/v={committed[-1]}")

    def merge(self, records: DataFrame, files: Iterable[str] | DataFrame) -> int:
        """Merge the records of ``files`` not merged before; returns the new version.

        ``files`` is a batch of archive names, as a list or as a one-column
        DataFrame ``file`` (for batches found by Spark).
        """
        if isinstance(files, DataFrame):
            wanted = files.select("file").distinct()
        else:
            wanted = self.spark.createDataFrame([(f,) for f in sorted(set(files))], "file string")
        new_files = (wanted.join(self.merged_files(), "file", "left_anti")
                     .checkpoint(eager=True))
        first, last = new_files.agg(F.min("file"), F.max("file")).first()
        if first is None:
            return self.version()
        v = self.version() + 1
        # the range reaches the scan, which then skips the row groups of other files
        batch = (records.where(F.col("file").between(first, last))
                 .join(bounded_broadcast(new_files), "file", "left_semi"))
        host_pages(batch).write.mode("overwrite").parquet(f"{self.root}/deltas/v={v}")
        new_files.withColumn("v", F.lit(v)).write.mode("overwrite").parquet(f"{self.root}/merged/v={v}")
        if self.compact_every and v % self.compact_every == 0:
            self.compact()
        return v


def site_flags_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      batches: int = 4) -> DataFrame:
    """Build the host table by merging the crawl's archive files in batches.

    Files fall into ``batches`` ranges of names, as archives of a crawl
    arrive, so each merge reads little more than its own files. No file list
    passes through the driver; the result equals the table built from all
    records at once.
    """
    out_dir = out_dir or fresh_dir(spark, "site_flags")
    records = read_table(spark, tables_dir, "crawl_records")
    table = SiteTable(spark, out_dir)
    files = (records.select("file").distinct().repartitionByRange(batches, "file")
             .withColumn("batch", F.spark_partition_id()).checkpoint(eager=True))
    for i in range(batches):  # every range is merged, so all files are
        table.merge(records, files.where(F.col("batch") == i))
    return with_use(table.table())


def canonical_sites(spark: SparkSession, tables_dir: str,
                    markers: Sequence[str] = web.BOOTSTRAP_MARKERS) -> DataFrame:
    """One row per website, whatever the spelling of its host.

    Pages are first added up per host as written, so only distinct hosts are
    reduced to their names (see :func:`quarry.functions.web.normalized_host_of`),
    ``xn--`` labels decoded. ``country`` is '' for a suffix without one.
    """
    hosts = host_pages(read_table(spark, tables_dir, "crawl_records"), markers)
    name = web.normalized_host_of(F.concat(F.lit("http://"), "host"))
    sites = (hosts.select(unicode_host(spark, name).alias("site"), "pages", "framework_pages").where("site != ''")
             .groupBy("site").agg(F.count("*").alias("spellings"), F.sum("pages").alias("pages"),
                                  (F.sum("framework_pages") > 0).alias("uses_framework")))
    countries = bounded_broadcast(crawl.country_dimension(read_table(spark, tables_dir, "tld_countries")))
    return (sites.withColumn("tld", web.tld_of("site")).join(countries, "tld", "left")
            .select("site", "tld", F.coalesce("country", F.lit("")).alias("country"), "spellings", "pages", "uses_framework"))
