"""The incrementally merged host table equals the table built at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans.site_flags import SiteTable, host_pages, site_flags_upsert, with_use
from tests.conftest import rows_of


def test_merge_order_restart_and_repeats(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/crawl_records.parquet")
    # spread the records over several archive files so batches differ
    spread = records.withColumn("file", F.concat(F.col("file"), F.lit("#"),
                                                 (F.col("record_offset") % 5).cast("string")))
    files = sorted(r.file for r in spread.select("file").distinct().collect())
    expect = rows_of(with_use(host_pages(spread)).collect())

    root = str(tmp_path / "hosts")
    SiteTable(spark, root).merge(spread, spread.select("file").where(F.col("file").isin(files[3], files[1])))
    # a restart: a new handle on the same folder, with a file listed twice
    table = SiteTable(spark, root)
    table.merge(spread, [files[1], files[0], files[0]])
    table.merge(spread, files)
    assert table.version() == 3
    cols = ["host", "tld", "pages", "framework_pages", "first_seen", "last_seen", "uses_framework"]
    assert rows_of(with_use(table.table()).select(*cols).collect()) == expect
    assert table.merge(spread, files) == 3


def test_compaction_keeps_the_table(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/crawl_records.parquet")
    spread = records.withColumn("file", F.concat(F.col("file"), F.lit("#"),
                                                 (F.col("record_offset") % 7).cast("string")))
    files = sorted(r.file for r in spread.select("file").distinct().collect())
    table = SiteTable(spark, str(tmp_path / "hosts"), compact_every=2)
    for f in files:
        table.merge(spread, [f])
    cols = ["host", "tld", "pages", "framework_pages", "first_seen", "last_seen", "uses_framework"]
    expect = rows_of(with_use(host_pages(spread)).select(*cols).collect())
    assert table.version() == 7
    assert rows_of(with_use(table.table()).select(*cols).collect()) == expect
    table.compact()
    assert rows_of(with_use(table.table()).select(*cols).collect()) == expect


def test_a_half_written_file_list_is_not_a_merge(spark, tmp_path):
    """A merge that stopped before its success marker is done again."""
    table = SiteTable(spark, str(tmp_path))
    spark.createDataFrame([("a.warc", 1)], "file string, v int").coalesce(1).write.parquet(str(tmp_path / "merged" / "v=1"))
    assert table.version() == 1 and table.merged_files().count() == 1
    (tmp_path / "merged" / "v=1" / "_SUCCESS").unlink()
    assert table.version() == 0 and table.merged_files().count() == 0


def test_merges_in_ranges_of_file_names_cover_all_files(spark, odd, tmp_path):
    records = spark.read.parquet(f"{odd}/crawl_records.parquet")
    spread = records.withColumn("file", F.concat((F.col("record_offset") % 9).cast("string"), F.col("file")))
    spread.write.parquet(str(tmp_path / "crawl_records.parquet"))
    got = site_flags_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert SiteTable(spark, str(tmp_path / "out")).version() > 1
    assert rows_of(got.collect()) == rows_of(with_use(host_pages(spread)).select(got.columns).collect())
