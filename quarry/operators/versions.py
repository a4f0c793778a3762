"""How pages change during a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.crawl import distinct_records


def _numbered(rows: DataFrame, parts: list[str], order: list[str], name: str) -> DataFrame:
    """Count, in ``name``, how often ``digest`` changed up to each row; rows without one count with the row before."""
    ordered = Window.partitionBy(*parts).orderBy(*order)
    before = F.last("digest", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    changes = F.col("digest").isNotNull() & ~F.col("digest").eqNullSafe(F.col("before"))
    return (rows.withColumn("before", before)
            .withColumn(name, F.count_if(changes).over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("before"))


def page_versions(records: DataFrame) -> DataFrame:
    """``url, version, first_seen, last_seen, captures, file, record_offset``: the successive contents of every page.

    A response starts a version if its payload differs from that of the page's
    response before it, so a page that returns to older content gets a new one.
    Revisits, for which the archive keeps no payload, belong to the version
    before them and are skipped if there is none. ``file`` and ``record_offset``
    say where the version's first response lies.

    Payloads are compared by their SHA-256 digest, so no page text is shuffled.
    Changes are found within each hour first; what is left of an hour is then
    joined up per page, so a page with very many captures is spread over tasks.
    """
    captures = distinct_records(
        records.where("warc_type IN ('response', 'revisit') AND url IS NOT NULL AND http_header IS NOT NULL")
        .withColumn("digest", F.when(F.col("warc_type") == "response", F.unhex(F.sha2("payload", 256))))
        .withColumn("hour", F.floor(F.unix_seconds("warc_date") / 3600)), "url", "warc_date", "hour", "digest")
    order = ["warc_date", "file", "record_offset"]
    response = F.when(F.col("digest").isNotNull(), F.struct(*order))
    within = (_numbered(captures, ["url", "hour"], order, "part").groupBy("url", "hour", "part")
              .agg(F.max("digest").alias("digest"), F.min(response).alias("start"), F.min("warc_date").alias("first_seen"),
                   F.max("warc_date").alias("last_seen"), F.count("*").alias("captures")))
    return (_numbered(within, ["url"], ["hour", "part"], "version").where("version > 0").groupBy("url", "version")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("captures").alias("captures"), F.min("start").alias("start"))
            .select("url", F.col("version").cast("int").alias("version"), "first_seen", "last_seen", "captures",
                    "start.file", "start.record_offset"))
