"""Links between the websites of a crawl, from the ``outlink:`` lines of its metadata records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import web
from quarry.functions.punycode import unicode_host
from quarry.operators.crawl import country_dimension
from quarry.session import bounded_broadcast, stored

# A link passes on this share of its host's rank.
DAMPING = 0.85


def outlinks(records: DataFrame) -> DataFrame:
    """``source, target``: the URL of each page and the URLs it links to; repeated records repeat their links."""
    lines = F.explode(F.split(F.col("payload").cast("string"), "\r?\n"))
    return (records.where("warc_type = 'metadata'").select(F.col("url").alias("source"), lines.alias("line"))
            .where(F.startswith("line", F.lit("outlink: ")))
            .select("source", F.substring_index(F.substr("line", F.lit(10)), " ", 1).alias("target")))


def site_link_rank(records: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """``host, in_links, out_links, rank`` of every host with a link: the more and the higher-ranked hosts link to it,
    the higher its rank. Ranks add up to 1 and are within twice ``tolerance``, in proportion, of the exact solution.

    Rank lost at hosts without links comes back to all hosts alike, so it only scales the result. What is
    left is a sum over paths: each turn passes on what the turn before added, until all further
    turns together could add less than ``tolerance`` to any host. Links are counted
    before they are shuffled by host, and each turn is written to the shared folder.
    """
    hosts = outlinks(records).select(web.host_of("source").alias("source"), web.host_of("target").alias("target"))
    links = stored(hosts.where("source != '' AND target != '' AND source != target").distinct(), "site-links")
    ends = links.select(F.inline(F.array(
        F.struct(F.col("source").alias("host"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("target").alias("host"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    sites = stored(ends.groupBy("host").agg(F.sum("i").alias("in_links"), F.sum("o").alias("out_links")), "linked-sites")
    shares = links.join(sites.select(F.col("host").alias("source"), "out_links"), "source")
    shares = stored(shares.select("source", "target", (DAMPING / F.col("out_links")).alias("share")), "link-shares")
    added = sites.select("host", F.lit(1.0).alias("x"))
    total = added
    while (added.agg(F.sum("x")).first()[0] or 0) * DAMPING / (1 - DAMPING) > tolerance:
        passed = shares.join(added.withColumnRenamed("host", "source"), "source").groupBy(F.col("target").alias("host"))
        added = stored(passed.agg(F.sum(F.col("x") * F.col("share")).alias("x")), "passed-rank")
        total = total.union(added)
    ranks = stored(total.groupBy("host").agg(F.sum("x").alias("x")), "ranks")
    whole = F.lit(ranks.agg(F.sum("x")).first()[0])
    return sites.join(ranks, "host").select("host", "in_links", "out_links", (F.col("x") / whole).alias("rank"))


def crawl_frontier(records: DataFrame, tld_countries: DataFrame) -> DataFrame:
    """``site, country, linking_sites, urls`` of each website that is linked to but was never visited.

    All spellings of a host are one site (:func:`quarry.functions.web.normalized_host_of`, with
    ``xn--`` labels decoded). ``country`` is '' for a suffix without one.
    """
    spark = records.sparkSession
    links = outlinks(records).select(web.normalized_host_of("source").alias("source"), web.normalized_host_of("target").alias("host"), "target")
    links = stored(links.where("source != '' AND host != ''").distinct(), "links")
    visited = records.select(web.normalized_host_of("url").alias("host")).where("host != ''").distinct()
    names = links.select("source").union(links.select("host")).distinct()
    names = stored(names.select("source", unicode_host(spark, "source").alias("name")), "site-names")
    named = (links.join(names, "source").select(F.col("name").alias("from"), "host", "target")
             .join(names.withColumnRenamed("source", "host"), "host").select("from", F.col("name").alias("site"), "target").where("site != '' AND from != ''"))
    new = named.join(visited.select(unicode_host(spark, "host").alias("site")).distinct(), "site", "left_anti")
    # one count at a time: each distinct pair is merged inside tasks before it is counted
    sites = new.select("site", "from").distinct().groupBy("site").agg(F.count("*").alias("linking_sites"))
    urls = new.select("site", "target").distinct().groupBy("site").agg(F.count("*").alias("urls"))
    countries = bounded_broadcast(country_dimension(tld_countries))
    return (sites.join(urls, "site").withColumn("tld", web.tld_of("site")).join(countries, "tld", "left")
            .select("site", F.coalesce("country", F.lit("")).alias("country"), "linking_sites", "urls"))
