"""Jobs on the links between the websites of a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import links
from quarry.sources.tables import read_table


def site_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every linked or linking host, to tell leading sites from obscure ones."""
    return links.site_link_rank(read_table(spark, tables_dir, "crawl_records"))


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Websites that are linked to but were never visited, to choose what to crawl next."""
    return links.crawl_frontier(read_table(spark, tables_dir, "crawl_records"), read_table(spark, tables_dir, "tld_countries"))
