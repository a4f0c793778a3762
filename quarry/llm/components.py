"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: rows (node, root), without isolated nodes
    and without the roots themselves.

    ``edges`` has two columns of the same orderable type, in any order and with repeats.
    Alternates two steps until nothing changes: tie every node's larger neighbours to its
    smallest one, then every node's smaller neighbours. Paths halve in each turn, so long
    chains need few turns, and a node with very many neighbours is only ever aggregated
    with partial minima or split by a skew join. Each turn is written to the shared folder.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links, before = stored(links, "links"), None
    while (state := _digest(links)) != before:
        if state[0] == 0:
            break
        before = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _digest(links: DataFrame) -> tuple:
    """Count and order-free checksum of the edge set."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
