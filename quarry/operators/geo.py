"""Geo operators: clean the address and artwork exports, reproject them, and
pair artworks with nearby addresses by a grid band join.

The band join pairs points whose coordinates differ by less than ``r`` on
both axes (a square, not a circle). Spark has no range-join strategy, so a
plain theta predicate would plan as a nested loop over all pairs. Instead
both sides get a grid cell of side ``r``: any match lies in the 3x3 block of
cells around a point, so one side is replicated to its 9 neighbour cells,
the sides meet in an equi-join on the cell, and the exact predicate filters
the candidates. Each address sits in one cell and each artwork copy in a
distinct cell, so every pair appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import geo
from quarry.session import BROADCAST_MAX_ROWS, bounded_broadcast, shared_dir

# Largest replicated (9x) side, in rows, that is broadcast (about 100 bytes a
# row, so some 50 MB); above it the join shuffles on the cell and adaptive
# execution splits dense (hot) cells.
BAND_BROADCAST_MAX_ROWS = 500_000


def parse_locale_numbers(addresses: DataFrame) -> DataFrame:
    """``adres_id, x, y`` with x, y by the Dutch number rule; no row dropped."""
    return addresses.select("adres_id", geo.dutch_number("x_coord").alias("x"),
                            geo.dutch_number("y_coord").alias("y"))


def parse_comma_decimals(artworks: DataFrame) -> DataFrame:
    """``kunstwerk_id, lat, lon`` with ',' read as '.'; no row dropped."""
    return artworks.select("kunstwerk_id", geo.comma_decimal("latitude").alias("lat"),
                           geo.comma_decimal("longitude").alias("lon"))


def _located(x: str = "x", y: str = "y") -> F.Column:
    return F.coalesce((F.col(x) != 0) & (F.col(y) != 0), F.lit(False))


def drop_unlocated(addresses: DataFrame) -> DataFrame:
    """Addresses whose parsed coordinates are both present and non-zero."""
    return parse_locale_numbers(addresses).where(_located())


def addresses_parsed(addresses: DataFrame) -> DataFrame:
    """Every address with ``quarter`` and parsed ``x, y``, plus a ``located`` flag."""
    return (addresses
            .withColumn("x", geo.dutch_number("x_coord"))
            .withColumn("y", geo.dutch_number("y_coord"))
            .withColumn("located", _located()))


def clean_addresses(addresses: DataFrame) -> DataFrame:
    """``adres_id, straat, quarter, x, y`` for addresses with a location.

    ``quarter`` is the quarter name exactly as stored (NULL and trailing
    spaces kept).
    """
    return (addresses_parsed(addresses).where("located")
            .select("adres_id", "straat", F.col("wijk_oms").alias("quarter"), "x", "y"))


def artworks_parsed(artworks: DataFrame) -> DataFrame:
    """Every artwork with ``jaar, lat, lon, x, y`` and a ``complete`` flag."""
    p = (artworks
         .withColumn("jaar", geo.decimal_year("bouwjaar"))
         .withColumn("lat", geo.comma_decimal("latitude"))
         .withColumn("lon", geo.comma_decimal("longitude")))
    x, y = geo.wgs84_to_rd("lat", "lon")
    return (p.withColumn("x", x).withColumn("y", y)
            .withColumn("complete", F.col("jaar").isNotNull() & F.col("lat").isNotNull()
                        & F.col("lon").isNotNull()))


def clean_artworks(artworks: DataFrame) -> DataFrame:
    """``kunstwerk_id, naam, jaar, lat, lon, x, y`` for artworks with year and location."""
    return (artworks_parsed(artworks).where("complete")
            .select("kunstwerk_id", "naam", "jaar", "lat", "lon", "x", "y"))


def reproject_rd_to_wgs84(addresses: DataFrame) -> DataFrame:
    """Clean addresses as ``adres_id, lat, lon`` in WGS84 degrees."""
    lat, lon = geo.rd_to_wgs84("x", "y")
    return clean_addresses(addresses).select("adres_id", lat.alias("lat"), lon.alias("lon"))


def reproject_wgs84_to_rd(artworks: DataFrame) -> DataFrame:
    """Artworks whose latitude and longitude parse, as ``kunstwerk_id, x, y`` in RD metres."""
    p = parse_comma_decimals(artworks).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y = geo.wgs84_to_rd("lat", "lon")
    return p.select("kunstwerk_id", x.alias("x"), y.alias("y"))


def band_join(left: DataFrame, right: DataFrame, r: float,
              left_xy: tuple[str, str] = ("x", "y"),
              right_xy: tuple[str, str] = ("x", "y")) -> DataFrame:
    """All pairs with ``|dx| < r`` and ``|dy| < r`` (strict), as a grid equi-join.

    ``left`` is replicated to its 3x3 neighbour cells, so pass the smaller
    side as ``left``. Output: all columns of both sides, the coordinates
    renamed ``_lx, _ly`` and ``_rx, _ry``; other names must not clash.
    Points with a NULL, NaN or infinite coordinate can satisfy no strict
    bound, so they are left out before cells are computed.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])

    def finite(*cols: str) -> F.Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & (F.abs(F.col(c)) < F.lit(float("inf")))
        return F.coalesce(cond, F.lit(False))

    left, right = left.where(finite(lx, ly)), right.where(finite(rx, ry))
    lcell = (left
             .withColumnRenamed(lx, "_lx").withColumnRenamed(ly, "_ly")
             .withColumn("_dx", F.explode(offsets))
             .withColumn("_dy", F.explode(offsets))
             .withColumn("_cx", F.floor(F.col("_lx") / r) + F.col("_dx"))
             .withColumn("_cy", F.floor(F.col("_ly") / r) + F.col("_dy"))
             .drop("_dx", "_dy"))
    rcell = (right
             .withColumnRenamed(rx, "_rx").withColumnRenamed(ry, "_ry")
             .withColumn("_cx", F.floor(F.col("_rx") / r))
             .withColumn("_cy", F.floor(F.col("_ry") / r)))
    lcell = bounded_broadcast(lcell, BAND_BROADCAST_MAX_ROWS)
    return (lcell.join(rcell, ["_cx", "_cy"])
            .where((F.abs(F.col("_lx") - F.col("_rx")) < r) & (F.abs(F.col("_ly") - F.col("_ry")) < r))
            .drop("_cx", "_cy"))


def artwork_address_pairs(art: DataFrame, addr: DataFrame, r: float) -> DataFrame:
    """``kunstwerk_id, adres_id, naam, jaar, quarter`` for clean artworks and
    clean addresses within the square of half-side ``r`` metres."""
    left = art.select("kunstwerk_id", "naam", "jaar", "x", "y")
    right = addr.select("adres_id", "quarter", "x", "y")
    return band_join(left, right, r).select("kunstwerk_id", "adres_id", "naam", "jaar", "quarter")


def nearest_points(places: DataFrame, points: DataFrame, value: str, leaf: int = 32, fan: int = 8) -> DataFrame:
    """For each distinct ``x, y`` of ``places``: ``distance`` to the nearest of ``points`` and its
    ``value``, however far away; ties go to the smallest value.

    Points lie in a grid whose cells are ``leaf`` wide, these in cells ``fan`` times as wide, and
    so on, until four cells hold all. From there each place descends level by level and keeps
    only cells that can hold its nearest point: none whose bounding box begins beyond the far
    corner of another. So no place meets all points, even one far from any. Points and places
    that repeat count once. ``leaf`` and ``fan`` are powers of two, which keeps cells exact.
    """
    shared_dir(points.sparkSession)
    finite = F.coalesce(F.greatest(F.abs("x"), F.abs("y")) < float("inf"), F.lit(False))
    points = (points.where(finite).groupBy(F.col("x").alias("px"), F.col("y").alias("py"))
              .agg(F.min(value).alias(value)).checkpoint(eager=True))
    extent = points.agg(F.max(F.greatest(F.abs("px"), F.abs("py")))).first()[0] or 0.0
    sizes = [leaf]
    while sizes[-1] <= extent:
        sizes.append(sizes[-1] * fan)

    def cell(size: int) -> list[F.Column]:
        return [F.floor(F.col("px") / size).alias("cx"), F.floor(F.col("py") / size).alias("cy")]

    halves = F.explode(F.array(F.lit(-1).cast("long"), F.lit(0).cast("long")))
    near = (places.where(finite).select("x", "y").distinct()
            .withColumn("up_x", halves).withColumn("up_y", halves))
    for size in reversed(sizes):
        cells = (points.groupBy(*cell(size))
                 .agg(F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1"))
                 .withColumn("up_x", F.floor(F.col("cx") / fan)).withColumn("up_y", F.floor(F.col("cy") / fan)))
        gap_x = F.greatest(F.col("x0") - F.col("x"), F.col("x") - F.col("x1"), F.lit(0.0))
        gap_y = F.greatest(F.col("y0") - F.col("y"), F.col("y") - F.col("y1"), F.lit(0.0))
        far_x = F.greatest(F.abs(F.col("x0") - F.col("x")), F.abs(F.col("x1") - F.col("x")))
        far_y = F.greatest(F.abs(F.col("y0") - F.col("y")), F.abs(F.col("y1") - F.col("y")))
        reach = F.min(F.hypot(far_x, far_y)).over(Window.partitionBy("x", "y"))
        near = (near.join(cells, ["up_x", "up_y"])
                .select("x", "y", "cx", "cy", F.hypot(gap_x, gap_y).alias("gap"), reach.alias("reach"))
                .where(F.col("gap") <= F.col("reach") * (1 + 1e-9))  # leaves room for rounding
                .select("x", "y", F.col("cx").alias("up_x"), F.col("cy").alias("up_y")))
    dx, dy = F.col("px") - F.col("x"), F.col("py") - F.col("y")
    found = (near.withColumnsRenamed({"up_x": "cx", "up_y": "cy"})
             .join(points.select("*", *cell(leaf)), ["cx", "cy"])
             .groupBy("x", "y").agg(F.min(F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), value)).alias("n")))
    return found.select("x", "y", "n.distance", f"n.{value}")


def locate_artworks(art: DataFrame, addr: DataFrame) -> DataFrame:
    """Each clean artwork with the nearest clean address that has a quarter, and its quarter."""
    homes = addr.where("quarter IS NOT NULL").select("x", "y", F.struct("adres_id", "quarter").alias("address"))
    return (art.join(nearest_points(art, homes, "address"), ["x", "y"], "left")
            .select("kunstwerk_id", "naam", "jaar", "address.adres_id", "address.quarter", "distance"))


def artwork_quarters(pairs: DataFrame) -> DataFrame:
    """Earliest year per ``(naam, quarter)`` among the pairs; NULL quarter is a group."""
    return pairs.groupBy("naam", "quarter").agg(F.min("jaar").alias("jaar"))


def oldest_per_quarter(pairs: DataFrame) -> DataFrame:
    """Earliest artwork year per quarter among the pairs."""
    return pairs.groupBy("quarter").agg(F.min("jaar").alias("jaar"))


def quarters_by_age(oldest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` quarters with the oldest nearby artworks, ranked from 1.

    A top-n (``TakeOrderedAndProject``) keeps only ``n`` rows per task; the
    rank is then numbered over those ``n`` rows.
    """
    top = oldest.orderBy(F.col("jaar").asc(), F.col("quarter").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("jaar").asc(), F.col("quarter").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "quarter", "jaar")


def quarters_without_art(addr: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct address quarters equal to no matched quarter (outer-join meaning).

    A NULL quarter equals nothing, so it is kept whenever some address has it.
    """
    matched = pairs.select("quarter").distinct()
    return addr.select("quarter").distinct().join(
        matched, addr["quarter"] == matched["quarter"], "left_anti")


QUARTERS_NOT_IN_SQL = """
SELECT DISTINCT quarter
FROM {addresses}
WHERE quarter IS NOT NULL
  AND quarter NOT IN (SELECT quarter FROM {matched})
"""


def quarters_not_in(spark: SparkSession, addr: DataFrame, pairs: DataFrame,
                    max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct non-NULL address quarters NOT IN the matched quarters, null-aware.

    Runs as SQL, so one NULL among the matched quarters empties the result.
    Spark evaluates a null-aware NOT IN by broadcasting the subquery, so the
    distinct matched quarters are checkpointed and counted first; above
    ``max_broadcast_rows`` the same answer comes from a shuffled anti join
    (empty when a NULL quarter matched).
    """
    shared_dir(spark)
    matched = pairs.select("quarter").distinct().checkpoint(eager=True)
    if matched.count() <= max_broadcast_rows:
        return spark.sql(QUARTERS_NOT_IN_SQL, addresses=addr.select("quarter"), matched=matched)
    if not matched.where(F.col("quarter").isNull()).isEmpty():
        return addr.select("quarter").where(F.lit(False))
    return (addr.select("quarter").where(F.col("quarter").isNotNull()).distinct()
            .join(matched, "quarter", "left_anti"))


def unmatched_artworks(art: DataFrame, pairs: DataFrame) -> DataFrame:
    """Clean artworks whose name equals no matched artwork's name; copies kept."""
    matched = pairs.select("naam").distinct()
    return art.join(matched, "naam", "left_anti").select("kunstwerk_id", "naam", "jaar")


def describe_years(art: DataFrame) -> DataFrame:
    """One row: count, mean, sample stddev (NULL below 2 rows), min and max of ``jaar``."""
    return art.agg(F.count("jaar").alias("n"), F.avg("jaar").alias("mean"),
                   F.stddev_samp("jaar").alias("stddev"),
                   F.min("jaar").alias("min"), F.max("jaar").alias("max"))
