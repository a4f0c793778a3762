"""Geo jobs over the ``addresses`` and ``artworks`` exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import geo
from quarry.session import fresh_dir
from quarry.sources.tables import read_table
from quarry.sources.views import register_views


def _addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "addresses")


def _artworks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artworks")


def _write_split(parsed: DataFrame, flag: str, out_dir: str, clean: list, raw: list[str]) -> DataFrame:
    """Write rows with ``flag`` to ``out_dir/clean`` and all others to ``out_dir/quarantine``; returns the
    clean table. Either may be empty."""
    good = F.coalesce(F.col(flag), F.lit(False))
    parsed.where(~good).select(*raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    kept = parsed.where(good).select(*clean)
    kept.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return parsed.sparkSession.read.schema(kept.schema).parquet(f"{out_dir}/clean")


def load_addresses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean address points to ``out_dir/clean``; rows without a location, with
    their raw values, to ``out_dir/quarantine``. Returns the clean table."""
    return _write_split(
        geo.addresses_parsed(_addresses(spark, tables_dir)), "located", out_dir or fresh_dir(spark, "load_addresses"),
        ["adres_id", "straat", F.col("wijk_oms").alias("quarter"), "x", "y"],
        ["adres_id", "straat", "huisnummer", "postcode", "wijk_oms", "x_coord", "y_coord"])


def load_artworks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean artworks (year, degrees, RD metres) to ``out_dir/clean``; rows
    missing a year or location to ``out_dir/quarantine``. Returns the clean table."""
    return _write_split(
        geo.artworks_parsed(_artworks(spark, tables_dir)), "complete", out_dir or fresh_dir(spark, "load_artworks"),
        ["kunstwerk_id", "naam", "jaar", "lat", "lon", "x", "y"],
        ["kunstwerk_id", "naam", "kunstenaar", "latitude", "longitude", "bouwjaar", "materiaal"])


def parse_locale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address coordinates parsed by the Dutch number rule, no row dropped."""
    return geo.parse_locale_numbers(_addresses(spark, tables_dir))


def parse_comma_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artwork degrees with ',' read as '.', no row dropped."""
    return geo.parse_comma_decimals(_artworks(spark, tables_dir))


def drop_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose parsed coordinates are present and non-zero."""
    return geo.drop_unlocated(_addresses(spark, tables_dir))


def reproject_rd_to_wgs84(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean addresses in WGS84 degrees."""
    return geo.reproject_rd_to_wgs84(_addresses(spark, tables_dir))


def reproject_wgs84_to_rd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks with parseable degrees in RD metres."""
    return geo.reproject_wgs84_to_rd(_artworks(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (geo.clean_artworks(_artworks(spark, tables_dir)),
            geo.clean_addresses(_addresses(spark, tables_dir)))


def _pairs(spark: SparkSession, tables_dir: str, r: float) -> DataFrame:
    art, addr = _clean(spark, tables_dir)
    return geo.artwork_address_pairs(art, addr, r)


def band_join(spark: SparkSession, tables_dir: str, r: float = 20.0) -> DataFrame:
    """Artwork-address pairs within a square of half-side ``r`` metres."""
    return _pairs(spark, tables_dir, r)


def locate_artworks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every artwork placed in the quarter of its nearest address, however far away that is."""
    return geo.locate_artworks(*_clean(spark, tables_dir))


def artwork_quarters(spark: SparkSession, tables_dir: str, r: float = 20.0) -> DataFrame:
    """Earliest year per artwork name and quarter among nearby pairs."""
    return geo.artwork_quarters(_pairs(spark, tables_dir, r))


def oldest_per_quarter(spark: SparkSession, tables_dir: str, r: float = 20.0) -> DataFrame:
    """Earliest nearby artwork year per quarter."""
    return geo.oldest_per_quarter(_pairs(spark, tables_dir, r))


def quarters_by_age(spark: SparkSession, tables_dir: str, r: float = 20.0, n: int = 20) -> DataFrame:
    """The ``n`` quarters with the oldest nearby artworks, ranked."""
    return geo.quarters_by_age(geo.oldest_per_quarter(_pairs(spark, tables_dir, r)), n)


def quarters_without_art(spark: SparkSession, tables_dir: str, r: float = 10.0) -> DataFrame:
    """Quarters none of whose addresses has an artwork nearby (outer-join meaning)."""
    art, addr = _clean(spark, tables_dir)
    return geo.quarters_without_art(addr, geo.artwork_address_pairs(art, addr, r))


def quarters_not_in(spark: SparkSession, tables_dir: str, r: float = 10.0) -> DataFrame:
    """The same question with SQL's null-aware NOT IN."""
    art, addr = _clean(spark, tables_dir)
    return geo.quarters_not_in(spark, addr, geo.artwork_address_pairs(art, addr, r))


def unmatched_artworks(spark: SparkSession, tables_dir: str, r: float = 10.0) -> DataFrame:
    """Artworks whose name matched no nearby address, copies kept."""
    art, addr = _clean(spark, tables_dir)
    return geo.unmatched_artworks(art, geo.artwork_address_pairs(art, addr, r))


def describe_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of clean artwork years."""
    return geo.describe_years(geo.clean_artworks(_artworks(spark, tables_dir)))


QUARTER_AGES_SQL = """
SELECT quarter, min(jaar) AS jaar
FROM artwork_address_pairs
GROUP BY quarter
ORDER BY jaar, quarter
"""


def quarter_ages(spark: SparkSession, tables_dir: str, radius: float = 20.0,
                 out_dir: str | None = None) -> DataFrame:
    """From the raw exports: each quarter's oldest nearby artwork year, oldest first.

    Cleans and reprojects both exports (written under ``out_dir``), registers
    the clean tables and their pairs as views ``addresses_clean``,
    ``artworks_clean`` and ``artwork_address_pairs``, aggregates in SQL and
    writes the ordered result to ``out_dir/quarter_ages``.
    """
    out_dir = out_dir or fresh_dir(spark, "quarter_ages")
    addr = load_addresses(spark, tables_dir, f"{out_dir}/addresses")
    art = load_artworks(spark, tables_dir, f"{out_dir}/artworks")
    register_views(addresses_clean=addr, artworks_clean=art,
                   artwork_address_pairs=geo.artwork_address_pairs(art, addr, radius))
    spark.sql(QUARTER_AGES_SQL).write.mode("overwrite").parquet(f"{out_dir}/quarter_ages")
    return spark.read.parquet(f"{out_dir}/quarter_ages").orderBy("jaar", "quarter")


def unmatched_profile(spark: SparkSession, tables_dir: str, radius: float = 10.0,
                      out_dir: str | None = None) -> DataFrame:
    """From the raw exports: year statistics of artworks whose name matched no
    address within ``radius`` metres. Both exports are cleaned, reprojected
    and written before they are joined."""
    out_dir = out_dir or fresh_dir(spark, "unmatched_profile")
    addr = load_addresses(spark, tables_dir, f"{out_dir}/addresses")
    art = load_artworks(spark, tables_dir, f"{out_dir}/artworks")
    pairs = geo.artwork_address_pairs(art, addr, radius)
    return geo.describe_years(geo.unmatched_artworks(art, pairs))


SQL_FUNCTIONS_SQL = """
SELECT 'address' AS kind, adres_id AS id,
       dutch_number(x_coord) AS x, dutch_number(y_coord) AS y,
       rd_to_lat(dutch_number(x_coord), dutch_number(y_coord)) AS lat,
       rd_to_lon(dutch_number(x_coord), dutch_number(y_coord)) AS lon,
       CAST(NULL AS INT) AS jaar
FROM addresses
UNION ALL
SELECT 'artwork' AS kind, kunstwerk_id AS id,
       wgs84_to_rd_x(comma_decimal(latitude), comma_decimal(longitude)) AS x,
       wgs84_to_rd_y(comma_decimal(latitude), comma_decimal(longitude)) AS y,
       comma_decimal(latitude) AS lat, comma_decimal(longitude) AS lon,
       decimal_year(bouwjaar) AS jaar
FROM artworks
"""


def sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports parsed and reprojected in SQL with the registered functions.

    One row per address and per artwork: ``kind, id, x, y, lat, lon, jaar``.
    """
    from quarry.functions.sql import register

    register(spark)
    register_views(addresses=_addresses(spark, tables_dir), artworks=_artworks(spark, tables_dir))
    return spark.sql(SQL_FUNCTIONS_SQL)
