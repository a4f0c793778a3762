"""Geo operators: number parsing, reprojection, and the grid band join
against a brute-force pairing."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.functions import geo as G
from quarry.functions.sql import register
from quarry.operators import geo
from quarry.plans import geo as geo_jobs
from quarry.sources.tables import read_table
from tests.conftest import rows_of


def test_dutch_and_comma_numbers(spark):
    cases = [("185000,5", 185000.5, 185000.5), ("-3,25", -3.25, -3.25), ("1.234,5", 1234.5, None),
             ("12,5 m", 12.5, None), ("51.84", 5184.0, 51.84), ("0", 0.0, 0.0), ("n/a", None, None),
             ("", None, None), (None, None, None), ("185.123,456", 185123.456, None), ("-", None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(G.dutch_number("s").alias("d"), G.comma_decimal("s").alias("c")).collect()
    assert [(r.d, r.c) for r in got] == [(d, c) for _, d, c in cases]


def test_years(spark):
    vals = ["1973", "1973.0", "1973.9", "ca. 1920", "onbekend", "", None]
    got = [r.y for r in spark.createDataFrame([(v,) for v in vals], "s string")
           .select(G.decimal_year("s").alias("y")).collect()]
    assert got == [1973, 1973, 1973, None, None, None, None]


def test_rd_origin_and_round_trip(spark):
    pts = [(155000.0, 463000.0)] + [(float(x), float(y)) for x in range(20000, 280001, 10000)
                                   for y in range(310000, 620001, 10000)]
    df = spark.createDataFrame(pts, "x double, y double")
    lat, lon = G.rd_to_wgs84("x", "y")
    ll = df.select("x", "y", lat.alias("lat"), lon.alias("lon"))
    x2, y2 = G.wgs84_to_rd("lat", "lon")
    back = ll.select("x", "y", "lat", "lon", x2.alias("x2"), y2.alias("y2")).collect()
    origin = back[0]
    assert origin.lat == pytest.approx(52.15517440, abs=1e-12) and origin.lon == pytest.approx(5.38720621, abs=1e-12)
    assert max(max(abs(r.x - r.x2), abs(r.y - r.y2)) for r in back) < 0.01


def test_band_join_equals_brute_force(spark):
    rng = random.Random(7)
    r = 10.0
    left = [(i, round(rng.uniform(-50, 50), 1), round(rng.uniform(-50, 50), 1)) for i in range(300)]
    right = [(j, round(rng.uniform(-50, 50), 1), round(rng.uniform(-50, 50), 1)) for j in range(400)]
    # exact edges: r apart on one axis (no match), both axes just inside (corner, match), negatives
    left += [(1000, 0.0, 0.0), (1001, -10.0, -10.0), (1002, 5.0, 5.0)]
    right += [(2000, 10.0, 0.0), (2001, -19.99, -0.01), (2002, 14.99, 14.99), (2003, -20.0, -10.0)]
    ldf = spark.createDataFrame(left, "id long, x double, y double")
    rdf = spark.createDataFrame(right, "rid long, x double, y double")
    got = {(row.id, row.rid) for row in geo.band_join(ldf, rdf, r).collect()}
    expect = {(a, b) for a, ax, ay in left for b, bx, by in right if abs(ax - bx) < r and abs(ay - by) < r}
    assert got == expect
    assert (1000, 2000) not in got and (1002, 2002) in got and (1001, 2001) in got and (1001, 2003) not in got


def test_band_join_plans_as_equi_join(spark, sf001):
    plan = geo_jobs.band_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_quarter_semantics(spark):
    addr = spark.createDataFrame([(1, "A", 0.0), (2, "A ", 100.0), (3, None, 200.0), (4, "B", 300.0)],
                                 "adres_id long, quarter string, x double").withColumn("y", F.lit(0.0))
    art = spark.createDataFrame([(10, "Zonder titel", 1900, 1.0), (11, "Zonder titel", 1950, 500.0),
                                 (12, "Vogel", 1800, 201.0)],
                                "kunstwerk_id long, naam string, jaar int, x double").withColumn("y", F.lit(0.0))
    pairs = geo.artwork_address_pairs(art, addr, 10)
    # the NULL quarter matched, but NULL equals nothing, so it stays
    assert sorted(r.quarter or "-" for r in geo.quarters_without_art(addr, pairs).collect()) == ["-", "A ", "B"]
    assert geo.quarters_not_in(spark, addr, pairs).count() == 0  # a matched quarter is NULL
    only_a = pairs.where("quarter IS NOT NULL")
    assert sorted(r.quarter for r in geo.quarters_not_in(spark, addr, only_a).collect()) == ["A ", "B"]
    # the shuffled form used for large matched sets gives the same answers
    assert geo.quarters_not_in(spark, addr, pairs, max_broadcast_rows=0).count() == 0
    assert sorted(r.quarter for r in geo.quarters_not_in(spark, addr, only_a, max_broadcast_rows=0).collect()) == \
        ["A ", "B"]
    # both 'Zonder titel' artworks go once either matched
    assert [r.kunstwerk_id for r in geo.unmatched_artworks(art, pairs).collect()] == []
    assert sorted(r.kunstwerk_id for r in geo.unmatched_artworks(art, only_a).collect()) == [12]


def test_describe_years_edge_sizes(spark):
    one = spark.createDataFrame([(1973,)], "jaar int")
    r = geo.describe_years(one).collect()[0]
    assert (r.n, r.mean, r.stddev, r.min, r.max) == (1, 1973.0, None, 1973, 1973)
    r = geo.describe_years(one.limit(0)).collect()[0]
    assert (r.n, r.mean, r.stddev, r.min, r.max) == (0, None, None, None, None)


def test_quarters_by_age_nulls_last_and_ranked(spark):
    df = spark.createDataFrame([("B", 1900), (None, 1900), ("A", 1900), ("C", 1800)], "quarter string, jaar int")
    got = [(r.rank, r.quarter, r.jaar) for r in geo.quarters_by_age(df, 3).collect()]
    assert got == [(1, "C", 1800), (2, "A", 1900), (3, "B", 1900)]


def test_sql_functions_equal_dataframe_functions(spark, sf001):
    register(spark)
    got = {(r.kind, r.id): r for r in geo_jobs.sql_functions(spark, sf001).collect()}
    parsed = geo.addresses_parsed(spark.read.parquet(f"{sf001}/addresses.parquet"))
    lat, lon = G.rd_to_wgs84("x", "y")
    for r in parsed.select("adres_id", "x", "y", lat.alias("lat"), lon.alias("lon")).collect():
        g = got[("address", r.adres_id)]
        assert (g.x, g.y, g.lat, g.lon) == (r.x, r.y, r.lat, r.lon)
    art = geo.artworks_parsed(spark.read.parquet(f"{sf001}/artworks.parquet"))
    for r in art.select("kunstwerk_id", "x", "y", "jaar").collect():
        g = got[("artwork", r.kunstwerk_id)]
        assert (g.x, g.y, g.jaar) == (r.x, r.y, r.jaar)
    plan = geo_jobs.sql_functions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_load_writes_clean_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "addr")
    clean = geo_jobs.load_addresses(spark, odd, out)
    raw = spark.read.parquet(f"{odd}/addresses.parquet")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantine.count() == raw.count()
    assert quarantine.count() > 0 and clean.where("x = 0 OR y = 0 OR x IS NULL").count() == 0
    out = str(tmp_path / "art")
    clean = geo_jobs.load_artworks(spark, odd, out)
    assert clean.count() + spark.read.parquet(f"{out}/quarantine").count() == \
        spark.read.parquet(f"{odd}/artworks.parquet").count()


def _py_dutch(s):
    if s is None:
        return None
    prefix = re.match(r"-?[0-9.]*,?[0-9]*", s).group(0)
    return float(prefix.replace(".", "").replace(",", ".")) if re.search("[0-9]", prefix) else None


def _py_decimal(s):
    if s is None or not re.fullmatch(r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*"
                                     r"|\s*[+-]?(?i:nan|inf|infinity)\s*", s):
        return None
    return float(s)


def test_number_rules_on_random_text(spark):
    rng = random.Random(11)
    alphabet = "0123456789..,,--+ eEdfx"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += ["1d", "2f", "0x1p3", "1_000", " 7 ", "NaN", "-inf", "1973.0", "1973d", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(G.dutch_number("s").alias("d"), G.comma_decimal("s").alias("c"),
                    G.decimal_year("s").alias("y")).collect()

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and
                                             (a == b or (math.isnan(a) and math.isnan(b))))
    for t, r in zip(texts, got):
        comma = _py_decimal(t.replace(",", ".")) if t is not None else None
        year = _py_decimal(t)
        year = int(year) if year is not None and math.isfinite(year) and abs(year) < 2 ** 31 else None
        assert same(r.d, _py_dutch(t)) and same(r.c, comma) and r.y == year, (t, r)


def test_band_join_without_broadcast_is_the_same(spark, monkeypatch):
    rng = random.Random(9)
    left = [(i, rng.uniform(0, 200), rng.uniform(0, 200)) for i in range(200)]
    right = [(j, rng.uniform(0, 200), rng.uniform(0, 200)) for j in range(300)]
    ldf = spark.createDataFrame(left, "id long, x double, y double")
    rdf = spark.createDataFrame(right, "rid long, x double, y double")
    broadcast = {(r.id, r.rid) for r in geo.band_join(ldf, rdf, 10.0).collect()}
    monkeypatch.setattr(geo, "BAND_BROADCAST_MAX_ROWS", 0)
    shuffled = geo.band_join(ldf, rdf, 10.0)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.rid) for r in shuffled.collect()} == broadcast
    assert "NestedLoopJoin" not in plan


def test_band_join_skips_points_without_a_finite_position(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0), (2, float("inf"), 0.0), (3, float("nan"), 1.0), (4, None, 0.0)],
                                 "id long, x double, y double")
    right = spark.createDataFrame([(10, 1.0, 1.0), (11, float("inf"), 0.0), (12, 5.0, float("-inf"))],
                                  "rid long, x double, y double")
    assert [(r.id, r.rid) for r in geo.band_join(left, right, 10.0).collect()] == [(1, 10)]


@pytest.mark.parametrize("keep", ["x_coord = '185123,4'", "x_coord = '0'", "false"])
def test_loaders_take_exports_of_only_good_only_bad_and_no_rows(spark, tmp_path, keep):
    rows = [(1, "A", "1", "1", "Oost", "185123,4", "428000,1"), (2, "B", "2", "2", "Oost", "0", "0")]
    columns = "adres_id long, straat string, huisnummer string, postcode string, wijk_oms string, x_coord string, y_coord string"
    spark.createDataFrame(rows, columns).where(keep).write.parquet(str(tmp_path / "addresses.parquet"))
    clean = geo_jobs.load_addresses(spark, str(tmp_path), str(tmp_path / "out"))
    assert clean.count() == (1 if "185123" in keep else 0)


def _nearest_by_brute_force(art, addr):
    homes = [a for a in addr.collect() if a.quarter is not None]
    expect = []
    for w in art.collect():
        best = min(((math.sqrt((a.x - w.x) ** 2 + (a.y - w.y) ** 2), a.adres_id, a.quarter) for a in homes), default=(None,) * 3)
        expect.append((w.kunstwerk_id, w.naam, w.jaar, best[1], best[2], best[0]))
    return rows_of(expect)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_located_artworks_match_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    art = geo.clean_artworks(read_table(spark, tables_dir, "artworks"))
    addr = geo.clean_addresses(read_table(spark, tables_dir, "addresses"))
    assert rows_of(geo.locate_artworks(art, addr).collect()) == _nearest_by_brute_force(art, addr)


def test_nearest_address_far_away_tied_and_missing(spark):
    # made-up points: a tie, a place on the address, one far outside, negative coordinates
    art = spark.createDataFrame([(1, "a", 1900, 5.0, 0.0), (2, "b", 1900, 0.0, 0.0), (3, "b", 1901, -9e6, 4e6), (4, "d", 1902, 1e5, -70.0)],
                                "kunstwerk_id long, naam string, jaar int, x double, y double")
    addr = spark.createDataFrame([(9, "q", 10.0, 0.0), (8, "r", 0.0, 0.0), (7, "s", 0.0, 0.0), (6, None, 5.0, 0.0), (5, "t", 99_000.0, -64.0)],
                                 "adres_id long, quarter string, x double, y double")
    got = geo.locate_artworks(art, addr)
    assert rows_of(got.collect()) == _nearest_by_brute_force(art, addr)
    assert {r.kunstwerk_id: r.adres_id for r in got.collect()} == {1: 7, 2: 7, 3: 7, 4: 5}
    assert {r.adres_id for r in geo.locate_artworks(art, addr.where("false")).collect()} == {None}
