"""Tile-keyed radius join and circle covers against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.geodesy import haversine_m
from tessera.functions.geohash import geohash
from tessera.operators.exposure import poi_exposure, total_exposure
from tessera.operators.geometry import within_radius
from tessera.operators.proximity import cover_circles, pairs_by_centre, radius_join

R = 6371000.0


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    x = min(1.0, x)
    return 2 * R * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def scatter(rnd, centre, n, spread_m):
    """Made-up points for the test, spread around a centre."""
    lat0, lon0 = centre
    out = []
    for _ in range(n):
        dlat = rnd.uniform(-1, 1) * spread_m / 111_000
        coslat = max(math.cos(math.radians(lat0)), 1e-6)
        dlon = rnd.uniform(-1, 1) * spread_m / (111_000 * coslat)
        lat = max(-90.0, min(90.0, lat0 + dlat))
        lon = (lon0 + dlon + 180) % 360 - 180
        out.append((lat, lon))
    return out


# Awkward centres: both poles, the antimeridian from both sides, the Arctic,
# and the latitudes where the join switches grid precision.
CENTRES = [(90.0, 0.0), (-89.9996, 50.0), (0.0, 180.0), (0.0, -180.0), (78.2, 15.6), (89.9856, 10.0), (0.0, 0.0),
           (60.0, 5.0), (-79.9998, 5.0), (89.0, 5.0), (89.9, -5.0), (-89.9003, 179.9999)]


@pytest.fixture(scope="module")
def points_and_pois(spark):
    rnd = random.Random(11)
    pts = []
    for c in CENTRES:
        pts += scatter(rnd, c, 400, 150)
    pts += [pts[3], pts[3]]  # repeated rows count each time
    pois = [(i, lat, lon) for i, (lat, lon) in enumerate(CENTRES)]
    pois += [(100 + i, lat, lon) for i, (lat, lon) in enumerate(scatter(rnd, (0.0, 179.9995), 10, 80))]
    sig = spark.createDataFrame(pts, "latitude double, longitude double")
    poi = spark.createDataFrame(pois, "poi_id long, latitude double, longitude double")
    return pts, pois, sig, poi


def brute(pts, pois, r):
    out = {}
    for pid, a, b in pois:
        out[pid] = sum(1 for c, d in pts if hav(a, b, c, d) <= r)
    return out


@pytest.mark.parametrize("radius", [0.0, 25.0, 60.0, 150.0, 500.0])
def test_radius_join_equals_brute_force(points_and_pois, radius):
    pts, pois, sig, poi = points_and_pois
    got = {r.poi_id: r.signal_count for r in poi_exposure(sig, poi, radius).collect()}
    assert got == brute(pts, pois, radius)


def test_pairs_unique_and_independent_of_precision(points_and_pois):
    _, _, sig, poi = points_and_pois
    sig = sig.withColumn("sid", F.monotonically_increasing_id())
    base = None
    for p in (5, 6, 7, 8):
        pairs = radius_join(sig, poi, 60.0, precision=p)
        assert pairs.groupBy("poi_id", "sid").count().where("count > 1").count() == 0
        got = sorted((r.poi_id, r.sid) for r in pairs.select("poi_id", "sid").collect())
        base = base or got
        assert got == base


def test_broadcast_and_shuffled_join_agree(points_and_pois):
    _, _, sig, poi = points_and_pois
    a = sorted(tuple(r) for r in radius_join(sig, poi, 60.0, broadcast_centres=True).select("poi_id", "latitude").collect())
    b = sorted(tuple(r) for r in radius_join(sig, poi, 60.0, broadcast_centres=False).select("poi_id", "latitude").collect())
    assert a == b


def test_no_signals_scores_zero(spark):
    poi = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 10.0)], "poi_id long, latitude double, longitude double")
    sig = spark.createDataFrame([], "latitude double, longitude double")
    scores = poi_exposure(sig, poi)
    assert sorted(tuple(r) for r in scores.collect()) == [(1, 0), (2, 0)]
    assert total_exposure(scores).collect()[0][0] == 0


def test_one_signal_near_two_pois_counts_twice(spark):
    poi = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0003)], "poi_id long, latitude double, longitude double")
    sig = spark.createDataFrame([(0.0, 0.00015)], "latitude double, longitude double")
    scores = poi_exposure(sig, poi)
    assert sorted(tuple(r) for r in scores.collect()) == [(1, 1), (2, 1)]
    assert total_exposure(scores).collect()[0][0] == 2


def test_cover_holds_every_cell_of_nearby_points(spark, points_and_pois):
    pts, pois, sig, poi = points_and_pois
    cover = {(r.poi_id, r.geo_hash) for r in cover_circles(poi, 60.0, 7).collect()}
    tiles = sig.select("latitude", "longitude", geohash("latitude", "longitude", 7).alias("g")).collect()
    for pid, a, b in pois:
        for t in tiles:
            if hav(a, b, t.latitude, t.longitude) <= 60.0:
                assert (pid, t.g) in cover
    own = cover_circles(poi, 60.0, 7).where("is_own").groupBy("poi_id").count().collect()
    assert all(r["count"] == 1 for r in own) and len(own) == len(pois)


def test_polar_cover_touches_every_column_of_the_polar_row(spark):
    poi = spark.createDataFrame([(1, 90.0, 0.0)], "poi_id long, latitude double, longitude double")
    cells = cover_circles(poi, 60.0, 7).where(F.col("geo_hash").startswith("zzz") | F.col("geo_hash").startswith("b"))
    assert cover_circles(poi, 60.0, 7).count() >= 2 ** 18
    assert cells.count() > 0


def _cell_min_distance(lat, lon, south, north, west, east, n=400):
    """Brute force: smallest distance from (lat, lon) to a cell, by sampling its edges."""
    import numpy as np

    if south <= lat <= north and west <= lon <= east:
        return 0.0
    t = np.linspace(0.0, 1.0, n)
    la = np.concatenate([south + (north - south) * t, south + (north - south) * t, np.full(n, south), np.full(n, north)])
    lo = np.concatenate([np.full(n, west), np.full(n, east), west + (east - west) * t, west + (east - west) * t])
    p1, p2 = np.radians(lat), np.radians(la)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lo - lon) / 2) ** 2
    return float((2 * R * np.arctan2(np.sqrt(np.minimum(a, 1)), np.sqrt(1 - np.minimum(a, 1)))).min())


def test_cover_is_exact_for_pois(spark, sf01):
    pois = spark.read.parquet(f"{sf01}/pois.parquet").where(
        "latitude between -85 and 85 and longitude between -180 and 180 and not isnan(latitude) and not isnan(longitude)"
    ).select("poi_id", "latitude", "longitude")
    cover = {(r.poi_id, r.geo_hash) for r in cover_circles(pois, 60.0, 7).collect()}
    nx, ny = 18, 17
    sx, sy = 360.0 / 2**nx, 180.0 / 2**ny
    cells = []
    for p in pois.collect():
        ix = min(math.floor(p.longitude / sx) + 2 ** (nx - 1), 2**nx - 1)
        iy = min(math.floor(p.latitude / sy) + 2 ** (ny - 1), 2**ny - 1)
        for dx in range(-6, 7):
            for dy in range(-2, 3):
                cells.append((p.poi_id, p.latitude, p.longitude, (ix + dx) % 2**nx, iy + dy))
    df = spark.createDataFrame(cells, "poi_id long, lat double, lon double, ix long, iy long")
    from tessera.functions.geohash import cell_bounds, encode_cells

    b = cell_bounds(F.col("ix"), F.col("iy"), 7)
    rows = df.select("poi_id", "lat", "lon", encode_cells("ix", "iy", 7).alias("g"), *[v.alias(k) for k, v in b.items()]).collect()
    for r in rows:
        d = _cell_min_distance(r.lat, r.lon, r.south, r.north, r.west, r.east)
        if d <= 59.5:
            assert (r.poi_id, r.g) in cover, (r.poi_id, r.g, d)
        elif d > 60.5:
            assert (r.poi_id, r.g) not in cover, (r.poi_id, r.g, d)


def test_broadcast_only_under_the_size_limit(spark, points_and_pois):
    pts, pois, sig, poi = points_and_pois

    def plan(df):
        df.write.format("noop").mode("overwrite").save()
        return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    assert "BroadcastHashJoin" in plan(radius_join(sig, poi, 60.0))
    spark.conf.set("tessera.join.broadcastMaxRows", "5")
    try:
        small_limit = radius_join(sig, poi, 60.0)
        text = plan(small_limit)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        got = {r.poi_id: r["count"] for r in small_limit.groupBy("poi_id").count().collect()}
        want = {k: v for k, v in brute(pts, pois, 60.0).items() if v}
        assert got == want
    finally:
        spark.conf.unset("tessera.join.broadcastMaxRows")


def test_pairs_do_not_depend_on_the_broadcast_limit(spark):
    points = spark.createDataFrame([(1, 89.9, 10.0), (2, 74.99, 10.0), (3, 0.0, 179.99)], "id long, latitude double, longitude double")
    centres = spark.createDataFrame([(1, 89.9, 11.0), (2, 75.0, 10.1), (3, 0.0, -179.98)], "poi_id long, latitude double, longitude double")
    found = []
    try:
        for limit in ("1000000", "300", "20"):
            spark.conf.set("tessera.join.broadcastMaxRows", limit)
            found.append(sorted((r.id, r.poi_id) for r in radius_join(points, centres, 5200.0).collect()))
    finally:
        spark.conf.unset("tessera.join.broadcastMaxRows")
    assert found == [[(1, 1), (2, 2), (3, 3)]] * 3


def test_radius_filter_over_the_antimeridian_and_a_pole(spark):
    rows = [(float(lat), float(lon)) for lat in (-90, -89.99, 0, 0.01, 89.99, 90) for lon in (-180, -179.99, 0, 90, 179.99, 180)]
    points = spark.createDataFrame(rows, "latitude double, longitude double")
    for lat, lon in ((0.0, 179.995), (0.0, -180.0), (89.995, 0.0), (0.005, 90.0)):
        plain = points.withColumn("d", haversine_m("latitude", "longitude", F.lit(lat), F.lit(lon))).where("d <= 3000").count()
        assert within_radius(points, lat, lon, 3000.0).count() == plain > 0


@pytest.mark.parametrize("radius", [0.0, 60.0, 500.0, 8_000.0, 6_000_000.0])
def test_pairs_by_centre_equal_brute_force_and_share_a_partition(points_and_pois, radius):
    pts, pois, sig, poi = points_and_pois
    pairs = pairs_by_centre(sig, poi, radius).withColumn("part", F.spark_partition_id())
    rows = pairs.groupBy("poi_id").agg(F.count("*").alias("n"), F.countDistinct("part", "home").alias("places")).collect()
    assert {r.poi_id: r.n for r in rows} == {k: v for k, v in brute(pts, pois, radius).items() if v}
    assert all(r.places == 1 for r in rows)


def test_pairs_of_a_centre_are_grouped_without_a_shuffle(points_and_pois):
    _, _, sig, poi = points_and_pois
    counts = pairs_by_centre(sig, poi, 60.0).groupBy("home", "poi_id").agg(F.countDistinct("latitude"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("ShuffledHashJoin")]
