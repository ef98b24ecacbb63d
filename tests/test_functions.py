"""Column functions: geohash, distance, midpoint and UTC time parts."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.geodesy import haversine_m, midpoint
from tessera.functions.geohash import cell_bounds, decode_cells, encode_cells, geohash
from tessera.functions.timeparts import label_padded, label_plain, with_utc_parts

KNOWN = [
    (57.64911, 10.40744, "u4pruyd"),
    (42.6, -5.6, "ezs42e4"),
    (0.0, 0.0, "s000000"),
    (-1e-20, -1e-20, "7zzzzzz"),
    (90.0, 180.0, "zzzzzzz"),
    (-90.0, -180.0, "0000000"),
    (4.970627, 4.970627, "s0gs30g"),
]


def test_known_hashes(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in KNOWN], "lat double, lon double")
    got = [r[0] for r in df.select(geohash("lat", "lon", 7)).collect()]
    assert got == [h for _, _, h in KNOWN]


def test_unusable_positions_have_no_tile(spark):
    rows = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.5)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(geohash("lat", "lon", 7)).collect()] == [None] * 5


def test_decode_bounds_and_round_trip(spark):
    df = spark.createDataFrame([("u4pruyd",)], "g string")
    ix, iy = decode_cells("g", 7)
    b = cell_bounds(ix, iy, 7)
    r = df.select(ix.alias("ix"), iy.alias("iy"), *[v.alias(k) for k, v in b.items()],
                  encode_cells(ix, iy, 7).alias("again")).collect()[0]
    assert (r.ix, r.iy) == (138650, 107514)
    assert r.south == 57.64801025390625 and r.north == 57.649383544921875
    assert r.west == 10.40679931640625 and r.east == 10.408172607421875
    assert r.again == "u4pruyd"


def test_prefix_law_and_point_in_tile(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(2000)]
    pts += [(k * 180.0 / 2**17 - 90, j * 360.0 / 2**18 - 180) for k, j in [(1, 1), (65536, 131072), (131071, 262143)]]
    df = spark.createDataFrame(pts, "lat double, lon double")
    cols = [geohash("lat", "lon", p).alias(f"p{p}") for p in range(1, 13)]
    g7 = F.col("p7")
    ix, iy = decode_cells(g7, 7)
    b = cell_bounds(ix, iy, 7)
    rows = df.select("lat", "lon", *cols, *[v.alias(k) for k, v in b.items()]).collect()
    for r in rows:
        for p in range(1, 12):
            assert r[f"p{p + 1}"].startswith(r[f"p{p}"])
        assert r.south <= r.lat <= r.north and r.west <= r.lon <= r.east


DISTANCES = [
    ((0, 0), (0.000539, 0), 59.934),
    ((0, 0), (0.00054, 0), 60.045),
    ((0, 179.9999), (0, -179.9999), 22.239),
    ((80, 0), (80, 0.003), 57.926),
    ((0, 0), (0, 1), 111194.927),
    ((0, 0), (0, 180), 20015086.796),
]


def test_distances(spark):
    rows = [tuple(float(v) for v in (a[0], a[1], b[0], b[1])) for a, b, _ in DISTANCES]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    for g, (_, _, want) in zip(got, DISTANCES):
        assert g == pytest.approx(want, abs=1e-3)


def test_midpoints(spark):
    cases = [((0, 0), (0, 90), (0, 45)), ((10, 20), (30, 20), (20, 20)),
             ((45, 0), (45, 90), (54.7356103, 45)), ((0, 179), (0, -177), (0, -179))]
    df = spark.createDataFrame([tuple(float(v) for v in (a[0], a[1], b[0], b[1])) for a, b, _ in cases], "a double, b double, c double, d double")
    la, lo = midpoint("a", "b", "c", "d")
    for r, (_, _, want) in zip(df.select(la, lo).collect(), cases):
        assert r[0] == pytest.approx(want[0], abs=1e-7) and r[1] == pytest.approx(want[1], abs=1e-7)


def test_utc_parts_ignore_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = spark.createDataFrame([(1648800000000,), (-1,), (1772323200000,)], "utc_timestamp long")
    parts = with_utc_parts(df, date_col="d").select(
        F.date_format("d", "yyyy-MM-dd"), label_padded("year", "month", "day", "hour"), label_plain("year", "month", "day", "hour")
    ).collect()
    assert [tuple(r) for r in parts] == [
        ("2022-04-01", "22/04.01.08", "2022/4.1.8"),
        ("1969-12-31", "69/12.31.23", "1969/12.31.23"),
        ("2026-03-01", "26/03.01.00", "2026/3.1.0"),
    ]


def test_haversine_never_nan_at_antipodes(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (45.0, 10.0, -45.0, -170.0)], "a double, b double, c double, d double")
    for r in df.select(haversine_m("a", "b", "c", "d")).collect():
        assert not math.isnan(r[0]) and r[0] == pytest.approx(math.pi * 6371000, rel=1e-9)


def test_sql_functions(spark):
    from tessera.functions.sql import register_sql_functions

    register_sql_functions(spark)
    r = spark.sql(
        "SELECT geohash_p7(57.64911, 10.40744) a, geohash_p7(90.0, 180.0) b, geohash_p7(91.0, 0.0) c, "
        "geohash_p5(42.6, -5.6) d, haversine_m(0.0, 0.0, 0.0, 1.0) e"
    ).collect()[0]
    assert (r.a, r.b, r.c, r.d) == ("u4pruyd", "zzzzzzz", None, "ezs42")
    assert r.e == pytest.approx(111194.927, abs=1e-3)


def test_table_wrappers(spark):
    from tessera.functions.timeparts import assign_day, assign_hour
    from tessera.operators.geometry import pair_distances, pair_midpoints, within_radius

    df = spark.createDataFrame([(-1, 0.0, 179.0, 0.0, -177.0)], "utc_timestamp long, a double, b double, c double, d double")
    r = pair_midpoints(pair_distances(df, ("a", "b"), ("c", "d")), ("a", "b"), ("c", "d")).collect()[0]
    assert r.mid_longitude == pytest.approx(-179.0) and r.distance_m == pytest.approx(444779.3, rel=1e-5)
    day = assign_day(df).collect()[0]
    assert (day.date, day.year, day.month, day.day) == ("1969-12-31", 1969, 12, 31)
    assert assign_hour(df, layout="plain").collect()[0].hour_label == "1969/12.31.23"
    pts = spark.createDataFrame([(0.0, 0.0), (0.0005, 0.0), (0.001, 0.0)], "latitude double, longitude double")
    assert within_radius(pts, 0.0, 0.0, 60.0).count() == 2


def test_times_beyond_any_date_have_no_day(spark):
    from tessera.functions.timeparts import assign_day

    rows = spark.createDataFrame([(1_773_100_800_000_000_000,), (0,)], "utc_timestamp long")
    assert [r.date for r in assign_day(rows).orderBy("utc_timestamp").collect()] == ["1970-01-01", None]
