"""Approximate and sampled queries checked against their exact counterparts."""

from pyspark.sql import functions as F

from tessera.functions.timeparts import utc_date
from tessera.plans import devices, exposure, tiles
from tests.helpers import duck_rows


def test_approx_poi_reach_within_bounds(spark, sf01):
    exact = {r.poi_id: (r.device_count, r.signal_count) for r in exposure.poi_device_reach(spark, sf01).collect()}
    approx = {r.poi_id: r.approx_devices for r in exposure.approx_poi_reach(spark, sf01).collect()}
    assert set(approx) == set(exact)
    bad = 0
    for pid, (d, s) in exact.items():
        a = approx[pid]
        assert a <= s and (d > 0 or a == 0)
        bad += abs(a - d) > max(0.05 * d, 2)
    assert bad <= 0.01 * len(exact)


def test_approx_tile_devices_within_bounds(spark, sf01):
    approx = tiles.approx_tile_devices(spark, sf01)
    sql = """
    WITH vs AS (SELECT utc_timestamp, device_id, "group".latitude AS la, "group".longitude AS lo FROM signal_raw
      WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90
        AND "group".longitude BETWEEN -180 AND 180 AND NOT isnan("group".latitude) AND NOT isnan("group".longitude))
    SELECT count(*), count(DISTINCT device_id) FROM vs
    """
    rows = approx.collect()
    assert all(r.approx_devices <= r.signal_count for r in rows)
    total, _ = duck_rows(sf01, sql)[0]
    assert sum(r.signal_count for r in rows) == total
    day = utc_date("utc_timestamp").alias("date")
    exact = tiles._tiled(spark, sf01, 6).groupBy("geo_hash", day).agg(F.countDistinct("device_id").alias("devices")).collect()
    devices = {(r.geo_hash, r.date): r.devices for r in exact}
    assert devices.keys() == {(r.geo_hash, r.date) for r in rows}
    bad = [r for r in rows if abs(r.approx_devices - devices[r.geo_hash, r.date]) > 0.05 * devices[r.geo_hash, r.date]]
    assert len(bad) <= 0.01 * len(rows)


def test_quantiles_are_ranked_values(spark, sf01):
    counts = sorted(r.signal_count for r in exposure.poi_exposure(spark, sf01).collect())
    n = len(counts)
    for r in exposure.approx_exposure_quantiles(spark, sf01).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks and any(abs(k - r.quantile * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_devices_thresholds(spark, sf01):
    got = {r.device_id: r for r in devices.heavy_devices(spark, sf01).collect()}
    daily = devices.device_daily_summary(spark, sf01).groupBy("device_id").agg(F.sum("signal_count").alias("n")).collect()
    total = sum(r.n for r in daily)
    for r in daily:
        if r.n >= 0.01 * total:
            assert r.device_id in got
        if r.n < 0.009 * total:
            assert r.device_id not in got
    assert all(abs(got[k].approx_signals - next(r.n for r in daily if r.device_id == k)) <= 0.001 * total for k in got)


def test_stratified_sample_properties(spark, sf01):
    a = tiles.tile_stratified_sample(spark, sf01, seed=3)
    b = tiles.tile_stratified_sample(spark, sf01, seed=3)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    sizes = {r.geo_hash: r["count"] for r in a.groupBy("geo_hash").count().collect()}
    full = tiles._tiled(spark, sf01, 5)
    n = {r.geo_hash: r["count"] for r in full.groupBy("geo_hash").count().collect()}
    assert sizes == {g: min(100, c) for g, c in n.items()}
    cols = ["geo_hash", "utc_timestamp", "device_id", "latitude", "longitude"]
    extra = a.select(*cols).exceptAll(full.select(*cols))
    assert extra.count() == 0


def test_stratified_sample_gives_each_copy_its_chance(spark, scratch):
    """Made-up signals: one row 5,000 times and 100 others, all in one tile."""
    rows = [(1, "often", (1.0, 1.0))] * 5000 + [(i, f"d{i}", (1.0, 1.0)) for i in range(100)]
    table = spark.createDataFrame(rows, "utc_timestamp long, device_id string, `group` struct<latitude: double, longitude: double>")
    table.repartition(7).write.parquet(f"{scratch}/signal_raw.parquet")
    often = [tiles.tile_stratified_sample(spark, scratch, seed=seed).where("device_id = 'often'").count() for seed in range(5)]
    assert 480 <= sum(often) <= 498  # 490 expected of 500 drawn
    assert tiles.tile_stratified_sample(spark, scratch, k=6000).count() == 5100
