"""Tile store jobs: restarts, merges, compaction, snapshots and regrouping."""

import os

from pyspark.sql import functions as F

from tessera.plans import ingest
from tessera.sources.store import scan_tiles
from tests.helpers import duck_rows, normalise


def rows(df, cols=None):
    return normalise([tuple(r) for r in (df.select(*cols) if cols else df).collect()])


def test_store_and_score_rerun_writes_a_new_complete_run(spark, sf001, scratch):
    first = rows(ingest.store_and_score(spark, sf001, out_dir=scratch))
    again = rows(ingest.store_and_score(spark, sf001, out_dir=scratch))
    assert first == again
    runs = sorted(os.listdir(scratch))
    assert len(runs) == 2
    raw = spark.read.parquet(f"{sf001}/signal_raw.parquet").count()
    for run in runs:
        stored = spark.read.parquet(f"{scratch}/{run}/store").count()
        rejected = spark.read.parquet(f"{scratch}/{run}/quarantine").count()
        assert stored + rejected == raw


def test_indexed_snapshot_has_ten_files_and_gap_free_index(spark, sf001, scratch):
    snap = ingest.indexed_snapshot(spark, sf001, out_dir=scratch)
    run = os.path.join(scratch, os.listdir(scratch)[0])
    parts = [f for f in os.listdir(f"{run}/snapshot") if f.endswith(".parquet")]
    assert len(parts) == 10
    n = snap.count()
    idx = snap.agg(F.min("signal_index"), F.max("signal_index"), F.countDistinct("signal_index")).collect()[0]
    assert tuple(idx) == (0, n - 1, n)


def test_daily_regroup_matches_flat_rows(spark, sf001, scratch):
    nested = ingest.daily_tile_regroup(spark, sf001, out_dir=scratch)
    flat = nested.select("date", "geo_hash", F.posexplode("locations").alias("pos", "loc")).select(
        "date", "geo_hash", "pos", "loc.utc_timestamp", "loc.device_id", "loc.latitude", "loc.longitude"
    )
    sql = """
    WITH vs AS (SELECT utc_timestamp, device_id, "group".latitude AS latitude, "group".longitude AS longitude FROM signal_raw
      WHERE device_id IS NOT NULL AND utc_timestamp IS NOT NULL AND "group".latitude BETWEEN -90 AND 90
        AND "group".longitude BETWEEN -180 AND 180 AND NOT isnan("group".latitude) AND NOT isnan("group".longitude))
    SELECT strftime(DATE '1970-01-01' + CAST(floor(utc_timestamp / 86400000.0) AS INTEGER), '%Y-%m-%d') AS date, count(*) FROM vs GROUP BY 1
    """
    want = dict(duck_rows(sf001, sql))
    got = {r.date: r["count"] for r in flat.groupBy("date").count().collect()}
    assert got == want
    ordered = flat.collect()
    by_group = {}
    for r in ordered:
        by_group.setdefault((r.date, r.geo_hash), []).append((r.pos, (r.utc_timestamp, r.device_id, r.latitude, r.longitude)))
    for items in by_group.values():
        vals = [v for _, v in sorted(items)]
        assert vals == sorted(vals)
    assert all(len(r.geo_hash) == 6 for r in nested.select("geo_hash").collect())
