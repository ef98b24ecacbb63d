"""Streaming jobs: many batches, a stop and restart, and a replayed batch
must all give the same final tables as the reference SQL over the whole feed."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tessera.sources.signals import valid_pois
from tessera.streaming import eventlog as E
from tessera.streaming import feed_jobs as J
from tests.helpers import assert_same_rows, duck_rows, reference_sql

PARTS = 6


@pytest.fixture(scope="module")
def landing(data_root, tmp_path_factory):
    """The sf0.01 feed cut into files in arrival order."""
    src = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(src, "device_feed.parquet"))
    table = table.sort_by("received_ms")
    root = tmp_path_factory.mktemp("landing")
    step = (table.num_rows + PARTS - 1) // PARTS
    for i in range(PARTS):
        pq.write_table(table.slice(i * step, step), root / f"feed-{i:03d}.parquet")
    return src, str(root)


def run_with_restart(spark, landing_dir, out, start, **kw):
    """Run over the first half of the files, stop, add the rest, restart;
    then drop the last commit so the final batch is replayed."""
    staged = os.path.join(out, "incoming")
    os.makedirs(staged)
    files = sorted(os.listdir(landing_dir))
    for f in files[: PARTS // 2]:
        shutil.copy(os.path.join(landing_dir, f), staged)
    start(spark, staged, out, max_files_per_trigger=1, **kw).awaitTermination()
    for f in files[PARTS // 2:]:
        shutil.copy(os.path.join(landing_dir, f), staged)
    start(spark, staged, out, max_files_per_trigger=1, **kw).awaitTermination()
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    start(spark, staged, out, max_files_per_trigger=1, **kw).awaitTermination()


def test_feed_dedup(spark, landing, scratch):
    src, land = landing
    run_with_restart(spark, land, scratch, J.start_feed_dedup)
    got = spark.read.parquet(f"{scratch}/clean").select("device_id", "utc_timestamp", "latitude", "longitude", "received_ms")
    assert_same_rows(got.collect(), duck_rows(src, reference_sql("stream_feed_dedup")))


def test_tile_hourly_counts(spark, landing, scratch):
    src, land = landing
    run_with_restart(spark, land, scratch, J.start_tile_hourly_counts)
    emitted = spark.read.parquet(f"{scratch}/windows")
    assert emitted.count() > 0
    assert emitted.groupBy("geo_hash", "window_ms").count().where("count > 1").count() == 0
    J._emit_final_windows(spark, scratch, J.LATE_MS, watermark_ms=2**62)
    from pyspark.sql import functions as F

    got = spark.read.parquet(f"{scratch}/windows").select(
        "geo_hash", F.timestamp_millis("window_ms"), "signal_count", "device_count"
    )
    assert_same_rows(got.collect(), duck_rows(src, reference_sql("stream_tile_hourly_counts")))


def test_poi_exposure(spark, landing, scratch):
    src, land = landing
    run_with_restart(spark, land, scratch, J.start_poi_exposure, pois=valid_pois(spark, src))
    from pyspark.sql import functions as F

    got = E.latest_version(spark, f"{scratch}/scores", "_day").select(
        "poi_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")), "signal_count", "device_count"
    )
    assert_same_rows(got.collect(), duck_rows(src, reference_sql("stream_poi_exposure")))


def test_device_sessions(spark, landing, scratch):
    src, land = landing
    run_with_restart(spark, land, scratch, J.start_device_sessions)
    got = J.current_sessions(spark.read.schema(J.SESSION_SCHEMA).parquet(f"{scratch}/sessions"))
    assert_same_rows(got.collect(), duck_rows(src, reference_sql("stream_device_sessions")))


def test_late_events_join_stored_sessions(spark, scratch):
    """Made-up feed: the second file closes the gap between two sessions around
    midnight, and repeats an event; the third touches another device only."""
    hour, day = 3_600_000, 86_400_000
    files = [
        [("a", day - hour), ("a", day - hour + 60_000), ("a", day), ("b", 5 * day)],
        [("a", day - hour // 2 + 30_000), ("a", day)],
        [("b", 5 * day + 1000)],
    ]
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for i, events in enumerate(files):
        rows = [(ms, device, (1.0, 2.0), 5.0, "gps", ms + i, None) for device, ms in events]
        path = os.path.join(feed, f"{i}.parquet")
        pq.write_table(spark.createDataFrame(rows, E.FEED_SCHEMA).toArrow(), path)
        os.utime(path, (1_700_000_000 + i,) * 2)
        J.start_device_sessions(spark, feed, scratch).awaitTermination()
        stored = J.current_sessions(spark.read.schema(J.SESSION_SCHEMA).parquet(f"{scratch}/sessions"))
        got = sorted(map(tuple, stored.collect()))
        if i == 0:
            assert got == [("a", day - hour, day - hour + 60_000, 2), ("a", day, day, 1), ("b", 5 * day, 5 * day, 1)]
        else:
            assert got == [("a", day - hour, day, 4), ("b", 5 * day, 5 * day + (i == 2) * 1000, i)]
    touched = spark.read.schema(J.SESSION_SCHEMA).parquet(f"{scratch}/sessions").where("batch_id = 2")
    assert {r.device_id for r in touched.collect()} == {"b"}


def test_late_quarantine(spark, landing, scratch):
    src, land = landing
    run_with_restart(spark, land, scratch, J.start_late_quarantine)
    got = spark.read.parquet(f"{scratch}/quarantine")
    assert_same_rows(got.collect(), duck_rows(src, reference_sql("stream_late_quarantine")))


def test_batches_out_of_arrival_order(spark, landing, scratch, monkeypatch):
    src, land = landing
    monkeypatch.setattr(J, "FILES_PER_BATCH", 2)
    feed = os.path.join(scratch, "data", "device_feed.parquet")
    shutil.copytree(land, feed)
    for i, name in enumerate(sorted(os.listdir(feed), reverse=True)):
        os.utime(os.path.join(feed, name), (1_700_000_000 + i, 1_700_000_000 + i))
    for job in ("stream_tile_hourly_counts", "stream_feed_dedup"):
        got = getattr(J, job)(spark, os.path.join(scratch, "data"), os.path.join(scratch, job))
        assert_same_rows(got.collect(), duck_rows(src, reference_sql(job)))
