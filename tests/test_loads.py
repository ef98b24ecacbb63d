"""Stores that grow by loads: a stop at any point neither loses nor repeats rows."""

import os

import pytest

from tessera.plans import ingest
from tessera.sinks import loads


def contents(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_two_runs_of_one_load_count_once(spark, scratch):
    for run in ("b", "a"):
        loads.log_load(spark, scratch, "same", run)
    assert loads.logged_runs(spark, scratch) == {"same": "b"}


def test_one_hour_of_the_store_alone(spark, sf001, scratch):
    hours = {(r.year, r.month, r.day, r.hour): r for r in ingest.hourly_partitioned_store(spark, sf001, out_dir=scratch).collect()}
    store = f"{scratch}/{os.listdir(scratch)[0]}/store"
    (year, month, day, hour), row = max(hours.items(), key=lambda item: item[1].positions)
    alone = spark.read.parquet(f"{store}/tile_prefix=*/year={year}/month={month}/day={day}/hour={hour}")
    assert alone.count() == row.positions and alone.select("device_id").distinct().count() == row.devices
    folders = [names for d, _, names in os.walk(store) if "hour=" in d]
    assert all(sum(n.endswith(".parquet") for n in names) == 1 for names in folders)


def test_an_hour_is_not_cut_into_folders_of_a_few_rows(spark, scratch):
    # Made-up positions: 40 tiles with different longer prefixes, all seen in each of three hours.
    rows = spark.range(120).selectExpr(
        "concat('u', lpad(id % 40, 2, '0'), 'pruy') AS geo_hash", "2026 AS year", "3 AS month", "1 AS day", "int(id % 3) AS hour", "string(id) AS device_id",
        "id AS utc_timestamp", "1D AS latitude", "2D AS longitude", "concat('u', lpad(id % 40, 2, '0')) AS tile_prefix",
    )
    rows.write.parquet(f"{scratch}/in/hourly_positions.parquet")
    found = ingest.hourly_partitioned_store(spark, f"{scratch}/in", out_dir=f"{scratch}/out").collect()
    assert sorted((r.hour, r.positions, r.tiles) for r in found) == [(0, 40, 40), (1, 40, 40), (2, 40, 40)]
    assert len([d for d, _, _ in os.walk(f"{scratch}/out") if "hour=" in os.path.basename(d)]) == 3
