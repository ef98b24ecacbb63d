"""Trips equal those of a plain scan over each device's whole track."""

import random

from pyspark.sql import functions as F

from tessera.operators.trips import find_trips, metres
from tessera.plans.devices import device_trips, distinct_fixes
from tessera.sources.signals import valid_signals
from tests.helpers import assert_same_rows

NO_ID = "00000000-0000-0000-0000-000000000000"


def plain_trips(fixes):
    """(device, start, end, distance) by trying every fix as the start of a stay."""
    devices, out = {}, []
    for device, *fix in sorted(set(fixes)):
        devices.setdefault(device, []).append(fix)
    for device, rows in devices.items():
        tracks = [[rows[0]]]
        for before, fix in zip(rows, rows[1:]):
            if fix[0] - before[0] > 1_800_000:
                tracks.append([])
            tracks[-1].append(fix)
        for track in tracks:
            stays, i = [], 0
            while i < len(track):
                j = i
                while j + 1 < len(track) and metres(*track[i][1:], *track[j + 1][1:]) <= 60:
                    j += 1
                if track[j][0] - track[i][0] >= 600_000:
                    stays.append((i, j))
                    i = j
                i += 1
            for (_, a), (b, _) in zip(stays, stays[1:]):
                steps = zip(track[a:b], track[a + 1:b + 1])
                out.append((device, track[a][0], track[b][0], sum(metres(*p[1:], *q[1:]) for p, q in steps)))
    return out


def made_up_fixes():
    """Made-up tracks: devices that linger, wander and fall silent; one is very busy."""
    rnd, rows = random.Random(8), []
    for device, n in (("a", 40), ("b", 200), ("busy", 6000)):
        ms, latitude, longitude = 0, 10.0, 20.0
        for _ in range(n):
            ms += rnd.choice([0, 20_000, 120_000, 300_000, 1_800_000, 1_800_001 if rnd.random() < 0.1 else 60_000])
            step = 0.0001 if rnd.random() < 0.8 else 0.002
            latitude, longitude = latitude + rnd.uniform(-step, step), longitude + rnd.uniform(-step, step)
            rows.append((device, ms, latitude, longitude))
    return rows


def test_trips_of_tracks_longer_than_a_batch(spark):
    rows = made_up_fixes()
    table = distinct_fixes(spark.createDataFrame(rows + rows[:50], "device_id string, utc_timestamp long, latitude double, longitude double"))
    want = plain_trips(rows)
    assert len(want) > 50
    for size in ("10000", "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            got = find_trips(table).select("device_id", "start_ms", "end_ms", "distance_m").collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert_same_rows(got, want, 4)


def test_trips_of_the_tracks_table(spark, sf01):
    fixes = valid_signals(spark, sf01, "signal_tracks").where(F.col("device_id") != NO_ID)
    rows = [tuple(r) for r in fixes.select("device_id", "utc_timestamp", "latitude", "longitude").collect()]
    got = device_trips(spark, sf01)
    assert got.columns == ["device_id", "start_ms", "end_ms", "from_tile", "to_tile", "distance_m"]
    assert_same_rows(got.drop("from_tile", "to_tile").collect(), plain_trips(rows), 4)
    assert got.where("length(from_tile) != 7 or length(to_tile) != 7").count() == 0
