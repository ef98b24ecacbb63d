"""Stays and trips along the tracks of devices.

A stay is a run of fixes around its first one, so where it ends depends on
where it began, and no window can state it.  Tracks are cut at gaps in time
first, which makes many groups of even the busiest device.  Each is then read
once, in order and in Arrow batches.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geodesy import EARTH_RADIUS_M
from tessera.functions.geohash import geohash
from tessera.operators.tracks import in_sessions

RADIUS_M = 60.0
MIN_STAY_MS = 10 * 60 * 1000
GAP_MS = 30 * 60 * 1000
ORDER = ["utc_timestamp", "latitude", "longitude"]

TRIPS = (
    "device_id string, start_ms long, end_ms long, from_latitude double, from_longitude double, "
    "to_latitude double, to_longitude double, distance_m double"
)
Fix = tuple[int, float, float, float]  # time, latitude, longitude and metres since the track began


def metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Haversine distance on the sphere of ``tessera.functions.geodesy``."""
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    a += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(a), math.sqrt(1 - a))


class TrackScan:
    """Finds the stays of one track, fix by fix.

    Only the fixes since the last possible start are kept.  As soon as a run is
    long enough to be a stay, that is its first and last fix, so memory is
    bounded by the fixes of ``min_stay_ms``.
    """

    def __init__(self, radius_m: float, min_stay_ms: int):
        self.radius_m, self.min_stay_ms = radius_m, min_stay_ms
        self.run: list[Fix] = []
        self.travelled = 0.0
        self.last: tuple[float, float] | None = None

    def _enough(self) -> bool:
        return bool(self.run) and self.run[-1][0] - self.run[0][0] >= self.min_stay_ms

    def add(self, ms: int, latitude: float, longitude: float) -> Iterator[tuple[Fix, Fix]]:
        """Take the next fix; gives each stay that it ends, as first and last fix."""
        if self.last:
            self.travelled += metres(*self.last, latitude, longitude)
        self.last = latitude, longitude
        waiting = deque([(ms, latitude, longitude, self.travelled)])
        while waiting:
            fix = waiting.popleft()
            if not self.run:
                self.run = [fix]
            elif metres(*self.run[0][1:3], *fix[1:3]) <= self.radius_m:
                self.run.append(fix)
                if self._enough():
                    self.run = [self.run[0], fix]
            elif self._enough():
                yield self.run[0], self.run[-1]
                self.run = [fix]
            else:  # no stay from here: try the next fix as a start
                waiting.appendleft(fix)
                waiting.extendleft(reversed(self.run[1:]))
                self.run = []

    def end(self) -> Iterator[tuple[Fix, Fix]]:
        if self._enough():
            yield self.run[0], self.run[-1]


def _trips_of_sorted_tracks(batches: Iterator[pa.RecordBatch], radius_m: float, min_stay_ms: int) -> Iterator[pa.RecordBatch]:
    """Trips of tracks whose rows follow each other, also from batch to batch."""
    names = [field.split()[0] for field in TRIPS.split(", ")]
    track, scan, stay, out = None, None, None, []

    def note(stays):
        nonlocal stay
        for first, last in stays:
            if stay:
                begin, leave = stay
                out.append((track[0], leave[0], first[0], *begin[1:3], *first[1:3], first[3] - leave[3]))
            stay = first, last

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("device_id", "track", *ORDER))
        for device, start, ms, latitude, longitude in zip(*columns):
            if (device, start) != track:
                if scan:
                    note(scan.end())
                track, scan, stay = (device, start), TrackScan(radius_m, min_stay_ms), None
            note(scan.add(ms, latitude, longitude))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
            out.clear()
    if scan:
        note(scan.end())
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)


def find_trips(
    fixes: DataFrame, radius_m: float = RADIUS_M, min_stay_ms: int = MIN_STAY_MS, gap_ms: int = GAP_MS, precision: int = 7
) -> DataFrame:
    """Trips between successive stays of each device: device_id, start_ms,
    end_ms, from_tile, to_tile and distance_m along the fixes.

    ``fixes``: distinct device_id, utc_timestamp, latitude and longitude, and
    ``_day``, their UTC day number.  A gap over ``gap_ms`` starts a new track,
    and no trip leads from one track to the next.  A stay is the longest run of
    fixes within ``radius_m`` of its first, of ``min_stay_ms`` at least; the scan
    goes on after it, or else at the next fix.
    """
    rows = in_sessions(fixes, ["device_id"], "utc_timestamp", gap_ms, order=ORDER, bucket=F.col("_day"))
    tracks = rows.select("device_id", F.col("session_start.utc_timestamp").alias("track"), *ORDER)
    ordered = tracks.repartition("device_id", "track").sortWithinPartitions("device_id", "track", *ORDER)
    trips = ordered.mapInArrow(lambda batches: _trips_of_sorted_tracks(batches, radius_m, min_stay_ms), TRIPS)
    return trips.select(
        "device_id", "start_ms", "end_ms", geohash("from_latitude", "from_longitude", precision).alias("from_tile"),
        geohash("to_latitude", "to_longitude", precision).alias("to_tile"), "distance_m",
    )
