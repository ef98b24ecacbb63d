"""Latest fix per tile, UTC hour and device: the hourly tile store's key rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geohash import geohash
from tessera.functions.timeparts import with_utc_parts

STORE_KEY = ["geo_hash", "year", "month", "day", "hour", "device_id"]
STORE_COLUMNS = [*STORE_KEY, "utc_timestamp", "latitude", "longitude"]


def keyed_positions(signals: DataFrame, precision: int = 7) -> DataFrame:
    """Valid flat signals with their store key columns."""
    tiled = signals.withColumn("geo_hash", geohash("latitude", "longitude", precision))
    return with_utc_parts(tiled).select(*STORE_COLUMNS)


def latest_of(rows: DataFrame, extra_order: list[str] | None = None) -> DataFrame:
    """Reduce store-keyed rows to one per key: latest time, then greater
    latitude, then greater longitude, then greater ``extra_order`` values.

    A max over a struct aggregates map-side before the shuffle, so a key
    with many rows costs one partial row per task.
    """
    order = ["utc_timestamp", "latitude", "longitude", *(extra_order or [])]
    best = rows.groupBy(*STORE_KEY).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*STORE_KEY, *[F.col(f"_best.{c}").alias(c) for c in order])


def latest_per_key(signals: DataFrame, precision: int = 7) -> DataFrame:
    """One row per (tile, UTC hour, device) holding the latest fix."""
    return latest_of(keyed_positions(signals, precision))
