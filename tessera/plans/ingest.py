"""Whole ingest and storage jobs: validate, tile, store, merge, compact, score.

Each run writes into a new folder (under ``out_dir`` when given, else in
the session's shared checkpoint folder) and returns the written result
read back from storage.  Nothing is overwritten or deleted: a job
restarted after a stop writes a complete new run, so it neither loses nor
repeats rows, and a stopped run's partial folder is never read.  Stores
updated in place (merges) add generations of the touched partitions (see
``tessera.sinks.store.write_generation``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geohash import geohash
from tessera.functions.timeparts import label_plain, with_utc_parts
from tessera.functions.validity import signal_reject_reason
from tessera.operators.exposure import poi_exposure
from tessera.operators.ordering import index_signals
from tessera.operators.tiles import daily_tile_locations
from tessera.operators.latest import STORE_COLUMNS, keyed_positions, latest_of
from tessera.operators.proximity import size_checked_broadcast
from tessera.session import run_dir
from tessera.sinks import store as S
from tessera.sinks.loads import append_load, read_loads
from tessera.sinks.snapshot import write_indexed_snapshot
from tessera.sources.signals import (
    flatten_signals,
    load_table,
    read_device_feed,
    read_signals,
    table_path,
    valid_pois,
    valid_signals,
)
from tessera.sources.store import query_box, scan_tiles as _scan_tiles

SIGNAL_COLS = ["utc_timestamp", "device_id", "latitude", "longitude"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return run_dir(spark, out_dir, job)


def validate_signals(raw: DataFrame, quarantine: str, struct_name: str = "group", keep: list[str] | None = None) -> DataFrame:
    """Write rejected rows with their reason to the new folder ``quarantine``;
    return valid flat rows (a lazy filter of the same scan, unchanged)."""
    flat = flatten_signals(raw, struct_name, [struct_name, *(keep or [])])
    tagged = flat.withColumn("reject_reason", signal_reject_reason(struct_name))
    tagged.where(F.col("reject_reason").isNotNull()).drop(struct_name).write.parquet(quarantine)
    return tagged.where(F.col("reject_reason").isNull()).drop("reject_reason", struct_name)


def signal_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine raw signals that cannot be tiled or timed, one row per bad row."""
    out = _out(spark, out_dir, "signal_validation")
    validate_signals(read_signals(spark, table_path(data_dir, "signal_raw")), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(*SIGNAL_COLS, "reject_reason")


def store_signals(valid: DataFrame, root: str, precision: int = 7, prefix_len: int = 3) -> None:
    """Store every valid signal row by tile and UTC hour (one row per signal)."""
    keyed = with_utc_parts(valid.withColumn("geo_hash", geohash("latitude", "longitude", precision)))
    S.write_hourly_store(keyed, root, prefix_len)


def score_from_store(
    spark: SparkSession, root: str, pois: DataFrame, radius_m: float = 60.0, prefix_len: int = 3
) -> DataFrame:
    """Score POIs reading only the store partitions their circles can reach.

    The tiles of prefix length that the POIs' circles touch are the prefixes
    to list (at most 32,768 values, so collecting them is cheap); the
    radius join then counts stored rows within the radius.
    """
    from tessera.operators.proximity import cover_circles

    stored = S.read_hourly_store(spark, root)
    prefixes = [r[0] for r in cover_circles(pois, radius_m, prefix_len).select("geo_hash").distinct().collect()]
    stored = stored.where(F.col("tile_prefix").isin(prefixes))
    return poi_exposure(stored, pois, radius_m, keep=["latitude", "longitude"])


def store_and_score(spark: SparkSession, data_dir: str, radius_m: float = 60.0, out_dir: str | None = None) -> DataFrame:
    """Validate raw signals, store them by tile and UTC hour, then score POIs from the store."""
    out = _out(spark, out_dir, "store_and_score")
    valid = validate_signals(read_signals(spark, table_path(data_dir, "signal_raw")), f"{out}/quarantine")
    store_signals(valid, f"{out}/store")
    scores = score_from_store(spark, f"{out}/store", valid_pois(spark, data_dir), radius_m)
    return scores.select("poi_id", "latitude", "longitude", "signal_count")


def daily_tile_regroup(
    spark: SparkSession, data_dir: str, precision: int = 6, prefix_len: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Read raw nested signals, write valid ones as flat daily tile Parquet,
    and return them grouped by UTC day and precision-6 tile."""
    out = _out(spark, out_dir, "daily_tile_regroup")
    valid = validate_signals(read_signals(spark, table_path(data_dir, "signal_raw"), "group"), f"{out}/quarantine")
    S.write_daily_tiles(valid, f"{out}/daily", precision, prefix_len)
    stored = S.read_daily_tiles(spark, f"{out}/daily")
    return daily_tile_locations(stored).select("date", "geo_hash", "year", "month", "day", "locations")


def append_daily_signals(
    store: str, load: str, raw: DataFrame, struct_name: str = "group", precision: int = 6, prefix_len: int = 3
) -> bool:
    """Add nested signals to a daily tile store as the load of that name.

    Every valid row is stored, repeats included; the others are set aside with
    their reason.  Files of earlier loads stay as they are, and a load that the
    store already has changes nothing (see ``tessera.sinks.loads``).
    """
    tagged = flatten_signals(raw, struct_name, [struct_name]).withColumn("reject_reason", signal_reject_reason(struct_name)).drop(struct_name)
    rows = S.daily_rows(tagged.where(F.col("reject_reason").isNull()), precision, prefix_len)
    return append_load(store, load, rows, S.DAILY_ORDER, rejects=tagged.where(F.col("reject_reason").isNotNull()))


def daily_store_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the raw signals by day and tile, append the SDK feed, and read the store back."""
    store = f"{_out(spark, out_dir, 'daily_store_append')}/store"
    append_daily_signals(store, "signal_raw", read_signals(spark, table_path(data_dir, "signal_raw")))
    append_daily_signals(store, "device_feed", read_device_feed(spark, table_path(data_dir, "device_feed")), "geo_location")
    return read_loads(spark, store, S.DAILY_SCHEMA).select("geo_hash", *S.PARTITION_KEYS, *SIGNAL_COLS)


def feed_ingest_hourly(
    spark: SparkSession, data_dir: str, precision: int = 7, prefix_len: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Load the SDK feed, validate, keep the latest fix per tile, hour and
    device, and write the hourly store."""
    out = _out(spark, out_dir, "feed_ingest_hourly")
    feed = read_device_feed(spark, table_path(data_dir, "device_feed"))
    valid = validate_signals(feed, f"{out}/quarantine", "geo_location")
    latest = S.with_tile_prefix(latest_of(keyed_positions(valid, precision)), prefix_len)
    latest = latest.withColumn("hour_label", label_plain("year", "month", "day", "hour"))
    S.write_hourly_store(latest, f"{out}/store", extra=["hour_label"])
    stored = S.read_hourly_store(spark, f"{out}/store", [T.StructField("hour_label", T.StringType())])
    return stored


def merge_into_store(spark: SparkSession, root: str, new_rows: DataFrame, load_id: str | None = None,
                     precision: int = 7, prefix_len: int = 3) -> None:
    """Upsert valid flat signals into the generational hourly store at ``root``.

    Only the (tile_prefix, year, month, day) partitions the load touches
    are read and rewritten, as a new generation that is published in one directory move: readers see the
    store before or after the merge, never half of it.  Each key keeps the
    latest fix, ties to the greater latitude, longitude, then the stored
    row.  A load whose ``load_id`` the store already has (a replayed update)
    changes nothing.  Nothing is deleted.
    """
    if load_id is not None and S.has_load(root, load_id):
        return
    load = S.with_tile_prefix(keyed_positions(new_rows, precision), prefix_len).withColumn("_stored", F.lit(0))
    existing = S.generations(root)
    gen = existing[-1] + 1 if existing else 0
    sort_cols = ["geo_hash", "utc_timestamp", "device_id"]
    if not existing:
        first = S.with_tile_prefix(latest_of(load, ["_stored"]), prefix_len)
        S.write_generation(first.select(*S.HOURLY_COLUMNS), root, gen, sort_cols, load_id)
        return
    touched = load.select(*S.PARTITION_KEYS).distinct()
    day = F.make_date("year", "month", "day")
    prefixes, days = touched.agg(F.collect_set("tile_prefix"), F.collect_set(day)).first()
    nearby = F.col("tile_prefix").isin(prefixes) & day.isin(days)  # prunes folders, which the join alone does not
    current = S.read_generations(spark, root).where(nearby).join(size_checked_broadcast(touched), S.PARTITION_KEYS, "left_semi")
    both = current.withColumn("_stored", F.lit(1)).unionByName(load.select(*S.HOURLY_COLUMNS, "_stored"))
    merged = S.with_tile_prefix(latest_of(both, ["_stored"]), prefix_len).drop("_stored")
    S.write_generation(merged.select(*S.HOURLY_COLUMNS), root, gen, sort_cols, load_id)


def hourly_store_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the raw signal load into a copy of the existing hourly store."""
    out = _out(spark, out_dir, "hourly_store_merge")
    store = f"{out}/store"
    existing = load_table(spark, data_dir, "hourly_positions").select(*S.HOURLY_COLUMNS)
    S.write_generation(existing, store, 0, ["geo_hash", "utc_timestamp", "device_id"])
    merge_into_store(spark, store, valid_signals(spark, data_dir))
    return S.read_generations(spark, store)


def compact_store(spark: SparkSession, root: str, new_root: str, table: str | None = None) -> None:
    """Rewrite a store into fewer, sorted files under ``new_root``.

    The old folder is left untouched; with ``table`` the catalog view of that
    name is switched to the new folder in one step once it is complete.
    """
    rows = S.read_hourly_store(spark, root)
    S.write_partitioned(rows, new_root, ["geo_hash", "utc_timestamp", "device_id"], few_files=True)
    if table:
        S.publish(spark, table, new_root)


def store_table_name(out: str) -> str:
    """Catalog name of the store table published for a job folder."""
    return "hourly_store_" + re.sub(r"\W", "_", out.rstrip("/").rsplit("/", 1)[-1])


def hourly_store_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact a store copy of the hourly positions and read it back through the catalog."""
    out = _out(spark, out_dir, "hourly_store_compaction")
    existing = load_table(spark, data_dir, "hourly_positions")
    S.write_partitioned(S.with_tile_prefix(existing.drop("tile_prefix")).select(*S.HOURLY_COLUMNS), f"{out}/store",
                        ["geo_hash", "utc_timestamp", "device_id"], partitions=64)
    table = store_table_name(out)
    S.publish(spark, table, f"{out}/store")
    compact_store(spark, f"{out}/store", f"{out}/compacted", table)
    return spark.table(table).select(*S.HOURLY_COLUMNS)


def hourly_partitioned_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the hourly store with the UTC hour as its last partition level,
    and list what each hour holds.

    The tile prefix has one letter here: an hour is a small part of a day, and
    longer prefixes would give folders of a few rows each.  A task writes hours
    that follow one another, each into one file.
    """
    out = _out(spark, out_dir, "hourly_partitioned_store")
    stored = S.with_tile_prefix(load_table(spark, data_dir, "hourly_positions").select(*S.HOURLY_COLUMNS), 1)
    order = ["geo_hash", "utc_timestamp", "device_id"]
    S.write_partitioned(stored, f"{out}/store", order, keys=[*S.PARTITION_KEYS, "hour"], whole_folders=True)
    return S.read_hourly_store(spark, f"{out}/store").groupBy("year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("positions"), F.countDistinct("device_id").alias("devices"), F.countDistinct("geo_hash").alias("tiles"),
        F.min("utc_timestamp").alias("first_ms"), F.max("utc_timestamp").alias("last_ms"),
    )


def store_bbox_query(
    spark: SparkSession,
    data_dir: str,
    south: float = -17.2,
    north: float = -16.7,
    west: float = 179.8,
    east: float = -179.8,
    t0_ms: int = 1773100800000,
    t1_ms: int = 1773705600000,
) -> DataFrame:
    """Stored positions in a box (which may cross the antimeridian) and time range."""
    return query_box(load_table(spark, data_dir, "hourly_positions"), south, north, west, east, t0_ms, t1_ms).select(*STORE_COLUMNS)


def scan_tiles(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Stored rows in the tiles that hold valid POIs, across all time."""
    tiles = valid_pois(spark, data_dir).select(geohash("latitude", "longitude", precision).alias("geo_hash"))
    return _scan_tiles(load_table(spark, data_dir, "hourly_positions"), tiles).select(*STORE_COLUMNS)


def indexed_snapshot(spark: SparkSession, data_dir: str, files: int = 10, out_dir: str | None = None) -> DataFrame:
    """Index every valid signal in (time, device, latitude, longitude) order and
    save the snapshot as 10 Parquet files of similar size."""
    out = _out(spark, out_dir, "indexed_snapshot")
    valid = valid_signals(spark, data_dir).select(*SIGNAL_COLS)
    indexed = index_signals(valid, SIGNAL_COLS).select("signal_index", *SIGNAL_COLS)
    write_indexed_snapshot(indexed, f"{out}/snapshot", files)
    return spark.read.parquet(f"{out}/snapshot")
