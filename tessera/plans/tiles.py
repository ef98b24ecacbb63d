"""Tile queries: assigning, decoding and counting geohash tiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geohash import geohash
from tessera.functions.timeparts import label_padded, label_plain, utc_date, with_utc_parts
from tessera.functions.validity import ZERO_DEVICE_ID, one_spelling
from tessera.operators import proximity, tiles as T
from tessera.operators.coverage import greedy_reach
from tessera.session import checkpointed
from tessera.sources.signals import (
    flatten_signals,
    load_table,
    read_signals,
    table_path,
    valid_pois,
    valid_signals,
)


def assign_tiles(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Every raw signal row with its precision-7 tile (null when unusable)."""
    raw = flatten_signals(read_signals(spark, table_path(data_dir, "signal_raw")))
    return T.assign_tiles(raw, precision)


def _store_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hourly_positions").select("geo_hash").distinct()


def tile_bounds(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """South, north, west and east edges of every stored tile."""
    return T.tile_bounds(_store_tiles(spark, data_dir), precision).select(
        "geo_hash", "south", "north", "west", "east"
    )


def tile_neighbors(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """The eight neighbours of every stored tile, clockwise from north."""
    return T.tile_neighbors(_store_tiles(spark, data_dir), precision)


def cover_circles(spark: SparkSession, data_dir: str, radius_m: float = 60.0, precision: int = 7) -> DataFrame:
    """Every precision-7 tile each valid POI's 60 m circle touches."""
    return proximity.cover_circles(valid_pois(spark, data_dir), radius_m, precision)


def time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date, hour and both store folder labels of each distinct signal time."""
    times = (
        read_signals(spark, table_path(data_dir, "signal_raw"))
        .select("utc_timestamp")
        .where(F.col("utc_timestamp").isNotNull())
        .distinct()
    )
    parts = with_utc_parts(times, date_col="_d")
    return parts.select(
        "utc_timestamp",
        F.date_format("_d", "yyyy-MM-dd").alias("date"),
        "year",
        "month",
        "day",
        "hour",
        label_padded("year", "month", "day", "hour").alias("label_padded"),
        label_plain("year", "month", "day", "hour").alias("label_plain"),
    )


def _tiled(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    return valid_signals(spark, data_dir).withColumn("geo_hash", geohash("latitude", "longitude", precision))


def tile_daily_density(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Signals and distinct devices per precision-7 tile and UTC day."""
    return (
        _tiled(spark, data_dir, precision)
        .withColumn("date", utc_date("utc_timestamp"))
        .groupBy("geo_hash", "date")
        .agg(F.count(F.lit(1)).alias("signal_count"), F.countDistinct("device_id").alias("device_count"))
    )


def hot_tiles_top(spark: SparkSession, data_dir: str, k: int = 100, precision: int = 7) -> DataFrame:
    """The k busiest tiles, ties by tile name."""
    counts = _tiled(spark, data_dir, precision).groupBy("geo_hash").agg(
        F.count(F.lit(1)).alias("signal_count"), F.countDistinct("device_id").alias("device_count")
    )
    order = [F.desc("signal_count"), F.asc("geo_hash")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "geo_hash", "signal_count", "device_count")


def _occupied(spark: SparkSession, data_dir: str, precision: int) -> DataFrame:
    """Signals per occupied tile, checkpointed: it is read three times."""
    counts = _tiled(spark, data_dir, precision).groupBy("geo_hash").agg(F.count(F.lit(1)).alias("own_count"))
    return checkpointed(counts)


def tile_neighbourhood_density(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Each occupied tile's own count and the total over its eight neighbours."""
    own = _occupied(spark, data_dir, precision)
    ring = T.neighbour_sums(own, "own_count", precision)
    return (
        own.join(ring, "geo_hash", "left")
        .select(
            "geo_hash",
            "own_count",
            F.coalesce("ring_sum", F.lit(0)).cast("long").alias("ring_count"),
        )
        .withColumn("total_count", F.col("own_count") + F.col("ring_count"))
    )


def empty_neighbour_tiles(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Unoccupied tiles bordering occupied ones, with how many occupied neighbours."""
    own = _occupied(spark, data_dir, precision)
    ring = T.neighbour_sums(own, "own_count", precision)
    return ring.join(own, "geo_hash", "left_anti").select(
        "geo_hash", F.col("ring_tiles").cast("int").alias("occupied_neighbours")
    )


def tile_prefix_rollup(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Signals and distinct devices for every geohash prefix of 1 to 7 characters."""
    return T.prefix_rollup(_tiled(spark, data_dir, precision), precision)


def private_tile_density(spark: SparkSession, data_dir: str, min_devices: int = 10, precision: int = 7) -> DataFrame:
    """Signals and devices per tile, fit for publishing: tiles with fewer than
    ten devices merge into larger ones."""
    tiled = _tiled(spark, data_dir, precision).select("geo_hash", one_spelling("device_id").alias("device_id"))
    return T.merge_sparse_tiles(tiled, min_devices, precision)


def tile_stratified_sample(
    spark: SparkSession, data_dir: str, k: int = 100, precision: int = 5, seed: int = 17
) -> DataFrame:
    """Up to k uniformly drawn valid signals from every precision-5 tile.

    Every row gets a random key, and the k smallest keys of a tile form the
    sample: uniform without replacement, and the same for the same seed however
    the rows are split over files.  Of a row with n copies only the k smallest
    keys matter.  They are drawn directly: the steps between the smallest of n
    exponential keys are exponential too, with rates n, n - 1 and so on.  The
    per-tile limit runs as a group limit before the shuffle, so a hot tile
    ships at most k rows from each task.
    """
    cols = ["utc_timestamp", "device_id", "latitude", "longitude"]
    copies = _tiled(spark, data_dir, precision).groupBy("geo_hash", *cols).agg(F.count(F.lit(1)).alias("_n"))
    uniform = lambda i: (F.pmod(F.xxhash64(F.lit(seed), *cols, i), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    keys = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.least(F.col("_n"), F.lit(k))),
        F.array(F.lit(0.0)),
        lambda drawn, i: F.concat(drawn, F.array(F.element_at(drawn, -1) - F.ln(uniform(i)) / (F.col("_n") - i + 1))),
    )
    keyed = copies.withColumn("_key", F.explode(F.slice(keys, 2, k)))
    rn = F.row_number().over(Window.partitionBy("geo_hash").orderBy("_key"))
    return keyed.withColumn("_rn", rn).where(F.col("_rn") <= k).select("geo_hash", *cols)


def approx_tile_devices(spark: SparkSession, data_dir: str, precision: int = 6, rsd: float = 0.01) -> DataFrame:
    """Exact signals and HyperLogLog distinct devices per precision-6 tile and UTC day.

    The sketch merges map-side, so a hot tile-day costs one sketch per task.
    It only grows with the devices it has seen, as most tile-days have few;
    the estimate is capped by the exact signal count.
    """
    # A sketch of 2^k registers has a relative error of about 1.04 / 2^(k/2).
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return (
        _tiled(spark, data_dir, precision)
        .withColumn("date", utc_date("utc_timestamp"))
        .groupBy("geo_hash", "date")
        .agg(F.count(F.lit(1)).alias("signal_count"), F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("device_id"), size)).alias("_est"))
        .select("geo_hash", "date", "signal_count", F.least("_est", "signal_count").alias("approx_devices"))
    )


def max_reach_tiles(spark: SparkSession, data_dir: str, places: int = 50, precision: int = 7) -> DataFrame:
    """The 50 tiles that reach the most devices together, chosen one by one.

    Spellings of an id that differ in case or outer white space are one device;
    empty and opted-out ids and positions at (0, 0) are left out.
    """
    device = one_spelling("device_id")
    real = ~device.isin("", ZERO_DEVICE_ID) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    reach = valid_signals(spark, data_dir).where(real).select(
        geohash("latitude", "longitude", precision).alias("place"), device.alias("device_id")
    )
    return greedy_reach(checkpointed(reach.distinct()), places).withColumnRenamed("place", "geo_hash")
