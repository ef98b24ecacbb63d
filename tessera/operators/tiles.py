"""Tile-level operators: neighbours, bounds, per-tile counts and rollups."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geohash import cell_bounds, decode_cells, encode_cells, geohash, grid_bits
from tessera.operators.components import join_summary
from tessera.session import checkpointed

# Neighbour directions, clockwise from north, with (dx, dy) cell offsets.
DIRECTIONS = [
    ("N", 0, 1),
    ("NE", 1, 1),
    ("E", 1, 0),
    ("SE", 1, -1),
    ("S", 0, -1),
    ("SW", -1, -1),
    ("W", -1, 0),
    ("NW", -1, 1),
]


def assign_tiles(df: DataFrame, precision: int = 7, lat: str = "latitude", lon: str = "longitude",
                 out: str = "geo_hash") -> DataFrame:
    """Add the geohash of each row's position (null when unusable)."""
    return df.withColumn(out, geohash(lat, lon, precision))


def tile_bounds(tiles: DataFrame, precision: int = 7, col: str = "geo_hash") -> DataFrame:
    """Add south, north, west and east edges of each tile."""
    ix, iy = decode_cells(F.col(col), precision)
    return tiles.withColumns(cell_bounds(ix, iy, precision))


def tile_neighbors(tiles: DataFrame, precision: int = 7, col: str = "geo_hash") -> DataFrame:
    """One row per existing neighbour: position 0-7, direction, neighbour tile.

    Columns wrap across the antimeridian; rows beyond a pole do not exist.
    """
    nx, ny = grid_bits(precision)
    ix, iy = decode_cells(F.col(col), precision)
    names = F.array(*[F.lit(d) for d, _, _ in DIRECTIONS])
    dxs = F.array(*[F.lit(dx) for _, dx, _ in DIRECTIONS])
    dys = F.array(*[F.lit(dy) for _, _, dy in DIRECTIONS])
    decoded = tiles.select(col, ix.alias("_ix"), iy.alias("_iy"))
    # The neighbour cells are built from the decoded indices inside the
    # exploded array, so each tile is decoded once, before the explode.
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.struct(
            F.pmod(F.col("_ix") + F.element_at(dxs, i + 1), F.lit(1 << nx)).alias("x"),
            (F.col("_iy") + F.element_at(dys, i + 1)).alias("y"),
        ),
    )
    exploded = decoded.select(col, F.posexplode(cells).alias("position", "_c"))
    return exploded.where(F.col("_c.y").between(0, (1 << ny) - 1)).select(
        col,
        F.col("position"),
        F.element_at(names, F.col("position") + 1).alias("direction"),
        encode_cells(F.col("_c.x"), F.col("_c.y"), precision).alias("neighbor"),
    )


def neighbour_sums(counts: DataFrame, value: str, precision: int = 7, col: str = "geo_hash") -> DataFrame:
    """For each tile that borders a tile of ``counts``: sum of ``value`` over
    its neighbours present in ``counts`` and how many there are.

    Each tile sends its value to its eight neighbours; neighbourhood is
    symmetric, so the sum a tile receives is the sum over its neighbours.
    One row per receiving tile: ``geo_hash``, ``ring_sum``, ``ring_tiles``.
    """
    sent = tile_neighbors(counts.select(col, value), precision, col).join(
        counts.select(col, value), col
    )
    return sent.groupBy(F.col("neighbor").alias(col)).agg(
        F.sum(value).alias("ring_sum"), F.count(F.lit(1)).alias("ring_tiles")
    )


def prefix_rollup(tiles: DataFrame, precision: int = 7, col: str = "geo_hash", device: str = "device_id") -> DataFrame:
    """Signals and distinct devices for every geohash prefix 1..precision.

    Rows are first reduced to distinct (tile, device) with counts, so the
    seven-fold expansion runs on that smaller table.
    """
    per_device = tiles.groupBy(col, device).agg(F.count(F.lit(1)).alias("_n"))
    expanded = per_device.withColumn("precision", F.explode(F.sequence(F.lit(1), F.lit(precision))))
    prefix = F.expr(f"substring({col}, 1, precision)").alias("prefix")
    return expanded.groupBy("precision", prefix).agg(
        F.sum("_n").cast("long").alias("signal_count"), F.countDistinct(device).alias("device_count")
    )


def merge_sparse_tiles(tiles: DataFrame, min_devices: int, precision: int = 7, col: str = "geo_hash",
                       device: str = "device_id") -> DataFrame:
    """Density per tile in which every tile shows at least ``min_devices`` devices.

    A tile with fewer passes its rows on to the tile one character shorter,
    where they count together with those of other such tiles, and so on.  Rows
    that are still too few in tiles of one character are in no result.

    The signals are read once, as counts per tile and device.  Every level
    reads only what the level before it passed on: fewer than ``min_devices``
    rows for each of its sparse tiles.
    """
    left = checkpointed(tiles.groupBy(col, device).agg(F.count(F.lit(1)).alias("_n")))
    levels = []
    for length in range(precision, 0, -1):
        totals = checkpointed(left.groupBy(col).agg(F.sum("_n").alias("signal_count"), F.count(F.lit(1)).alias("device_count")))
        levels.append(totals.where(F.col("device_count") >= min_devices).withColumn("precision", F.lit(length)))
        if length > 1:
            sparse = totals.where(F.col("device_count") < min_devices).select(col)
            passed = join_summary(left, sparse, col, "left_semi")
            shorter = F.substring(col, 1, length - 1).alias(col)
            left = checkpointed(passed.groupBy(shorter, device).agg(F.sum("_n").alias("_n")))
    return functools.reduce(DataFrame.unionByName, levels).select(col, "precision", "signal_count", "device_count")


def daily_tile_locations(flat: DataFrame) -> DataFrame:
    """Nested view of daily tile rows: one row per (date, geo_hash) with
    its locations sorted by (utc_timestamp, device_id, latitude, longitude).

    The whole group becomes one array value, so this view suits reading a
    day's tile; the flat daily table is the scalable form.
    """
    loc = F.struct("utc_timestamp", "device_id", "latitude", "longitude")
    return flat.groupBy("date", "geo_hash", "year", "month", "day").agg(
        F.sort_array(F.collect_list(loc)).alias("locations")
    )
