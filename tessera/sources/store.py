"""Reading parts of the tile stores: by tile list, by box and time range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geohash import ALPHABET, grid_bits
from tessera.operators.proximity import size_checked_broadcast


def scan_tiles(store: DataFrame, tiles: DataFrame, prefix_len: int = 3) -> DataFrame:
    """Rows of an hourly store whose geo_hash is in ``tiles``.

    The distinct tile prefixes (at most 32^prefix_len, 32,768 for three
    characters) become an ``isin`` filter on the ``tile_prefix`` partition
    column, so only those folders are listed and read; a semi join on
    ``geo_hash`` keeps the exact tiles.
    Tiles missing from the store simply give no rows.
    """
    wanted = tiles.select("geo_hash").where(F.col("geo_hash").isNotNull()).distinct()
    prefixes = [r[0] for r in wanted.select(F.substring("geo_hash", 1, prefix_len)).distinct().collect()]
    return store.where(F.col("tile_prefix").isin(prefixes)).join(size_checked_broadcast(wanted), "geo_hash", "left_semi")


def day_range_filter(t0_ms: int, t1_ms: int) -> Column:
    """Partition filter on (year, month, day) covering [t0, t1) in UTC."""
    d0 = dt.datetime.fromtimestamp(t0_ms // 1000, dt.UTC).date()
    d1 = dt.datetime.fromtimestamp((t1_ms - 1) // 1000, dt.UTC).date()
    day = F.make_date("year", "month", "day")
    return day.between(F.lit(d0), F.lit(d1))


def bbox_filter(south: float, north: float, west: float, east: float) -> Column:
    """Latitude band and longitude interval, wrapping when west > east."""
    lat_ok = F.col("latitude").between(south, north)
    if west <= east:
        return lat_ok & F.col("longitude").between(west, east)
    return lat_ok & ((F.col("longitude") >= west) | (F.col("longitude") <= east))


#: Degrees added around a box, so that rounding leaves out no cell.
EDGE = 1e-9


def box_prefixes(south: float, north: float, west: float, east: float, prefix_len: int = 3) -> list[str]:
    """Tile prefixes of the cells that a box touches (at most 32^prefix_len)."""
    nx, ny = grid_bits(prefix_len)
    column = lambda lon: min(max(int((lon + 180) / 360 * (1 << nx)), 0), (1 << nx) - 1)
    row = lambda lat: min(max(int((lat + 90) / 180 * (1 << ny)), 0), (1 << ny) - 1)
    first, last = column(west - EDGE), column(east + EDGE)
    columns = range(first, last + 1) if west <= east else [*range(first, 1 << nx), *range(last + 1)]
    return [cell_name(x, y, prefix_len) for x in columns for y in range(row(south - EDGE), row(north + EDGE) + 1)]


def cell_name(x: int, y: int, precision: int) -> str:
    """Geohash of a grid cell: column and row bits in turn, column first, five to a character."""
    nx, ny = grid_bits(precision)
    bits = [(x >> (nx - 1 - i // 2)) & 1 if i % 2 == 0 else (y >> (ny - 1 - i // 2)) & 1 for i in range(nx + ny)]
    return "".join(ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def query_box(
    store: DataFrame,
    south: float,
    north: float,
    west: float,
    east: float,
    t0_ms: int,
    t1_ms: int,
) -> DataFrame:
    """Stored positions inside a box and time range [t0, t1).

    The day range and the box's tile prefixes prune partitions; latitude and
    longitude bounds are pushed to the Parquet reader as row-group filters.
    """
    near = F.col("tile_prefix").isin(box_prefixes(south, north, west, east))
    return store.where(day_range_filter(t0_ms, t1_ms) & near).where(
        (F.col("utc_timestamp") >= t0_ms) & (F.col("utc_timestamp") < t1_ms) & bbox_filter(south, north, west, east)
    )
