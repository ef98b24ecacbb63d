"""The column functions as SQL functions, for callers who write SQL.

``register_sql_functions(spark)`` creates temporary SQL functions whose
bodies are plain SQL expressions (no Python runs per row):

* ``geohash_p{n}(lat, lon)`` for the requested precisions (null when the
  position is unusable);
* ``haversine_m(lat1, lon1, lat2, lon2)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.functions.geodesy import EARTH_RADIUS_M
from tessera.functions.geohash import _char_layout, _encode_table, grid_bits


def geohash_sql(lat: str, lon: str, precision: int) -> str:
    """SQL text of the geohash of (lat, lon), one table lookup per character."""
    nx, ny = grid_bits(precision)
    ix = f"LEAST(FLOOR({lon} / {360.0 / (1 << nx)!r}) + {1 << (nx - 1)}, {(1 << nx) - 1})"
    iy = f"LEAST(FLOOR({lat} / {180.0 / (1 << ny)!r}) + {1 << (ny - 1)}, {(1 << ny) - 1})"
    chars = []
    for sx, mx, sy, my, lon_first in _char_layout(precision):
        cx = f"(SHIFTRIGHT(CAST({ix} AS BIGINT), {sx}) & {(1 << mx) - 1})"
        cy = f"(SHIFTRIGHT(CAST({iy} AS BIGINT), {sy}) & {(1 << my) - 1})"
        chars.append(f"SUBSTR('{_encode_table(mx, my, lon_first)}', CAST({cx} * {1 << my} + {cy} + 1 AS INT), 1)")
    valid = (
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 "
        f"AND NOT ISNAN({lat}) AND NOT ISNAN({lon})"
    )
    return f"CASE WHEN {valid} THEN CONCAT({', '.join(chars)}) END"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"LEAST(1.0, POW(SIN(RADIANS({lat2} - {lat1}) / 2), 2) + COS(RADIANS({lat1})) * COS(RADIANS({lat2})) "
        f"* POW(SIN(RADIANS({lon2} - {lon1}) / 2), 2))"
    )
    return f"{2 * EARTH_RADIUS_M!r} * ATAN2(SQRT({a}), SQRT(1 - {a}))"


def register_sql_functions(spark: SparkSession, precisions: tuple[int, ...] = (5, 6, 7)) -> None:
    """Create the temporary SQL functions in ``spark``."""
    for p in precisions:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION geohash_p{p}(lat DOUBLE, lon DOUBLE) RETURNS STRING "
            f"RETURN {geohash_sql('lat', 'lon', p)}"
        )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION haversine_m(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) "
        f"RETURNS DOUBLE RETURN {haversine_sql('lat1', 'lon1', 'lat2', 'lon2')}"
    )
