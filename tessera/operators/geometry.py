"""Table-level geometry: distances and midpoints of point pairs, radius filters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geodesy import angular_degrees, haversine_m, midpoint


def pair_distances(df: DataFrame, a: tuple[str, str], b: tuple[str, str], out: str = "distance_m") -> DataFrame:
    """Add the haversine distance in metres between points ``a`` and ``b``
    (each a (latitude, longitude) column pair)."""
    return df.withColumn(out, haversine_m(a[0], a[1], b[0], b[1]))


def pair_midpoints(df: DataFrame, a: tuple[str, str], b: tuple[str, str], prefix: str = "mid_") -> DataFrame:
    """Add the great-circle midpoint of ``a`` and ``b`` as ``mid_latitude`` and
    ``mid_longitude`` (longitude wrapped to [-180, 180))."""
    lat, lon = midpoint(a[0], a[1], b[0], b[1])
    return df.withColumns({f"{prefix}latitude": lat, f"{prefix}longitude": lon})


def within_radius(
    df: DataFrame, lat: float, lon: float, radius_m: float = 60.0,
    lat_col: str = "latitude", lon_col: str = "longitude", out: str = "distance_m",
) -> DataFrame:
    """Rows within ``radius_m`` of one centre, with the distance.

    A latitude and a longitude range are tested first; Parquet scans receive
    them as pushed filters (nested fields included).  A circle over the
    antimeridian has two longitude ranges, one that holds a pole has none.
    """
    band = angular_degrees(radius_m) + 1e-9
    near = df.where(F.col(lat_col).between(lat - band, lat + band))
    if abs(lat) + band < 90:
        side = math.degrees(math.asin(min(1.0, math.sin(math.radians(band)) / math.cos(math.radians(lat))))) + 1e-9
        west, east = lon - side, lon + side
        in_range = F.col(lon_col).between(west, east)
        if west < -180:
            in_range |= F.col(lon_col) >= west + 360
        if east > 180:
            in_range |= F.col(lon_col) <= east - 360
        near = near.where(in_range)
    dist = haversine_m(F.col(lat_col), F.col(lon_col), F.lit(float(lat)), F.lit(float(lon)))
    return near.withColumn(out, dist).where(F.col(out) <= F.lit(float(radius_m)))
