"""Great-circle distance and midpoint on a spherical Earth, as Spark columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance (metres).
EARTH_RADIUS_M = 6_371_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres.

    ``a`` is capped at 1 so that rounding near antipodes cannot give NaN.
    Longitude differences need no wrapping: sin^2 of half the difference is
    the same for d and d +- 360.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlam / 2), 2
    )
    a = F.least(a, F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def midpoint(lat1, lon1, lat2, lon2) -> tuple[Column, Column]:
    """Great-circle midpoint (latitude, longitude) in degrees.

    Longitude is wrapped to [-180, 180).  Antipodal pairs have no unique
    midpoint and give nulls.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2 - lon1)
    bx = F.cos(p2) * F.cos(dl)
    by = F.cos(p2) * F.sin(dl)
    denom = F.sqrt(F.pow(F.cos(p1) + bx, 2) + F.pow(by, 2))
    mid_lat = F.degrees(F.atan2(F.sin(p1) + F.sin(p2), denom))
    mid_lon = F.degrees(F.radians(lon1) + F.atan2(by, F.cos(p1) + bx))
    mid_lon = F.pmod(mid_lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    defined = (F.abs(F.cos(p1) + bx) > 1e-12) | (F.abs(by) > 1e-12) | (F.abs(F.sin(p1) + F.sin(p2)) > 1e-12)
    return F.when(defined, mid_lat), F.when(defined, mid_lon)


def angular_degrees(radius_m: float) -> float:
    """Central angle, in degrees, subtended by an arc of ``radius_m``."""
    return math.degrees(radius_m / EARTH_RADIUS_M)
