"""k nearest neighbours among points, by expanding radius joins.

Round i joins the still-unresolved centres to all points within r_i
(tile-keyed, see ``proximity.radius_join``).  A centre with at least k
other points inside r_i is resolved: nothing outside r_i can beat them,
so its k best are final.  The radius grows geometrically up to a
whole-sphere radius, where every remaining centre resolves, so the result
is exact however sparse the points are.  Only unresolved centres take
part in later rounds; each round's state is checkpointed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geodesy import EARTH_RADIUS_M
from tessera.operators.proximity import radius_join
from tessera.session import checkpointed

HALF_CIRCUMFERENCE_M = math.pi * EARTH_RADIUS_M


def nearest_of(pairs: DataFrame, id_col: str, k: int) -> DataFrame:
    """The ``k`` nearest pairs of each centre.  Every task drops all but its own
    ``k`` of a centre before the shuffle."""
    order = Window.partitionBy(id_col).orderBy("distance_m", "neighbour_id")
    ranked = pairs.select(id_col, "neighbour_id", "distance_m", F.row_number().over(order).alias("neighbour_rank"))
    return ranked.where(F.col("neighbour_rank") <= k)


def k_nearest(
    points: DataFrame,
    k: int = 5,
    id_col: str = "poi_id",
    start_radius_m: float = 500.0,
    growth: float = 8.0,
) -> DataFrame:
    """(id, neighbour_rank, neighbour_id, distance_m) for ranks 1..k.

    Ties in distance go to the smaller neighbour id.  ``points`` needs
    ``id_col``, latitude and longitude, with unique ids.
    """
    pts = points.select(id_col, "latitude", "longitude")
    others = pts.withColumnRenamed(id_col, "neighbour_id")
    remaining = checkpointed(pts)
    radius = start_radius_m
    found = []
    while True:
        final = radius >= HALF_CIRCUMFERENCE_M
        r = HALF_CIRCUMFERENCE_M * 1.0001 if final else radius
        pairs = radius_join(others, remaining, r).where(F.col(id_col) != F.col("neighbour_id"))
        done = checkpointed(nearest_of(pairs, id_col, k))
        if not final:  # k neighbours within the radius can't be bettered from outside
            complete = done.where(F.col("neighbour_rank") == k).select(id_col)
            done = checkpointed(done.join(complete, id_col, "left_semi"))
        found.append(done)
        if final:
            break
        remaining = checkpointed(remaining.join(done.select(id_col).distinct(), id_col, "left_anti"))
        if remaining.limit(1).count() == 0:
            break
        radius *= growth
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(id_col, F.col("neighbour_rank").cast("int"), "neighbour_id", "distance_m")
