"""Distance joins between points and centres (POIs) on a geohash grid.

A bare ``distance <= r`` join condition plans as a nested loop.  Instead
every centre is expanded to the grid cells its circle can reach (its
*cover*) and each point carries its own cell, so the join is an equi-join
on a long cell key followed by an exact haversine filter.

* The grid precision follows the radius: the finest precision whose
  cover stays within about 80 cells (30 cells of 19 x 38 m for 60 m), so
  few candidate pairs fail the exact test.  Cells narrow towards the
  poles, so latitude bands above 60, 80, 89 and 89.9 degrees join one
  level coarser each; a point within ``r`` of a band edge also carries
  its cell in the neighbouring band, so no pair is lost.
* A circle that contains a pole touches every column of its polar rows.
  Such centres get a single *polar cap* key instead, which only points
  within ``2r`` of that pole also carry; nothing else does.
* Keys carry their precision.  A point has at most one key per precision
  (plus a cap key) and a centre's keys are distinct cells of one
  precision, so every (centre, point) pair is produced at most once and
  no de-duplication is needed.

The cover side is broadcast only after its row count is checked against a
limit (``tessera.join.broadcastMaxRows``); larger covers use a shuffled
join on the cell key, where adaptive execution splits hot cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geodesy import EARTH_RADIUS_M, haversine_m
from tessera.functions.geohash import cell_bounds, cell_ix, cell_iy, encode_cells, grid_bits

NORTH_CAP = -1
SOUTH_CAP = -2
_PAD_DEG = 1e-9
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


# Radii of at least this angle use a whole-sphere cover at precision 1.
GLOBAL_DEGREES = 45.0
# Largest bounding-box cover, in cells at the equator, when choosing a precision.
MAX_COVER_CELLS = 80
FINEST = 10
# Cells that a point may be sent to, at the equator, when pairs are made by centre,
# and centres dealt to one task then.
HOME_CELLS = 5
CENTRES_PER_TASK = 250
# Latitude bands (upper bound of |latitude|, precision decrement): cells
# narrow with cos(latitude), so higher bands join one level coarser.
BANDS = [(60.0, 0), (80.0, 1), (89.0, 2), (89.9, 3), (90.0, 4)]
# Banding is used for radii below this angle (about 5.5 km).
BANDED_DEGREES = 0.05


def _check_radius(radius_m: float) -> float:
    if radius_m < 0:
        raise ValueError(f"radius must not be negative, got {radius_m}")
    return math.degrees(radius_m / EARTH_RADIUS_M)


def is_global(radius_m: float) -> bool:
    """True when a circle of this radius is joined against every cell."""
    return _check_radius(radius_m) >= GLOBAL_DEGREES


def _cells_at_equator(radius_m: float, p: int) -> float:
    nx, ny = grid_bits(p)
    h = math.radians(180.0 / (1 << ny)) * EARTH_RADIUS_M
    w = math.radians(360.0 / (1 << nx)) * EARTH_RADIUS_M
    return (2 * radius_m / h + 1) * (2 * radius_m / w + 1)


def join_precision(radius_m: float, finest: int = FINEST) -> int:
    """Finest precision whose bounding-box cover stays within ``MAX_COVER_CELLS``.

    Finer cells mean fewer candidate pairs per true match (a 60 m circle
    covers about 30 cells of 19 x 38 m instead of 9 of 153 x 153 m), at the
    price of a larger cover table.
    """
    if _check_radius(radius_m) >= GLOBAL_DEGREES:
        return 1
    for p in range(finest, 0, -1):
        if _cells_at_equator(radius_m, p) <= MAX_COVER_CELLS:
            return p
    return 1


def _bands(radius_m: float, precision: int, banded: bool) -> list[tuple[float, float, int]]:
    """(low, high, precision) per |latitude| band.

    Neighbouring bands of one precision are merged, else a point near their
    edge would have the same key twice and its pairs would count twice.
    """
    if not banded or _check_radius(radius_m) >= BANDED_DEGREES:
        return [(0.0, 90.0, precision)]
    out, low = [], 0.0
    for high, dec in BANDS:
        p = max(1, precision - dec)
        if out and out[-1][2] == p:
            out[-1] = (out[-1][0], high, p)
        else:
            out.append((low, high, p))
        low = high
    return out


def _cell_key(ix: Column, iy: Column, precision: int) -> Column:
    """Long key of a cell, tagged with its precision so grids never collide."""
    _, ny = grid_bits(precision)
    return (ix * F.lit(1 << ny) + iy) * F.lit(16) + F.lit(precision)


def point_keys(lat: Column, lon: Column, radius_m: float, precision: int, banded: bool = True) -> Column:
    """Array of join keys of a point.

    Its cell in every latitude band its [|lat| - r, |lat| + r] range meets
    (one band except within r of a band edge), plus a cap key within 2r of
    a pole.
    """
    ddeg = _check_radius(radius_m)
    if ddeg >= GLOBAL_DEGREES:
        return F.array(_cell_key(cell_ix(lon, precision), cell_iy(lat, precision), precision))
    a = F.abs(lat)
    reach = ddeg + _PAD_DEG
    keys = []
    for low, high, p in _bands(radius_m, precision, banded):
        key = _cell_key(cell_ix(lon, p), cell_iy(lat, p), p)
        if low == 0.0 and high == 90.0:
            keys.append(key)
        else:
            keys.append(F.when((a + F.lit(reach) >= F.lit(low)) & (a - F.lit(reach) < F.lit(high)), key))
    edge = 90.0 - 2 * ddeg - 2 * _PAD_DEG
    keys.append(F.when(lat >= F.lit(edge), F.lit(NORTH_CAP).cast("long")).when(lat <= F.lit(-edge), F.lit(SOUTH_CAP).cast("long")))
    return F.array_compact(F.array(*keys))


def _cover_ranges(lat: Column, lon: Column, radius_m: float, precision: int) -> dict[str, Column]:
    """Row range, column range and polar flag of a circle's bounding box."""
    ddeg = _check_radius(radius_m)
    nx, _ = grid_bits(precision)
    sx = 360.0 / (1 << nx)
    delta = radius_m / EARTH_RADIUS_M
    iy_lo = cell_iy(F.greatest(lat - F.lit(ddeg + _PAD_DEG), F.lit(-90.0)), precision)
    iy_hi = cell_iy(F.least(lat + F.lit(ddeg + _PAD_DEG), F.lit(90.0)), precision)
    polar = F.abs(lat) + F.lit(ddeg + _PAD_DEG) >= F.lit(90.0)
    ratio = F.least(F.lit(math.sin(delta)) / F.cos(F.radians(lat)), F.lit(1.0))
    dlon = F.degrees(F.asin(ratio)) + F.lit(_PAD_DEG)
    off = F.lit(1 << (nx - 1))
    ix_lo = (F.floor((lon - dlon) / F.lit(sx)) + off).cast("long")
    ix_hi = (F.floor((lon + dlon) / F.lit(sx)) + off).cast("long")
    ix_hi = F.least(ix_hi, ix_lo + F.lit((1 << nx) - 1))
    return {"iy_lo": iy_lo, "iy_hi": iy_hi, "ix_lo": ix_lo, "ix_hi": ix_hi, "polar": polar}


def _band_cover(lat: Column, lon: Column, radius_m: float, precision: int) -> Column:
    nx, _ = grid_bits(precision)
    r = _cover_ranges(lat, lon, radius_m, precision)
    return F.flatten(
        F.transform(
            F.sequence(r["ix_lo"], r["ix_hi"]),
            lambda ix: F.transform(
                F.sequence(r["iy_lo"], r["iy_hi"]),
                lambda iy: _cell_key(F.pmod(ix, F.lit(1 << nx)), iy, precision),
            ),
        )
    )


def cover_keys(lat: Column, lon: Column, radius_m: float, precision: int, banded: bool = True) -> Column:
    """Array of join keys of a centre: its bounding-box cells at the precision
    of its latitude band, or one cap key when its circle holds a pole.

    A radius of 45 degrees or more reaches most of the sphere; such
    centres take every cell of the (coarse) grid instead.
    """
    nx, ny = grid_bits(precision)
    if _check_radius(radius_m) >= GLOBAL_DEGREES:
        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.lit((1 << (nx + ny)) - 1).cast("long")),
            lambda c: c * F.lit(16) + F.lit(precision),
        )
    polar = _cover_ranges(lat, lon, radius_m, precision)["polar"]
    cap = F.when(lat > 0, F.lit(NORTH_CAP)).otherwise(F.lit(SOUTH_CAP)).cast("long")
    choice = F.when(polar, F.array(cap))
    a = F.abs(lat)
    for low, high, p in _bands(radius_m, precision, banded):
        choice = choice.when(a < F.lit(high) if high < 90.0 else F.lit(True), _band_cover(lat, lon, radius_m, p))
    return choice


def broadcast_max_rows(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("tessera.join.broadcastMaxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_MAX_ROWS


def size_checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    Counting runs the (small) side once.  Beyond the limit the frame gets a
    sort-merge hint: size estimates of exploded or derived relations can
    be far too low, and Spark must not broadcast such a side on its own.
    """
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df.hint("merge")


def broadcast_precision(centres: DataFrame, radius_m: float, finest: int) -> int:
    """Precision at which the centres' cover can be broadcast.

    The finest precision whose estimated cover (centres x cells at the
    equator) fits the broadcast limit; a broadcast join on a slightly
    coarser grid beats a shuffle of the point side.  When no precision
    down to a 3 x 3 cover fits, the finest is kept and the join shuffles.
    """
    if is_global(radius_m):
        return finest
    n = centres.count()
    limit = broadcast_max_rows(centres)
    for p in range(finest, 0, -1):
        if n * _cells_at_equator(radius_m, p) <= limit:
            return p
        if _cells_at_equator(radius_m, p) <= 9:
            break
    return finest


def radius_join(
    points: DataFrame,
    centres: DataFrame,
    radius_m: float = 60.0,
    precision: int | None = None,
    centre_lat: str = "latitude",
    centre_lon: str = "longitude",
    point_lat: str = "latitude",
    point_lon: str = "longitude",
    centre_prefix: str = "poi_",
    distance_col: str = "distance_m",
    broadcast_centres: bool | None = None,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Every (centre, point) pair within ``radius_m`` metres, exactly once.

    Point columns keep their names; the centre's coordinate columns are
    renamed with ``centre_prefix`` (so ``poi_latitude``), its other columns
    keep theirs.  ``distance_col`` holds the haversine distance.

    ``broadcast_centres``: None checks the cover size, True/False force it.
    ``extra_keys`` are columns of both sides that must also be equal (they
    join as part of the key, e.g. a name key).
    """
    banded = precision is None
    p = precision or join_precision(radius_m)
    if precision is None and broadcast_centres is None:
        p = broadcast_precision(centres, radius_m, p)
    c_lat, c_lon = f"{centre_prefix}latitude", f"{centre_prefix}longitude"
    cover = centres.withColumnsRenamed({centre_lat: c_lat, centre_lon: c_lon}).withColumn(
        "_cell", F.explode(cover_keys(F.col(c_lat), F.col(c_lon), radius_m, p, banded))
    )
    if broadcast_centres is None:
        cover = size_checked_broadcast(cover)
    else:
        cover = F.broadcast(cover) if broadcast_centres else cover.hint("merge")
    keyed = points.withColumn(
        "_cell", F.explode(point_keys(F.col(point_lat), F.col(point_lon), radius_m, p, banded))
    )
    dist = haversine_m(F.col(point_lat), F.col(point_lon), F.col(c_lat), F.col(c_lon))
    return (
        keyed.join(cover, ["_cell", *(extra_keys or [])])
        .withColumn(distance_col, dist)
        .where(F.col(distance_col) <= F.lit(float(radius_m)))
        .drop("_cell")
    )


def _home_bands(radius_m: float, finest: int) -> list[tuple[float, float, int]]:
    """Latitude bands of the cells that ``pairs_by_centre`` deals centres to."""
    fits = [p for p in range(finest, 1, -1) if _cells_at_equator(radius_m, p) <= HOME_CELLS]
    return _bands(radius_m, fits[0] if fits else 1, True)


def home_key(lat: Column, lon: Column, radius_m: float, finest: int = FINEST) -> Column:
    """The one cell, or polar cap, that a centre belongs to; cells are no finer than ``finest``."""
    if is_global(radius_m):
        return F.lit(0).cast("long")
    edge = 90.0 - 2 * (_check_radius(radius_m) + _PAD_DEG)
    choice = F.when(lat >= F.lit(edge), F.lit(NORTH_CAP).cast("long")).when(lat <= F.lit(-edge), F.lit(SOUTH_CAP).cast("long"))
    for _, high, p in _home_bands(radius_m, finest):
        choice = choice.when(F.abs(lat) < F.lit(high), _cell_key(cell_ix(lon, p), cell_iy(lat, p), p))
    return choice


def reached_homes(lat: Column, lon: Column, radius_m: float, finest: int = FINEST) -> Column:
    """Array of the ``home_key`` values that centres within reach of a point can have.

    A point whose circle holds a pole only reaches centres of that polar cap.
    """
    if is_global(radius_m):
        return F.array(F.lit(0).cast("long"))
    a, reach = F.abs(lat), _check_radius(radius_m) + _PAD_DEG
    cap = F.lit(90.0 - 3 * reach)
    caps = F.array_compact(F.array(F.when(lat >= cap, F.lit(NORTH_CAP).cast("long")), F.when(lat <= -cap, F.lit(SOUTH_CAP).cast("long"))))
    cells = [
        F.when((a + F.lit(reach) < 90.0) & (a + F.lit(reach) >= low) & (a - F.lit(reach) < high), _band_cover(lat, lon, radius_m, p))
        .otherwise(F.array().cast("array<long>"))
        for low, high, p in _home_bands(radius_m, finest)
    ]
    return F.concat(caps, *cells)


def pairs_by_centre(points: DataFrame, centres: DataFrame, radius_m: float) -> DataFrame:
    """Every (centre, point) pair within ``radius_m`` metres once, all pairs of a centre in one partition.

    Pairs grow with the density of both sides, so they are made where they are
    used: each centre has one ``home`` cell, and points are sent to the homes
    within their reach.  The result is partitioned by ``home``.  Grouping or
    windowing it by ``home`` and other columns needs no further shuffle.

    Both sides have ``latitude`` and ``longitude``; those of the centre are left out.
    """
    n = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), centres.count() // CENTRES_PER_TASK + 1)

    def on_sphere(prefix: str, lat: str, lon: str) -> dict[str, Column]:
        y, x = F.radians(lat), F.radians(lon)
        return {f"{prefix}x": F.cos(y) * F.cos(x), f"{prefix}y": F.cos(y) * F.sin(x), f"{prefix}z": F.sin(y)}

    dealt = centres.withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    dealt = dealt.withColumn("home", home_key(F.col("_lat"), F.col("_lon"), radius_m)).repartition(n, "home")
    sent = points.withColumn("home", F.explode(reached_homes(F.col("latitude"), F.col("longitude"), radius_m))).repartition(n, "home")
    pairs = sent.withColumns(on_sphere("_p", "latitude", "longitude")).join(
        dealt.withColumns(on_sphere("_c", "_lat", "_lon")).hint("shuffle_hash"), "home"
    )
    # The squared chord is cheap and rules out most pairs before the exact distance.
    chord = sum((F.col(f"_p{i}") - F.col(f"_c{i}")) * (F.col(f"_p{i}") - F.col(f"_c{i}")) for i in "xyz")
    limit = 4 * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2) ** 2 * (1 + 1e-9) + 1e-18
    near = (chord <= F.lit(limit)) & (haversine_m("latitude", "longitude", "_lat", "_lon") <= F.lit(float(radius_m)))
    return pairs.where(near).drop("_lat", "_lon", *[f"_{side}{i}" for side in "pc" for i in "xyz"])


def cover_circles(
    centres: DataFrame,
    radius_m: float = 60.0,
    precision: int = 7,
    id_col: str = "poi_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Every cell of ``precision`` that a centre's circle touches.

    Starts from the bounding-box cells (every column of a polar row when
    the circle holds a pole) and keeps a cell when its nearest point is
    within the radius.  The nearest point of a latitude-longitude cell is
    on its own meridian when the centre's longitude is inside the cell,
    else on one of the two side meridians, at the latitude closest to the
    centre along that meridian, clamped to the cell.
    """
    nx, _ = grid_bits(precision)
    la, lo = F.col(lat), F.col(lon)
    r = _cover_ranges(la, lo, radius_m, precision)
    ix_lo = F.when(r["polar"], F.lit(0).cast("long")).otherwise(r["ix_lo"])
    ix_hi = F.when(r["polar"], F.lit((1 << nx) - 1).cast("long")).otherwise(r["ix_hi"])
    cells = (
        centres.select(id_col, lat, lon, ix_lo.alias("_ix_lo"), ix_hi.alias("_ix_hi"),
                       r["iy_lo"].alias("_iy_lo"), r["iy_hi"].alias("_iy_hi"))
        .withColumn("_iy", F.explode(F.sequence("_iy_lo", "_iy_hi")))
        .withColumn("_ix", F.explode(F.sequence("_ix_lo", "_ix_hi")))
        .withColumn("_ix", F.pmod(F.col("_ix"), F.lit(1 << nx)))
    )
    b = cell_bounds(F.col("_ix"), F.col("_iy"), precision)
    width = 360.0 / (1 << nx)

    def clamp(x: Column) -> Column:
        return F.least(F.greatest(x, b["south"]), b["north"])

    def on_meridian(mer: Column) -> Column:
        dl = F.radians(lo - mer)
        nearest = F.degrees(F.atan2(F.sin(F.radians(la)), F.cos(F.radians(la)) * F.cos(dl)))
        return haversine_m(clamp(nearest), mer, la, lo)

    inside = F.pmod(lo - b["west"], F.lit(360.0)) <= F.lit(width)
    own_meridian = haversine_m(clamp(la), lo, la, lo)
    nearest_m = F.when(inside, own_meridian).otherwise(
        F.least(on_meridian(b["west"]), on_meridian(b["east"]))
    )
    own = (F.col("_ix") == cell_ix(lo, precision)) & (F.col("_iy") == cell_iy(la, precision))
    return cells.where(nearest_m <= F.lit(float(radius_m)) + F.lit(1e-6)).select(
        id_col,
        encode_cells(F.col("_ix"), F.col("_iy"), precision).alias("geo_hash"),
        own.alias("is_own"),
    )
