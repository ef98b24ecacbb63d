"""Geohash tiles as native Spark expressions.

A precision-p geohash is a cell of an equal-angle grid: longitude gets
nx = ceil(5p/2) bits and latitude ny = floor(5p/2).  The cell indices
(ix, iy) are interleaved from the most significant bit, longitude first,
and each 5-bit group is one character of the base-32 alphabet.

Everything is long arithmetic inside whole-stage codegen: no Python UDF.
Each character packs one run of longitude-index bits and one run of
latitude-index bits, so it is a single lookup in a 32-character table
derived from the interleave rule; expression size stays linear and small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard geohash base-32 alphabet (digits, then letters without a, i, l, o).
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
def grid_bits(precision: int) -> tuple[int, int]:
    """(nx, ny): longitude and latitude bit counts of a precision."""
    if not 1 <= precision <= 12:
        raise ValueError(f"geohash precision must be 1..12, got {precision}")
    return (5 * precision + 1) // 2, (5 * precision) // 2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_ix(lon, precision: int) -> Column:
    """Column index of a longitude (no validity check; see ``geohash``).

    Divides before adding the offset, so cell edges land exactly: a point
    on an edge belongs to the cell east of it, and 180 to the last cell.
    """
    nx, _ = grid_bits(precision)
    step = 360.0 / (1 << nx)
    raw = F.floor(_col(lon) / F.lit(step)) + F.lit(1 << (nx - 1))
    return F.least(raw, F.lit((1 << nx) - 1)).cast("long")


def cell_iy(lat, precision: int) -> Column:
    """Row index of a latitude; 90 falls in the last row."""
    _, ny = grid_bits(precision)
    step = 180.0 / (1 << ny)
    raw = F.floor(_col(lat) / F.lit(step)) + F.lit(1 << (ny - 1))
    return F.least(raw, F.lit((1 << ny) - 1)).cast("long")


def _char_layout(precision: int) -> list[tuple[int, int, int, int, bool]]:
    """Per character: (ix shift, ix bits, iy shift, iy bits, starts with longitude).

    Character k holds interleaved bits 5k..5k+4; even positions are
    longitude bits, so each character takes one contiguous run of ix bits
    and one of iy bits.
    """
    nx, ny = grid_bits(precision)
    out = []
    for k in range(precision):
        lon_first = (5 * k) % 2 == 0
        mx, my = (3, 2) if lon_first else (2, 3)
        ax = (5 * k + (0 if lon_first else 1)) // 2  # first ix bit, counted from the top
        ay = (5 * k + (1 if lon_first else 0)) // 2
        out.append((nx - ax - mx, mx, ny - ay - my, my, lon_first))
    return out


def _interleave5(x: int, y: int, mx: int, my: int, lon_first: bool) -> int:
    bits, xi, yi = [], mx - 1, my - 1
    for pos in range(5):
        if (pos % 2 == 0) == lon_first:
            bits.append((x >> xi) & 1)
            xi -= 1
        else:
            bits.append((y >> yi) & 1)
            yi -= 1
    return int("".join(map(str, bits)), 2)


def _encode_table(mx: int, my: int, lon_first: bool) -> str:
    """Geohash character for every (ix chunk, iy chunk), indexed x * 2^my + y."""
    return "".join(ALPHABET[_interleave5(x, y, mx, my, lon_first)] for x in range(1 << mx) for y in range(1 << my))


def _decode_tables(mx: int, my: int, lon_first: bool) -> tuple[list[int], list[int]]:
    """ix chunk and iy chunk of every character value 0..31."""
    xs, ys = [0] * 32, [0] * 32
    for x in range(1 << mx):
        for y in range(1 << my):
            v = _interleave5(x, y, mx, my, lon_first)
            xs[v], ys[v] = x, y
    return xs, ys


def encode_cells(ix, iy, precision: int) -> Column:
    """Geohash text of cell indices (null when either index is null).

    Each character is one lookup in a 32-character table keyed by its
    run of ix bits and its run of iy bits.
    """
    ix, iy = _col(ix), _col(iy)
    chars = []
    for sx, mx, sy, my, lon_first in _char_layout(precision):
        cx = F.shiftright(ix, sx).bitwiseAND(F.lit((1 << mx) - 1))
        cy = F.shiftright(iy, sy).bitwiseAND(F.lit((1 << my) - 1))
        idx = cx * F.lit(1 << my) + cy + F.lit(1)
        chars.append(F.substring(F.lit(_encode_table(mx, my, lon_first)), idx.cast("int"), F.lit(1)))
    return F.concat(*chars)


def geohash(lat, lon, precision: int = 7) -> Column:
    """Geohash of a position; null when it is null, NaN or out of range."""
    from tessera.functions.validity import valid_point

    lat, lon = _col(lat), _col(lon)
    code = encode_cells(cell_ix(lon, precision), cell_iy(lat, precision), precision)
    return F.when(valid_point(lat, lon), code)


def decode_cells(gh, precision: int) -> tuple[Column, Column]:
    """(ix, iy) of a geohash of exactly ``precision`` characters.

    Text that is not a geohash of that length decodes to nulls.
    """
    gh = _col(gh)
    ok = gh.rlike(f"^[0-9b-hjkmnp-z]{{{precision}}}$")
    ix, iy = F.lit(0).cast("long"), F.lit(0).cast("long")
    for k, (sx, mx, sy, my, lon_first) in enumerate(_char_layout(precision)):
        v1 = F.instr(F.lit(ALPHABET), F.substring(gh, k + 1, 1))
        xs, ys = _decode_tables(mx, my, lon_first)
        x_part = F.element_at(F.array(*[F.lit(x) for x in xs]), v1).cast("long")
        y_part = F.element_at(F.array(*[F.lit(y) for y in ys]), v1).cast("long")
        ix = ix.bitwiseOR(F.shiftleft(x_part, sx))
        iy = iy.bitwiseOR(F.shiftleft(y_part, sy))
    return F.when(ok, ix), F.when(ok, iy)


def cell_bounds(ix, iy, precision: int) -> dict[str, Column]:
    """South, north, west and east edges (degrees) of cells."""
    nx, ny = grid_bits(precision)
    west = _col(ix) * F.lit(360.0) / F.lit(float(1 << nx)) - F.lit(180.0)
    south = _col(iy) * F.lit(180.0) / F.lit(float(1 << ny)) - F.lit(90.0)
    return {
        "south": south,
        "north": south + F.lit(180.0 / (1 << ny)),
        "west": west,
        "east": west + F.lit(360.0 / (1 << nx)),
    }
