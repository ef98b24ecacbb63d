"""Column expressions: everything here builds native Spark expressions."""

from tessera.functions.geohash import (
    ALPHABET,
    cell_bounds,
    cell_ix,
    cell_iy,
    decode_cells,
    encode_cells,
    geohash,
    grid_bits,
)
from tessera.functions.geodesy import EARTH_RADIUS_M, haversine_m, midpoint
from tessera.functions.timeparts import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    utc_date,
    utc_hour,
    utc_hour_start_ms,
    with_utc_parts,
)
from tessera.functions.validity import (
    ZERO_DEVICE_ID,
    signal_reject_reason,
    valid_point,
    valid_signal,
)

__all__ = [
    "ALPHABET",
    "DAY_MS",
    "EARTH_RADIUS_M",
    "HOUR_MS",
    "ZERO_DEVICE_ID",
    "cell_bounds",
    "cell_ix",
    "cell_iy",
    "decode_cells",
    "encode_cells",
    "floor_div",
    "geohash",
    "grid_bits",
    "haversine_m",
    "midpoint",
    "signal_reject_reason",
    "utc_date",
    "utc_hour",
    "utc_hour_start_ms",
    "valid_point",
    "valid_signal",
    "with_utc_parts",
]
