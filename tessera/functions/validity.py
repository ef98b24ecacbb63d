"""Validity tests and reject reasons for positions and signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Advertising id sent when the user opted out of tracking; it stands for
# many devices, so per-device analyses leave it out.
ZERO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"


def one_spelling(device) -> Column:
    """A device id without outer white space and in lower case."""
    return F.lower(F.btrim(_col(device), F.lit(" \t\n\x0b\x0c\r")))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat="latitude", lon="longitude") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], both non-null, non-NaN.

    Never null: the null tests come first and ``false AND null`` is false.
    Kept as plain comparisons so the null and range tests reach the
    Parquet reader as pushed filters (nested fields included).
    """
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )


def valid_signal(
    lat="latitude", lon="longitude", device="device_id", ts="utc_timestamp"
) -> Column:
    """A usable signal: id and time present and a valid position."""
    return valid_point(lat, lon) & _col(device).isNotNull() & _col(ts).isNotNull()


def point_reject_reason(lat="latitude", lon="longitude") -> Column:
    """First failing test of a position, or null when it is valid."""
    lat, lon = _col(lat), _col(lon)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("null_coordinate"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan_coordinate"))
        .when(~lat.between(-90.0, 90.0), F.lit("latitude_out_of_range"))
        .when(~lon.between(-180.0, 180.0), F.lit("longitude_out_of_range"))
    )


def signal_reject_reason(
    location_struct: str | None = "group",
    lat="latitude",
    lon="longitude",
    device="device_id",
    ts="utc_timestamp",
) -> Column:
    """First failing test of a signal row, or null when it is valid.

    Order: missing location struct, missing id, missing time, then the
    position tests of ``point_reject_reason``.  Empty ids, the opted-out
    id, (0, 0) and unusual times are valid.
    """
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if location_struct is not None:
        reason = F.when(F.col(location_struct).isNull(), F.lit("null_location"))
    reason = reason.when(_col(device).isNull(), F.lit("null_device")).when(
        _col(ts).isNull(), F.lit("null_time")
    )
    lat, lon = _col(lat), _col(lon)
    return (
        reason.when(lat.isNull() | lon.isNull(), F.lit("null_coordinate"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan_coordinate"))
        .when(~lat.between(-90.0, 90.0), F.lit("latitude_out_of_range"))
        .when(~lon.between(-180.0, 180.0), F.lit("longitude_out_of_range"))
    )
