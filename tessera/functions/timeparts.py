"""UTC calendar parts of epoch-millisecond times.

All arithmetic is on longs with floor division, so times before 1970 round
down (-1 ms is 1969-12-31 23:59:59.999) and the session time zone never
matters: dates are built with ``date_add`` from 1970-01-01, never from a
zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x, d: int) -> Column:
    """Floor division of a long column by a positive constant."""
    x = _col(x)
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_day_number(ms) -> Column:
    """Days since 1970-01-01 (UTC), rounding down."""
    return floor_div(ms, DAY_MS)


def utc_date(ms) -> Column:
    """UTC calendar date (DateType) of an epoch-millisecond time.

    Null for times millions of years away, which no date can hold: such are
    nanoseconds taken for milliseconds.
    """
    return F.date_add(F.lit("1970-01-01").cast("date"), utc_day_number(ms).try_cast("int"))


def utc_hour(ms) -> Column:
    """UTC hour of day, 0..23."""
    return (F.pmod(_col(ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def utc_hour_start_ms(ms) -> Column:
    """Start of the UTC hour holding the time, in epoch milliseconds."""
    return floor_div(ms, HOUR_MS) * F.lit(HOUR_MS)


def with_utc_parts(df: DataFrame, ms: str = "utc_timestamp", date_col: str | None = None) -> DataFrame:
    """Add integer year, month, day and hour (UTC) of ``ms``.

    With ``date_col`` set, the DateType date is added under that name.
    """
    d = utc_date(ms)
    cols = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour(ms),
    }
    if date_col:
        cols = {date_col: d, **cols}
    return df.withColumns(cols)


def label_padded(year, month, day, hour) -> Column:
    """Folder label ``yy/MM.dd.HH``, every number two digits."""
    return F.format_string("%02d/%02d.%02d.%02d", F.pmod(_col(year), F.lit(100)), month, day, hour)


def label_plain(year, month, day, hour) -> Column:
    """Folder label ``yyyy/M.d.H`` with no padding."""
    return F.format_string("%d/%d.%d.%d", year, month, day, hour)


def tile_hour_folder(geo_hash, year, month, day, hour) -> Column:
    """Folder ``{tile}/{yy}/{MM}.{dd}.{HH}`` of a tile and UTC hour."""
    return F.concat_ws("/", _col(geo_hash), label_padded(year, month, day, hour))


def assign_day(df: DataFrame, ms: str = "utc_timestamp") -> DataFrame:
    """Add ``date`` (yyyy-MM-dd text) and integer year, month and day (UTC)."""
    parts = with_utc_parts(df, ms, date_col="_date").drop("hour")
    return parts.withColumn("date", F.date_format("_date", "yyyy-MM-dd")).drop("_date")


def assign_hour(df: DataFrame, ms: str = "utc_timestamp", layout: str = "padded") -> DataFrame:
    """Add UTC year, month, day and hour and the folder label ``hour_label``:
    ``yy/MM.dd.HH`` (layout 'padded') or ``yyyy/M.d.H`` (layout 'plain')."""
    parts = with_utc_parts(df, ms)
    label = label_padded if layout == "padded" else label_plain
    return parts.withColumn("hour_label", label("year", "month", "day", "hour"))
