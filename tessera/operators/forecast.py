"""Forecast of hourly counts per tile, from how busy it was and when."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.timeparts import HOUR_MS, utc_day_number, utc_hour
from tessera.session import checkpointed

HOURS, WEEKDAYS = 24, 7


def _shape(counts: list[str], total: Column, everywhere: list[float], trust: float) -> Column:
    """A tile's shares of its total, drawn towards those of all tiles: as if it had
    ``trust`` more events that follow the common shares.  On average they are 1."""
    n = len(counts)
    return F.array(*[(F.col(c) + F.lit(trust * share)) * n / (total + trust) for c, share in zip(counts, everywhere)])


def hourly_forecast(
    events: DataFrame, start_ms: int, cutoff_ms: int, days: int = 7, half_life_days: float = 14.0,
    hour_trust: float = 50.0, weekday_trust: float = 500.0, tile: str = "geo_hash",
) -> DataFrame:
    """Expected events per tile and hour of the ``days`` from ``cutoff_ms``.

    Learns from the events between ``start_ms`` and ``cutoff_ms`` only.  A tile's
    level is its mean hourly count, in which an event counts half as much for
    every ``half_life_days`` that it is older.  The level is multiplied by the
    tile's usual course of the day and of the week, which for tiles with few events
    are close to those of all tiles.  Both times must be full hours.
    """
    ms = F.col("utc_timestamp")
    past = events.where((ms >= start_ms) & (ms < cutoff_ms))
    weight = lambda age_ms: 0.5 ** (age_ms / (half_life_days * HOURS * HOUR_MS))
    all_hours = float(weight(np.arange(start_ms, cutoff_ms, HOUR_MS) * -1.0 + cutoff_ms - HOUR_MS / 2).sum())
    hour, weekday = utc_hour("utc_timestamp"), F.pmod(utc_day_number("utc_timestamp"), F.lit(WEEKDAYS))
    h, d = [f"h{i}" for i in range(HOURS)], [f"d{i}" for i in range(WEEKDAYS)]
    recent = F.pow(F.lit(0.5), (F.lit(cutoff_ms) - ms) / F.lit(half_life_days * HOURS * HOUR_MS))
    tiles = past.select(tile, recent.alias("w"), hour.alias("hour"), weekday.alias("weekday")).groupBy(tile).agg(
        F.count(F.lit(1)).alias("n"), (F.sum("w") / all_hours).alias("level"),
        *[F.count_if(F.col("hour") == i).alias(c) for i, c in enumerate(h)],
        *[F.count_if(F.col("weekday") == i).alias(c) for i, c in enumerate(d)],
    )
    tiles = checkpointed(tiles)
    sums = tiles.agg(*[F.sum(c).alias(c) for c in ["n", *h, *d]]).first()
    share = lambda names: [(sums[c] or 0) / (sums["n"] or 1) for c in names]
    shaped = tiles.select(
        tile, "level", _shape(h, F.col("n"), share(h), hour_trust).alias("by_hour"), _shape(d, F.col("n"), share(d), weekday_trust).alias("by_weekday"),
        F.explode(F.sequence(F.lit(cutoff_ms), F.lit(cutoff_ms + (days * HOURS - 1) * HOUR_MS), F.lit(HOUR_MS))).alias("hour_ms"),
    )
    at_hour, at_weekday = utc_hour("hour_ms"), F.pmod(utc_day_number("hour_ms"), F.lit(WEEKDAYS))
    expected = F.col("level") * F.get("by_hour", at_hour.cast("int")) * F.get("by_weekday", at_weekday.cast("int"))
    return shaped.select(tile, "hour_ms", expected.alias("expected_signals"))
