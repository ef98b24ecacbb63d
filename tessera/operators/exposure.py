"""POI scoring: counts of signals near each POI.

Plain counts, at one radius or several, add up the totals of boxes of signals
(``tessera.operators.density``); devices are counted near each POI
(``tessera.operators.nearby``), so that no pair is shuffled.  POIs with no
match are added back with a join on the POI side, which is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.density import counts_at_radii, counts_within
from tessera.operators.nearby import visitors_within


def poi_exposure(
    signals: DataFrame,
    pois: DataFrame,
    radius_m: float = 60.0,
    with_devices: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per POI: ``signal_count`` within ``radius_m`` (0 when none).

    ``with_devices`` adds ``device_count``, distinct ``device_id`` values.
    ``keep`` names POI columns to carry to the output.
    """
    centres = pois.select("poi_id", "latitude", "longitude")
    if with_devices:
        counts = visitors_within(signals, centres, radius_m)
    else:
        counts = counts_within(signals, centres, ["poi_id"], radius_m)
    out = pois.select("poi_id", *(keep or [])).join(counts, "poi_id", "left")
    return out.fillna(0, [c for c in counts.columns if c != "poi_id"])


def total_exposure(scores: DataFrame, count_col: str = "signal_count") -> DataFrame:
    """Sum of the positive per-POI counts; 0, never null, on empty input."""
    return scores.where(F.col(count_col) > 0).agg(
        F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("total_exposure")
    )


def multi_radius_exposure(signals: DataFrame, pois: DataFrame, radii: list[float]) -> DataFrame:
    """Signals near each POI at several radii, counted in one pass."""
    names = {f"count_{int(r) if float(r).is_integer() else r}": float(r) for r in sorted(radii)}
    counts = counts_at_radii(signals, pois.select("poi_id", "latitude", "longitude"), ["poi_id"], names)
    return pois.select("poi_id").join(counts, "poi_id", "left").fillna(0, list(names))
