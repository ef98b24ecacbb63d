"""The forecast beats each tile's mean on the week that it has not seen."""

from pyspark.sql import functions as F

from tessera.functions.geohash import geohash
from tessera.functions.timeparts import utc_hour_start_ms
from tessera.operators.forecast import hourly_forecast
from tessera.plans.models import tile_demand_forecast
from tessera.sources.signals import valid_signals

START, CUTOFF, WEEK = 1_772_323_200_000, 1_779_667_200_000, 604_800_000


def test_error_is_below_that_of_the_mean(spark, data_root):
    folder = f"{data_root}/sf0.1"
    signals = valid_signals(spark, folder).select(geohash("latitude", "longitude", 5).alias("geo_hash"), "utc_timestamp")
    ms = F.col("utc_timestamp")
    means = signals.where((ms >= START) & (ms < CUTOFF)).groupBy("geo_hash").agg((F.count(F.lit(1)) / ((CUTOFF - START) / 3_600_000)).alias("mean"))
    true = signals.where((ms >= CUTOFF) & (ms < CUTOFF + WEEK)).groupBy("geo_hash", utc_hour_start_ms("utc_timestamp").alias("hour_ms")).count()
    rows = tile_demand_forecast(spark, folder).join(means, "geo_hash").join(true, ["geo_hash", "hour_ms"], "left").fillna(0, ["count"])
    square = lambda c: F.sum((F.col(c) - F.col("count")) ** 2)
    ours, plain, n, tiles = rows.agg(square("expected_signals"), square("mean"), F.count("expected_signals"), F.countDistinct("geo_hash")).first()
    assert ours <= 0.95 * plain, ours / plain
    assert n == 168 * tiles == 168 * means.count()


def test_later_signals_have_no_influence(spark):
    rows = [("a", START + i * 3_600_000) for i in range(100)]
    frame = lambda r: spark.createDataFrame(r, "geo_hash string, utc_timestamp long")
    once = hourly_forecast(frame(rows), START, CUTOFF).collect()
    assert once == hourly_forecast(frame(rows + [("a", CUTOFF), ("b", CUTOFF + 5)]), START, CUTOFF).collect()
    assert len(once) == 168 and all(r.expected_signals >= 0 for r in once)
    assert hourly_forecast(frame([]), START, CUTOFF).isEmpty()
