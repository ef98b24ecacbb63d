"""Model queries: POI categories from visit times, next tile from tracks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geohash import geohash
from tessera.operators import models, tracks
from tessera.operators.forecast import hourly_forecast
from tessera.operators.proximity import pairs_by_centre
from tessera.plans.devices import ORDER, distinct_fixes
from tessera.session import checkpointed
from tessera.sources.signals import valid_pois, valid_signals


def category_features(spark: SparkSession, data_dir: str, radius_m: float = 60.0) -> DataFrame:
    """Valid POIs with their hourly signal counts within the radius as features.

    Kept in the checkpoint folder, as training and prediction each read them.
    """
    pois = valid_pois(spark, data_dir, ["category"])
    signals = valid_signals(spark, data_dir).select("utc_timestamp", "latitude", "longitude")
    pairs = pairs_by_centre(signals, pois.select("poi_id", "latitude", "longitude"), radius_m)
    return checkpointed(models.hourly_features(pairs, pois))


def held_out(poi_id: str = "poi_id"):
    """POIs kept out of training to measure the model: ids divisible by 5."""
    return F.col(poi_id) % 5 == 0


def poi_category_model(spark: SparkSession, data_dir: str, radius_m: float = 60.0) -> DataFrame:
    """Predict categories of unlabelled and held-out POIs from when signals occur nearby.

    Trains on labelled POIs outside the hold-out set only; returns one row
    per valid POI that is unlabelled or held out.
    """
    feats = category_features(spark, data_dir, radius_m)
    train = feats.where(F.col("category").isNotNull() & ~held_out())
    model = models.train_category_model(train)
    targets = feats.where(F.col("category").isNull() | held_out())
    return models.predict_category(model, targets).select("poi_id", "predicted_category", "confidence")


def tile_moves(spark: SparkSession, data_dir: str, precision: int = 6) -> DataFrame:
    """One row per move of a device between consecutive fixes that changes tile."""
    fixes = distinct_fixes(valid_signals(spark, data_dir)).withColumn(
        "tile", geohash("latitude", "longitude", precision)
    )
    steps = tracks.with_previous(fixes, ["device_id"], ORDER, carry=["tile"], bucket=F.col("_day"))
    return steps.where(F.col("prev_tile").isNotNull() & (F.col("prev_tile") != F.col("tile"))).select(
        "device_id", "utc_timestamp", F.col("prev_tile").alias("from_tile"), F.col("tile").alias("to_tile")
    )


def next_tile_model(spark: SparkSession, data_dir: str, precision: int = 6, top: int = 3) -> DataFrame:
    """First-order Markov model of the next precision-6 tile a device moves to:
    the top 3 next tiles of every origin tile with their probabilities."""
    return models.markov_next_tile(tile_moves(spark, data_dir, precision), top)


def tile_demand_forecast(
    spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.UTC),
    cutoff: dt.datetime = dt.datetime(2026, 5, 25, tzinfo=dt.UTC), precision: int = 5,
) -> DataFrame:
    """Expected signals per precision-5 tile and hour of the week from the cut-off,
    learnt from the signals before it."""
    events = valid_signals(spark, data_dir).select("utc_timestamp", geohash("latitude", "longitude", precision).alias("geo_hash"))
    return hourly_forecast(events, int(since.timestamp() * 1000), int(cutoff.timestamp() * 1000))
