"""Learned models measured on held-out data."""

import os

from pyspark.sql import functions as F

from tessera.operators.models import markov_next_tile
from tessera.plans import exposure, models


def test_category_model_beats_chance_on_held_out_pois(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pred = models.poi_category_model(spark, folder)
    pois = spark.read.parquet(f"{folder}/pois.parquet").select("poi_id", "category")
    counts = exposure.poi_exposure(spark, folder)
    held = (
        pred.join(pois, "poi_id").join(counts, "poi_id")
        .where(F.col("category").isNotNull() & (F.col("poi_id") % 5 == 0) & (F.col("signal_count") >= 30))
    )
    n = held.count()
    hits = held.where(F.col("predicted_category") == F.col("category")).count()
    assert n > 20 and hits / n >= 0.5
    assert pred.where(~F.col("confidence").between(0.0, 1.0)).count() == 0
    trained = {r[0] for r in pois.where("category is not null and poi_id % 5 <> 0").select("category").distinct().collect()}
    assert {r[0] for r in pred.select("predicted_category").distinct().collect()} <= trained


def test_next_tile_model_beats_most_common_destination(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    moves = models.tile_moves(spark, folder)
    held_out = F.pmod(F.xxhash64("device_id"), F.lit(5)) == 0
    train, test = moves.where(~held_out), moves.where(held_out)
    model = markov_next_tile(train, top=1)
    hits = test.join(model, "from_tile").where(F.col("next_tile") == F.col("to_tile")).count()
    popular = train.groupBy("to_tile").count().orderBy(F.desc("count")).first().to_tile
    baseline = test.where(F.col("to_tile") == popular).count()
    assert test.count() > 100 and hits > 2 * max(baseline, 1)
    full = models.next_tile_model(spark, folder)
    sums = full.groupBy("from_tile").agg(F.sum("probability").alias("p")).where("p > 1.0000001").count()
    assert sums == 0
