"""Learned models over signal patterns, trained and applied with Spark ML.

* POI categories from *when* nearby signals occur: each POI's 24 counts of
  signals within the radius by UTC hour of day are the features of a
  multinomial Naive Bayes model (one pass to train: per-class hour
  totals).
* Next tile from device tracks: a first-order Markov model over geohash
  tiles, estimated from consecutive fixes that change tile.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timeparts import utc_hour

HOURS = [f"h{h:02d}" for h in range(24)]


def hourly_features(pairs: DataFrame, centres: DataFrame, id_col: str = "poi_id") -> DataFrame:
    """``centres`` with 24 columns h00..h23 of matched signals by UTC hour and a
    ``features`` vector of them (zeros for centres with no match).

    ``pairs`` come from ``pairs_by_centre``; grouped by ``home`` too, they stay in place."""
    counts = (
        pairs.withColumn("_h", utc_hour("utc_timestamp"))
        .groupBy("home", id_col)
        .pivot("_h", list(range(24)))
        .count()
    )
    counts = counts.select(id_col, *[F.col(str(h)).alias(HOURS[h]) for h in range(24)])
    out = centres.join(counts, id_col, "left").fillna(0, HOURS)
    return VectorAssembler(inputCols=HOURS, outputCol="features").transform(out)


def train_category_model(labelled: DataFrame, label_col: str = "category", smoothing: float = 1.0) -> PipelineModel:
    """Fit label indexing and a multinomial Naive Bayes on ``features``."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[indexer, nb]).fit(labelled)


def predict_category(model: PipelineModel, rows: DataFrame, out_col: str = "predicted_category") -> DataFrame:
    """Add the predicted label and its posterior probability as ``confidence``."""
    labels = model.stages[0].labels
    nb_model = model.stages[1]
    scored = nb_model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def markov_next_tile(transitions: DataFrame, top: int = 3) -> DataFrame:
    """Top next tiles per origin: (from_tile, rank, next_tile, probability, transitions).

    ``transitions`` has one row per observed move (from_tile, to_tile);
    probability is the share of the origin's moves, ties by tile name.
    """
    counts = transitions.groupBy("from_tile", "to_tile").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_tile"))
    rank = F.row_number().over(Window.partitionBy("from_tile").orderBy(F.desc("transitions"), "to_tile"))
    ranked = counts.select(
        "from_tile", "to_tile", "transitions", (F.col("transitions") / total).alias("probability"), rank.alias("rank")
    )
    return ranked.where(F.col("rank") <= top).select(
        "from_tile", F.col("rank").cast("int"), F.col("to_tile").alias("next_tile"), "probability", "transitions"
    )
