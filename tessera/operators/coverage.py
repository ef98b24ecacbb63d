"""Greedy choice of places that together reach the most devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpointed

CHOICES = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("place", T.StringType()),
    T.StructField("new_devices", T.LongType()), T.StructField("total_devices", T.LongType()),
])


def greedy_reach(reach: DataFrame, places: int, candidates: int = 500) -> DataFrame:
    """Choose ``places`` one by one, each adding the most devices not yet reached.

    ``reach`` has distinct (place, device_id) pairs; ties go to the smaller place.
    A place never adds more devices later than it does now.  So only the places
    that add most now are compared, for as long as the best of them adds more than
    any other place did when these were picked; then the candidates are picked
    anew.  Devices that the same candidates reach are counted together, which
    leaves little to read for each choice.
    """
    spark = reach.sparkSession
    chosen, total, left = [], 0, reach
    while len(chosen) < places:
        adds = left.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
        best = adds.orderBy(F.desc("n"), "place").limit(candidates + 1).collect()
        if not best:
            break
        names, others = [r.place for r in best[:candidates]], best[candidates:]
        near = left.join(F.broadcast(spark.createDataFrame([(n,) for n in names], "place string")), "place")
        groups = checkpointed(
            near.groupBy("device_id").agg(F.sort_array(F.collect_set("place")).alias("places")).groupBy("places").agg(F.count(F.lit(1)).alias("n"))
        )
        start = len(chosen)
        while len(chosen) < places:
            picked = F.array(*[F.lit(c[1]) for c in chosen[start:]]).cast("array<string>")
            adds = groups.where(~F.arrays_overlap("places", picked)).select(F.explode("places").alias("place"), "n")
            top = adds.groupBy("place").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "place").first()
            if top is None or (others and (-top.n, top.place) > (-others[0].n, others[0].place)):
                break
            total += top.n
            chosen.append((len(chosen) + 1, top.place, top.n, total))
        if len(chosen) < places:
            reached = left.where(F.col("place").isin([c[1] for c in chosen[start:]])).select("device_id").distinct()
            left = checkpointed(left.join(reached, "device_id", "left_anti"))
    return spark.createDataFrame(chosen, CHOICES)
