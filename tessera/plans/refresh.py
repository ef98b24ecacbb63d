"""POI scores that follow a growing position store without counting all of it anew.

Each generation of the store (see ``tessera.sinks.store``) gets a table with the
score of every valid POI, ``{root}/scores/version=N``.  A load can only change
positions in tiles that it has rows in, so only POIs whose circles touch those
tiles are counted again; the others keep their score.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import files
from tessera.operators.exposure import poi_exposure
from tessera.operators.latest import keyed_positions
from tessera.operators.proximity import cover_circles, size_checked_broadcast
from tessera.plans.ingest import merge_into_store, validate_signals
from tessera.session import checkpointed, run_dir
from tessera.sinks import store as S
from tessera.sources.signals import load_table, read_device_feed, table_path, valid_pois

SCORES = "poi_id long, signal_count long"


def read_scores(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema(SCORES).parquet(f"{root}/scores/version={version}")


def count_positions(spark: SparkSession, root: str, pois: DataFrame, radius_m: float, prefix_len: int = 3) -> DataFrame:
    """Scores of ``pois`` from the store, reading only folders that their circles touch."""
    prefixes = [r[0] for r in cover_circles(pois, radius_m, prefix_len).select("geo_hash").distinct().collect()]
    return poi_exposure(S.read_generations(spark, f"{root}/store").where(F.col("tile_prefix").isin(prefixes)), pois, radius_m)


def update_scores(spark: SparkSession, root: str, pois: DataFrame, touched: DataFrame | None = None, radius_m: float = 60.0) -> int:
    """Write the scores for the newest generation of the store, unless it has them.

    ``touched`` holds the ``geo_hash`` of every tile that this generation's load has
    rows in.  Without it, or if the generation before has no scores, all POIs
    are counted.  Returns the number of the version.
    """
    version = S.generations(f"{root}/store")[-1]
    if files.exists(f"{root}/scores/version={version}"):
        return version
    if touched is None or not files.exists(f"{root}/scores/version={version - 1}"):
        scores = count_positions(spark, root, pois, radius_m)
    else:
        near = cover_circles(pois, radius_m, 7).join(touched, "geo_hash", "left_semi").select("poi_id").distinct()
        near = size_checked_broadcast(checkpointed(near))
        before = pois.select("poi_id").join(read_scores(spark, root, version - 1), "poi_id", "left").fillna(0)
        again = count_positions(spark, root, checkpointed(pois.join(near, "poi_id", "left_semi")), radius_m)
        scores = before.join(near, "poi_id", "left_anti").unionByName(again)
    aside = f"{root}/_staging/{uuid.uuid4().hex}"
    scores.write.parquet(aside)
    files.make_folder(f"{root}/scores")
    files.move(aside, f"{root}/scores/version={version}")
    return version


def load_and_score(spark: SparkSession, root: str, load: str, new_rows: DataFrame, pois: DataFrame, radius_m: float = 60.0) -> int:
    """Merge valid flat signals into the store at ``root`` and bring the scores up to date.

    If a run was stopped, the same call does what is left of it; a load that the
    store has, with its scores, changes nothing.
    """
    merge_into_store(spark, f"{root}/store", new_rows, load)
    touched = checkpointed(keyed_positions(new_rows).select("geo_hash").distinct())
    return update_scores(spark, root, pois, touched, radius_m)


def poi_score_refresh(spark: SparkSession, data_dir: str, radius_m: float = 60.0, out_dir: str | None = None) -> DataFrame:
    """Merge the SDK feed into a copy of the hourly store, and list the POIs whose
    number of stored positions within 60 m has changed."""
    root = run_dir(spark, out_dir, "poi_score_refresh")
    pois = valid_pois(spark, data_dir)
    stored = load_table(spark, data_dir, "hourly_positions").select(*S.HOURLY_COLUMNS)
    S.write_generation(stored, f"{root}/store", 0, ["geo_hash", "utc_timestamp", "device_id"])
    first = update_scores(spark, root, pois, radius_m=radius_m)
    feed = validate_signals(read_device_feed(spark, table_path(data_dir, "device_feed")), f"{root}/rejects", "geo_location")
    last = load_and_score(spark, root, "device_feed", feed, pois, radius_m)
    before = read_scores(spark, root, first).withColumnRenamed("signal_count", "count_before")
    after = read_scores(spark, root, last).withColumnRenamed("signal_count", "count_after")
    return before.join(after, "poi_id").where("count_before <> count_after")
