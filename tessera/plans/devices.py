"""Device queries: daily summaries, tracks, stays, homes and co-location.

Per-device ordered work goes through ``tessera.operators.tracks``, which
partitions by (device, UTC day) so that a very active device is spread
over many tasks.  The opted-out all-zero id stands for many devices and is
left out wherever a track or a pairing of devices is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geodesy import haversine_m
from tessera.functions.geohash import geohash
from tessera.functions.timeparts import utc_date, utc_hour
from tessera.functions.validity import ZERO_DEVICE_ID
from tessera.operators import tracks
from tessera.operators.occupancy import peak_occupancy
from tessera.operators.proximity import pairs_by_centre
from tessera.operators.trips import find_trips
from tessera.session import checkpointed
from tessera.sources.signals import load_table, valid_feed_signals, valid_pois, valid_signals

FIX_COLS = ["device_id", "utc_timestamp", "latitude", "longitude"]
ORDER = ["utc_timestamp", "latitude", "longitude"]
GAP_MS = 30 * 60 * 1000


def distinct_fixes(signals: DataFrame, drop_zero_id: bool = True) -> DataFrame:
    """Distinct (device_id, utc_timestamp, latitude, longitude) of valid signals.

    Shuffled by (device, day) and keeping the day number as ``_day``, so a
    later per-device scan bucketed by ``_day`` needs no second exchange.
    The result is checkpointed (its partitioning is kept): per-device scans
    read it in two branches, which would otherwise each scan and shuffle
    the signals.
    """
    if drop_zero_id:
        signals = signals.where(F.col("device_id") != F.lit(ZERO_DEVICE_ID))
    fixes = signals.select(*FIX_COLS).withColumn("_day", tracks.day_bucket())
    return checkpointed(fixes.repartition("device_id", "_day").dropDuplicates([*FIX_COLS, "_day"]))


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: signals, tiles, first/last time, latitude range."""
    s = valid_signals(spark, data_dir)
    return (
        s.withColumn("date", utc_date("utc_timestamp"))
        .withColumn("geo_hash", geohash("latitude", "longitude", 7))
        .groupBy("device_id", "date")
        .agg(
            F.count(F.lit(1)).alias("signal_count"),
            F.countDistinct("geo_hash").alias("tile_count"),
            F.min("utc_timestamp").alias("first_ms"),
            F.max("utc_timestamp").alias("last_ms"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
        )
    )


def device_step_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, duration and speed between each device's consecutive fixes."""
    fixes = distinct_fixes(valid_signals(spark, data_dir))
    steps = tracks.with_previous(fixes, ["device_id"], ORDER, bucket=F.col("_day")).where(F.col("prev_utc_timestamp").isNotNull())
    dist = haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    dt = F.col("utc_timestamp") - F.col("prev_utc_timestamp")
    return steps.select(
        "device_id",
        (F.col("seq") - 1).cast("int").alias("step_no"),
        F.col("prev_utc_timestamp").alias("from_ms"),
        F.col("utc_timestamp").alias("to_ms"),
        dist.alias("distance_m"),
        F.when(dt != 0, dist / (dt / F.lit(1000.0))).alias("speed_mps"),
    )


def device_daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each device travelled per UTC day over consecutive fixes.

    Steps that cross midnight count for neither day, so a (device, day)
    window is exact here and needs no edge repair.
    """
    fixes = distinct_fixes(valid_signals(spark, data_dir)).withColumn("date", utc_date("utc_timestamp"))
    w = Window.partitionBy("device_id", "date").orderBy(*ORDER)
    step = haversine_m(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude"))
    return (
        fixes.withColumn("_step", step)
        .groupBy("device_id", "date")
        .agg(F.count(F.lit(1)).alias("fixes"), F.coalesce(F.sum("_step"), F.lit(0.0)).alias("travel_m"))
    )


def device_dwell_sessions(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS, precision: int = 7) -> DataFrame:
    """Stays: runs of fixes in one tile with no gap over 30 minutes."""
    fixes = distinct_fixes(valid_signals(spark, data_dir)).withColumn(
        "geo_hash", geohash("latitude", "longitude", precision)
    )
    sessions = tracks.gap_sessions(
        fixes, ["device_id"], "utc_timestamp", gap_ms, order=ORDER, same=["geo_hash"], bucket=F.col("_day")
    )
    return sessions.select("device_id", "geo_hash", "start_ms", "end_ms", F.col("rows").alias("fixes"))


def device_tile_transitions(spark: SparkSession, data_dir: str, precision: int = 6) -> DataFrame:
    """Origin-destination counts of tile changes between consecutive fixes."""
    fixes = distinct_fixes(valid_signals(spark, data_dir)).withColumn(
        "tile", geohash("latitude", "longitude", precision)
    )
    steps = tracks.with_previous(fixes, ["device_id"], ORDER, carry=["tile"], bucket=F.col("_day"))
    moves = steps.where(F.col("prev_tile").isNotNull() & (F.col("prev_tile") != F.col("tile")))
    return moves.groupBy(F.col("prev_tile").alias("from_tile"), F.col("tile").alias("to_tile")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("device_id").alias("devices")
    )


def device_home_tile(spark: SparkSession, data_dir: str, precision: int = 7, night_hours: tuple[int, int] = (0, 5)) -> DataFrame:
    """Each device's likely home: the tile with the most nights holding a night fix."""
    return usual_tiles(valid_signals(spark, data_dir), night_hours, precision).select(
        "device_id", "geo_hash", F.col("days").alias("nights"), F.col("fixes").alias("night_fixes")
    )


def usual_tiles(signals: DataFrame, hours: tuple[int, int], precision: int) -> DataFrame:
    """(device_id, geo_hash, days, fixes): the tile in which each device is seen on
    the most days during the given UTC hours (both included); ties go to more
    fixes, then to the smaller tile."""
    known = signals.where((F.col("device_id") != F.lit(ZERO_DEVICE_ID)) & utc_hour("utc_timestamp").between(*hours))
    per_tile = known.groupBy("device_id", geohash("latitude", "longitude", precision).alias("geo_hash")).agg(
        F.countDistinct(utc_date("utc_timestamp")).alias("days"), F.count(F.lit(1)).alias("fixes")
    )
    order = F.struct(-F.col("days"), -F.col("fixes"), F.col("geo_hash"))
    best = per_tile.groupBy("device_id").agg(F.min_by(F.struct("geo_hash", "days", "fixes"), order).alias("_best"))
    return best.select("device_id", "_best.*")


def commute_flows(
    spark: SparkSession, data_dir: str, home_hours: tuple[int, int] = (0, 5), work_hours: tuple[int, int] = (9, 16), precision: int = 6
) -> DataFrame:
    """Devices per pair of home and work tile; a device that lacks either is left out."""
    signals = valid_signals(spark, data_dir)
    home = usual_tiles(signals, home_hours, precision).select("device_id", F.col("geo_hash").alias("home_tile"))
    work = usual_tiles(signals, work_hours, precision).select("device_id", F.col("geo_hash").alias("work_tile"))
    return home.join(work, "device_id").groupBy("home_tile", "work_tile").agg(F.count(F.lit(1)).alias("devices"))


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device register over the store and the new load: first/last time, active days."""
    store = load_table(spark, data_dir, "hourly_positions").select(
        "device_id", "utc_timestamp", F.lit(True).alias("_store")
    )
    load = valid_signals(spark, data_dir).select("device_id", "utc_timestamp", F.lit(False).alias("_store"))
    both = store.unionByName(load).withColumn("date", utc_date("utc_timestamp"))
    return both.groupBy("device_id").agg(
        F.min("utc_timestamp").alias("first_ms"),
        F.max("utc_timestamp").alias("last_ms"),
        F.countDistinct("date").alias("active_days"),
        F.max("_store").alias("in_store"),
    )


def latest_device_positions(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """One position per tile, UTC hour and device: the latest fix."""
    from tessera.operators.latest import latest_per_key

    return latest_per_key(valid_signals(spark, data_dir), precision)


def heavy_devices(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Device ids that send at least 1% of all valid raw signals.

    Counts are exact (aggregated map-side before the shuffle) and
    checkpointed; the total is a scalar subquery over them, not a join or
    a second scan of the signals.
    """
    counts = checkpointed(
        valid_signals(spark, data_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("approx_signals"))
    )
    total = counts.select(F.sum("approx_signals")).scalar()
    return counts.where(F.col("approx_signals") >= F.lit(threshold) * total).select(
        "device_id", "approx_signals", (F.col("approx_signals") / total).alias("share")
    )


def device_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of devices kept in the same tile and UTC hour, with shared slots and hours.

    The self-join on the slot is the output itself; adaptive skew-join
    handling splits slots with many devices across tasks.
    """
    slot = ["geo_hash", "year", "month", "day", "hour"]
    store = load_table(spark, data_dir, "hourly_positions").where(F.col("device_id") != F.lit(ZERO_DEVICE_ID))
    per_slot = store.select(*slot, "device_id").distinct()
    a = per_slot.withColumnRenamed("device_id", "device_a")
    b = per_slot.withColumnRenamed("device_id", "device_b")
    pairs = a.join(b, slot).where(F.col("device_a") < F.col("device_b"))
    return pairs.groupBy("device_a", "device_b").agg(
        F.count(F.lit(1)).alias("shared_slots"),
        F.countDistinct("year", "month", "day", "hour").alias("shared_hours"),
    )


def signal_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: valid signals and devices in the raw files and the feed, and devices in both."""
    raw = valid_signals(spark, data_dir).select("device_id", "utc_timestamp", F.lit(1).alias("_raw"))
    feed = valid_feed_signals(spark, data_dir).select("device_id", "utc_timestamp", F.lit(0).alias("_raw"))
    per_device = (
        raw.unionByName(feed)
        .withColumn("date", utc_date("utc_timestamp"))
        .groupBy("date", "device_id")
        .agg(F.sum("_raw").alias("r"), F.sum(1 - F.col("_raw")).alias("f"))
    )
    return per_device.groupBy("date").agg(
        F.sum("r").cast("long").alias("raw_signals"),
        F.sum("f").cast("long").alias("feed_signals"),
        F.count(F.when(F.col("r") > 0, 1)).alias("raw_devices"),
        F.count(F.when(F.col("f") > 0, 1)).alias("feed_devices"),
        F.count(F.when((F.col("r") > 0) & (F.col("f") > 0), 1)).alias("both_devices"),
    )


def poi_visits(spark: SparkSession, data_dir: str, radius_m: float = 60.0, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits: runs of a device's fixes within 60 m of a POI, split by gaps over 30 minutes."""
    return visits_of(valid_signals(spark, data_dir), valid_pois(spark, data_dir), radius_m, gap_ms).drop("home")


def visits_of(signals: DataFrame, pois: DataFrame, radius_m: float, gap_ms: int) -> DataFrame:
    """One row per visit of a device to a POI: first and last time, fixes and dwell time.

    Partitioned by ``home``, as all fixes near a POI meet in one task, where
    they are put in order; only the fixes themselves are shuffled.
    """
    fixes = signals.where(F.col("device_id") != F.lit(ZERO_DEVICE_ID)).select(*FIX_COLS).distinct()
    near = pairs_by_centre(fixes, pois, radius_m).select("home", "device_id", "poi_id", "utc_timestamp")
    in_order = Window.partitionBy("home", "device_id", "poi_id").orderBy("utc_timestamp")
    gap = F.col("utc_timestamp") - F.lag("utc_timestamp").over(in_order) > F.lit(gap_ms)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = near.withColumn("_new", gap.cast("int")).withColumn("_visit", F.coalesce(F.sum("_new").over(so_far), F.lit(0)))
    visits = numbered.groupBy("home", "device_id", "poi_id", "_visit").agg(
        F.min("utc_timestamp").alias("start_ms"), F.max("utc_timestamp").alias("end_ms"), F.count(F.lit(1)).alias("fixes")
    )
    return visits.withColumn("dwell_ms", F.col("end_ms") - F.col("start_ms")).drop("_visit")


def poi_dwell_stats(spark: SparkSession, data_dir: str, radius_m: float = 60.0, gap_ms: int = GAP_MS) -> DataFrame:
    """Per POI: visits, distinct visitors, total, median and longest dwell."""
    v = visits_of(valid_signals(spark, data_dir), valid_pois(spark, data_dir), radius_m, gap_ms)
    return v.groupBy("home", "poi_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("device_id").alias("devices"),
        F.sum("dwell_ms").cast("long").alias("total_dwell_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY dwell_ms)").cast("long").alias("median_dwell_ms"),
        F.max("dwell_ms").alias("max_dwell_ms"),
    ).drop("home")


def poi_dwell_by_hour(spark: SparkSession, data_dir: str, radius_m: float = 60.0, gap_ms: int = GAP_MS) -> DataFrame:
    """Per POI and UTC hour of arrival: visits and their median dwell time."""
    visits = visits_of(valid_signals(spark, data_dir, "signal_tracks"), valid_pois(spark, data_dir), radius_m, gap_ms)
    return visits.groupBy("home", "poi_id", utc_hour("start_ms").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY dwell_ms)").cast("long").alias("median_dwell_ms"),
    ).drop("home")


def poi_peak_occupancy(spark: SparkSession, data_dir: str, radius_m: float = 60.0, gap_ms: int = GAP_MS) -> DataFrame:
    """Per POI with a visit: the most devices there at one instant, and when that first was."""
    visits = visits_of(valid_signals(spark, data_dir, "signal_tracks"), valid_pois(spark, data_dir), radius_m, gap_ms)
    return peak_occupancy(visits, "home", "poi_id").drop("home")


def device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of every device between its stays, with ends, times and distance."""
    return find_trips(distinct_fixes(valid_signals(spark, data_dir, "signal_tracks")))


def device_tile_dwell_totals(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS, precision: int = 7) -> DataFrame:
    """Time each device spends per precision-7 tile, summed over its stays.

    Stays are those of ``device_dwell_sessions``; per (device, tile):
    stays, fixes, total dwell (last minus first fix of each stay) and the
    first and last time seen there.  The input of home and work detection.
    """
    stays = device_dwell_sessions(spark, data_dir, gap_ms, precision)
    return stays.groupBy("device_id", "geo_hash").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("fixes").cast("long").alias("fixes"),
        F.sum(F.col("end_ms") - F.col("start_ms")).cast("long").alias("dwell_ms"),
        F.min("start_ms").alias("first_ms"),
        F.max("end_ms").alias("last_ms"),
    )
