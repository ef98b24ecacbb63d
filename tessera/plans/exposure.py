"""POI scoring queries over a folder of input tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``signal_raw``, ``pois``, ``hourly_positions``, ...) and
returns a lazy DataFrame.  Validity rules: a signal needs an id, a time
and a valid position; a POI needs a valid position (see
``tessera.functions.validity``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geodesy import haversine_m, midpoint
from tessera.functions.timeparts import utc_date, utc_hour
from tessera.functions.validity import ZERO_DEVICE_ID, valid_point
from tessera.operators import exposure as ex
from tessera.operators.nearby import nearest_centre
from tessera.operators.proximity import pairs_by_centre, size_checked_broadcast
from tessera.operators.proximity import radius_join as _radius_join
from tessera.session import checkpointed
from tessera.sources.signals import load_table, valid_pois, valid_signals

RADIUS_M = 60.0


def poi_exposure(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Signals within 60 m of each valid POI; POIs with none score 0."""
    return ex.poi_exposure(valid_signals(spark, data_dir), valid_pois(spark, data_dir), radius_m)


def radius_join(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Every (valid POI, valid signal row) pair within 60 m, with the distance."""
    pairs = _radius_join(valid_signals(spark, data_dir), valid_pois(spark, data_dir), radius_m)
    return pairs.select("poi_id", "utc_timestamp", "device_id", "latitude", "longitude", "distance_m")


def total_exposure(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """One number: the sum of all POI scores, as printed after a scoring run."""
    return ex.total_exposure(poi_exposure(spark, data_dir, radius_m))


def poi_device_reach(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Distinct devices (and signals) within 60 m of each valid POI."""
    scores = ex.poi_exposure(
        valid_signals(spark, data_dir), valid_pois(spark, data_dir), radius_m, with_devices=True
    )
    return scores.select("poi_id", "device_count", "signal_count")


def _pairs(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """(home, poi_id, device_id, utc_timestamp) of every pair, partitioned by ``home``."""
    signals = valid_signals(spark, data_dir)
    return pairs_by_centre(signals, valid_pois(spark, data_dir), radius_m).select("home", "poi_id", "device_id", "utc_timestamp")


def poi_exposure_daily(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Signals and distinct devices within 60 m per POI and UTC day."""
    return (
        _pairs(spark, data_dir, radius_m)
        .withColumn("date", utc_date("utc_timestamp"))
        .groupBy("home", "poi_id", "date")
        .agg(F.count(F.lit(1)).alias("signal_count"), F.countDistinct("device_id").alias("device_count"))
        .drop("home")
    )


def poi_exposure_hourly_profile(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """24 hourly counts and shares for every POI with a match."""
    counts = checkpointed(
        _pairs(spark, data_dir, radius_m)
        .withColumn("hour_of_day", utc_hour("utc_timestamp"))
        .groupBy("home", "poi_id", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("signal_count"))
        .drop("home")
    )
    totals = counts.groupBy("poi_id").agg(F.sum("signal_count").alias("_total"))
    grid = totals.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return (
        grid.join(counts, ["poi_id", "hour_of_day"], "left")
        .fillna({"signal_count": 0})
        .select(
            "poi_id",
            "hour_of_day",
            "signal_count",
            (F.col("signal_count") / F.col("_total")).alias("share"),
        )
    )


def poi_exposure_multi_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals near each POI at 25, 60, 150 and 500 m, counted in one pass."""
    return ex.multi_radius_exposure(valid_signals(spark, data_dir), valid_pois(spark, data_dir), [25, 60, 150, 500])


def poi_top_exposure(spark: SparkSession, data_dir: str, k: int = 100, radius_m: float = RADIUS_M) -> DataFrame:
    """The k POIs with the most signals within 60 m, ties by poi_id."""
    scores = ex.poi_exposure(
        valid_signals(spark, data_dir), valid_pois(spark, data_dir, ["name"]), radius_m, keep=["name"]
    )
    top = scores.orderBy(F.desc("signal_count"), F.asc("poi_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("signal_count"), F.asc("poi_id")))
    return top.select(rank.alias("rank"), "poi_id", "name", "signal_count")


def poi_category_exposure(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """POIs, exposed POIs and signals within 60 m rolled up by category."""
    scores = ex.poi_exposure(
        valid_signals(spark, data_dir), valid_pois(spark, data_dir, ["category"]), radius_m, keep=["category"]
    )
    return scores.groupBy("category").agg(
        F.count(F.lit(1)).alias("pois"),
        F.count(F.when(F.col("signal_count") > 0, 1)).alias("exposed_pois"),
        F.sum("signal_count").cast("long").alias("signal_count"),
    )


def store_exposure(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Score POIs from the hourly tile store: kept positions and devices within 60 m."""
    store = load_table(spark, data_dir, "hourly_positions").select(
        "utc_timestamp", "device_id", "latitude", "longitude"
    )
    scores = ex.poi_exposure(store, valid_pois(spark, data_dir), radius_m, with_devices=True)
    return scores.select(
        "poi_id", F.col("signal_count").alias("position_count"), "device_count"
    )


def _visits(spark: SparkSession, data_dir: str, radius_m: float, drop_zero_id: bool) -> DataFrame:
    """Distinct (home, poi_id, device_id, date) with a signal within the radius, partitioned by ``home``."""
    signals = valid_signals(spark, data_dir)
    if drop_zero_id:
        signals = signals.where(F.col("device_id") != F.lit(ZERO_DEVICE_ID))
    pairs = pairs_by_centre(signals, valid_pois(spark, data_dir), radius_m)
    return pairs.select("home", "poi_id", "device_id", utc_date("utc_timestamp").alias("date")).distinct()


def poi_new_returning(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Per POI and day: visiting devices, first-time visitors and returners."""
    visits = _visits(spark, data_dir, radius_m, drop_zero_id=False)
    first = F.min("date").over(Window.partitionBy("home", "poi_id", "device_id"))
    return (
        visits.withColumn("_new", (F.col("date") == first).cast("int"))
        .groupBy("home", "poi_id", "date")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("_new").cast("long").alias("new_devices"))
        .drop("home")
        .withColumn("returning_devices", F.col("devices") - F.col("new_devices"))
    )


def poi_cooccurrence(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Pairs of POIs visited by the same device on the same day."""
    visits = checkpointed(_visits(spark, data_dir, radius_m, drop_zero_id=True).drop("home"))
    a = visits.select("device_id", "date", F.col("poi_id").alias("poi_a"))
    b = visits.select("device_id", "date", F.col("poi_id").alias("poi_b"))
    return (
        a.join(b, ["device_id", "date"])
        .where(F.col("poi_a") < F.col("poi_b"))
        .groupBy("poi_a", "poi_b")
        .agg(F.count(F.lit(1)).alias("shared_device_days"))
    )


def nearest_poi(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """For each distinct valid signal, its nearest valid POI within 500 m."""
    signals = valid_signals(spark, data_dir).select("device_id", "utc_timestamp", "latitude", "longitude").distinct()
    nearest = nearest_centre(signals, valid_pois(spark, data_dir), radius_m)
    distance = haversine_m("latitude", "longitude", "near_latitude", "near_longitude")
    near = nearest.withColumn("distance_m", distance).where(F.col("distance_m") <= F.lit(float(radius_m)))
    return near.drop("near_latitude", "near_longitude")


def within_radius(
    spark: SparkSession,
    data_dir: str,
    centre_lat: float = -16.95,
    centre_lon: float = 179.996,
    radius_m: float = 2000.0,
) -> DataFrame:
    """Valid signals within ``radius_m`` of one centre, with the distance."""
    from tessera.operators.geometry import within_radius as near

    rows = near(valid_signals(spark, data_dir), centre_lat, centre_lon, radius_m)
    return rows.select("utc_timestamp", "device_id", "latitude", "longitude", "distance_m")


def poi_pairs_nearby(spark: SparkSession, data_dir: str, radius_m: float = 100.0) -> DataFrame:
    """Pairs of valid POIs within 100 m, with distance and great-circle midpoint."""
    pois = valid_pois(spark, data_dir)
    pairs = _radius_join(
        pois.withColumnRenamed("poi_id", "poi_b"),
        pois.withColumnRenamed("poi_id", "poi_a"),
        radius_m,
        centre_prefix="a_",
    ).where(F.col("poi_a") < F.col("poi_b"))
    mid_lat, mid_lon = midpoint("a_latitude", "a_longitude", "latitude", "longitude")
    return pairs.select(
        "poi_a", "poi_b", "distance_m", mid_lat.alias("mid_latitude"), mid_lon.alias("mid_longitude")
    )


def approx_poi_reach(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices within 60 m of each POI.

    The estimate is capped by the exact signal count, which it can never
    truly exceed.
    """
    pairs = _pairs(spark, data_dir, radius_m)
    est = pairs.groupBy("home", "poi_id").agg(
        F.least(F.approx_count_distinct("device_id", rsd), F.count(F.lit(1))).alias("approx_devices")
    ).drop("home")
    return valid_pois(spark, data_dir).select("poi_id").join(est, "poi_id", "left").fillna({"approx_devices": 0})


def approx_exposure_quantiles(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    radius_m: float = RADIUS_M, accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of per-POI signal counts (zeros included)."""
    scores = poi_exposure(spark, data_dir, radius_m)
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = scores.agg(F.percentile_approx("signal_count", qs, accuracy).alias("_v"))
    return values.select(
        F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))).alias("_q")
    ).select(F.col("_q.quantile").alias("quantile"), F.col("_q.value").cast("long").alias("value"))


def poi_validation(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Every POI with its first failing coordinate test, or its tile when valid."""
    from tessera.functions.geohash import geohash
    from tessera.functions.validity import point_reject_reason

    pois = load_table(spark, data_dir, "pois")
    return pois.select(
        "poi_id",
        point_reject_reason().alias("reject_reason"),
        F.when(valid_point(), geohash("latitude", "longitude", precision)).alias("geo_hash"),
    )


def poi_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each valid POI's five nearest other valid POIs, over the poles and antimeridian."""
    from tessera.operators.knn import k_nearest

    return k_nearest(valid_pois(spark, data_dir), k)


def poi_exposure_rolling(spark: SparkSession, data_dir: str, days: int = 7, radius_m: float = RADIUS_M) -> DataFrame:
    """Per POI and UTC day with a match: signals that day and over the trailing
    7 days (the day and the six before), to follow trends without rescoring.

    Daily counts come from one radius join; the trailing sum is a range
    window per POI over at most one row per day.
    """
    daily = (
        _pairs(spark, data_dir, radius_m)
        .withColumn("date", utc_date("utc_timestamp"))
        .groupBy("home", "poi_id", "date")
        .agg(F.count(F.lit(1)).alias("signal_count"))
        .withColumn("_d", F.datediff("date", F.lit("1970-01-01").cast("date")))
    )
    w = Window.partitionBy("home", "poi_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "poi_id", "date", "signal_count", F.sum("signal_count").over(w).cast("long").alias("rolling_count")
    )


def poi_catchment(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Where each POI's visitors live: its distinct visiting devices counted by
    their home tile (the precision-7 tile with most nights), with shares.

    Visitors without a night fix have no home and are left out; the
    opted-out all-zero id is left out as in both inputs.
    """
    from tessera.plans.devices import device_home_tile

    visitors = _visits(spark, data_dir, radius_m, drop_zero_id=True).select("home", "poi_id", "device_id").distinct()
    homes = device_home_tile(spark, data_dir).select("device_id", F.col("geo_hash").alias("home_tile"))
    counts = visitors.join(size_checked_broadcast(checkpointed(homes)), "device_id").groupBy("home", "poi_id", "home_tile").agg(
        F.count(F.lit(1)).alias("devices")
    )
    total = F.sum("devices").over(Window.partitionBy("home", "poi_id"))
    return counts.select("poi_id", "home_tile", "devices", (F.col("devices") / total).alias("share"))
