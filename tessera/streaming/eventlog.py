"""Exactly-once building blocks for ``foreachBatch`` streaming jobs.

An *event log* is an append-only Parquet table of distinct events,
partitioned by a column that every event key determines (its UTC day, or
a hash bucket of its device).  ``append_new`` adds only events the log
does not hold yet, comparing keys null-safely against just the partitions
the batch touches.  Outputs are then recomputed from the log for the
touched partitions and appended as a new version of those partitions;
readers take each partition's newest version.

Every write only appends, and both steps are idempotent, so when a
micro-batch is replayed after a stop (Spark re-runs the last uncommitted
batch) nothing is lost or counted twice, and no unbounded state store is
needed.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.timeparts import DAY_MS, floor_div
from tessera.session import checkpointed

FEED_SCHEMA = T.StructType(
    [
        T.StructField("utc_timestamp", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField(
            "geo_location",
            T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]),
        ),
        T.StructField("accuracy_m", T.DoubleType()),
        T.StructField("provider", T.StringType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("sdk_info", T.StringType()),
    ]
)

EVENT_KEY = ["device_id", "utc_timestamp", "latitude", "longitude"]


def read_feed_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The SDK feed files landing in ``source_dir`` as a flat stream.

    Files are taken in arrival order; extra columns are ignored.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)
    return feed.select(
        "utc_timestamp",
        "device_id",
        F.col("geo_location.latitude").alias("latitude"),
        F.col("geo_location.longitude").alias("longitude"),
        F.col("geo_location").isNull().alias("location_missing"),
        "received_ms",
    )


def event_day(ms: str = "utc_timestamp") -> Column:
    return floor_div(ms, DAY_MS)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per event key in a batch: its earliest delivery."""
    first = F.min(F.struct("received_ms", *[c for c in rows.columns if c not in EVENT_KEY and c != "received_ms"]))
    grouped = rows.groupBy(*EVENT_KEY).agg(first.alias("_f"))
    return grouped.select(*EVENT_KEY, "_f.*")


def read_log(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame | None:
    """The log table, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return None


def append_new(batch_events: DataFrame, root: str, part: str, earlier: bool = False) -> list:
    """Append to the log at ``root`` the events of ``batch_events`` it lacks.

    ``batch_events`` must be distinct by ``EVENT_KEY`` and carry the
    partition column ``part``.  With ``earlier``, events that the log only
    holds with a later ``received_ms`` are appended as well.  Returns the
    touched partition values.
    """
    spark = batch_events.sparkSession
    batch_events = batch_events.persist()
    touched = [r[0] for r in batch_events.select(part).distinct().collect()]
    existing = read_log(spark, root, batch_events.schema)
    new = batch_events
    if existing is not None and touched:
        old = existing.where(F.col(part).isin(touched)).select(*EVENT_KEY, "received_ms")
        cond = functools.reduce(
            lambda a, b: a & b, [batch_events[k].eqNullSafe(old[k]) for k in EVENT_KEY]
        )
        if earlier:
            cond &= batch_events["received_ms"].isNull() | (old["received_ms"] <= batch_events["received_ms"])
        new = batch_events.join(old, cond, "left_anti")
    new.write.mode("append").partitionBy(part).parquet(root)
    batch_events.unpersist()
    return touched


def append_unseen(batch_events: DataFrame, root: str, part: str, batch_id: int) -> DataFrame:
    """Log the events of a batch that no earlier batch had, and return them.

    Only what earlier batches logged counts, so a batch that is run again finds
    the same events new, and ends as it would have.
    """
    spark = batch_events.sparkSession
    touched = [r[0] for r in batch_events.select(part).distinct().collect()]
    log = read_log(spark, root, T.StructType([*batch_events.schema.fields, T.StructField("batch_id", T.LongType())]))
    new = batch_events
    if log is not None:
        old = log.where(F.col(part).isin(touched) & (F.col("batch_id") < batch_id)).select(*EVENT_KEY)
        new = batch_events.join(old, functools.reduce(lambda a, b: a & b, [batch_events[k].eqNullSafe(old[k]) for k in EVENT_KEY]), "left_anti")
    new = checkpointed(new)
    new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(part).parquet(root)
    return new


def append_version(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    """Append rows recomputed for the touched ``part`` values as version ``batch_id``.

    Readers take, per ``part`` value, the rows of its newest version
    (``latest_version``); nothing is rewritten or deleted.
    """
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(part).parquet(root)


def latest_version(spark: SparkSession, root: str, part: str | list[str]) -> DataFrame:
    """Rows of the newest version of every ``part`` value (a column or list of
    columns); a replayed batch's identical copy collapses, as output rows are
    unique by key."""
    keys = [part] if isinstance(part, str) else list(part)
    rows = spark.read.parquet(root)
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id").distinct()


def append_rows(df: DataFrame, root: str, batch_id: int) -> None:
    """Append a batch's rows tagged with the batch id and a row id.

    A replayed batch reads the same files in the same order, so its rows
    get the same ids and ``read_rows`` drops the second copy while real
    repeats (different ids) stay.
    """
    df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "_row": F.monotonically_increasing_id()}).write.mode(
        "append"
    ).parquet(root)


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows written by ``append_rows``, each once."""
    return spark.read.parquet(root).dropDuplicates(["batch_id", "_row"]).drop("batch_id", "_row")
