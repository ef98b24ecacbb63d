"""Streaming jobs over the SDK feed (Structured Streaming, ``foreachBatch``).

Every ``start_*`` function starts a query on a folder where feed files
land and returns the running ``StreamingQuery``; progress is recorded in
``{out}/checkpoint`` so a restart resumes after the last committed batch.
The query functions of ``(spark, data_dir)`` run the job over the feed
table of an input folder until it is drained and return the final table.

Event times cannot drive Spark's watermarks here: the feed holds times
years in the future and days-late deliveries.  Lateness is judged per row
from its own arrival time (``received_ms - utc_timestamp``), and the
state of record is an append-only event log (see ``eventlog``).
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.geohash import geohash
from tessera.functions.timeparts import DAY_MS, HOUR_MS, floor_div, utc_date
from tessera.functions.validity import ZERO_DEVICE_ID, signal_reject_reason, valid_signal
from tessera.operators.nearby import visitors_within
from tessera.operators.tracks import gap_sessions
from tessera.plans.ingest import merge_into_store
from tessera.session import checkpointed, work_dir
from tessera.sinks.store import read_generations
from tessera.sources.signals import valid_pois
from tessera.streaming import eventlog as E

LATE_MS = DAY_MS
GAP_MS = 30 * 60 * 1000
#: Files of a feed table that one batch takes at most.
FILES_PER_BATCH = 200


def _feed(data_dir: str) -> str:
    """The feed table of a data folder, one file or a folder of parts.

    A stream's path must name a folder unless it is a pattern, so this is one.
    """
    return f"{data_dir}/device_feed.parque[t]"


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or work_dir(spark, job)).rstrip("/")


def _start(stream: DataFrame, handler, out: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _stream_id(spark: SparkSession, out: str) -> str:
    """The id that Spark gave the stream and keeps in its checkpoint."""
    return json.loads(spark.read.text(f"{out}/checkpoint/metadata").first()[0])["id"]


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def quarantine_reason(late_ms: int | None = LATE_MS) -> F.Column:
    """First reason a feed row is set aside, or null when it is kept."""
    reason = F.when(F.col("location_missing"), F.lit("null_location")).otherwise(signal_reject_reason(None))
    if late_ms is not None:
        lag = F.col("received_ms") - F.col("utc_timestamp")
        reason = F.coalesce(reason, F.when(lag > F.lit(late_ms), F.lit("too_late")))
    return reason


# -- quarantine of invalid and late rows -------------------------------------------------


def start_late_quarantine(spark: SparkSession, source_dir: str, out: str, glob: str = "*.parquet",
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every invalid or over-a-day-late row, with its reason, to ``{out}/quarantine``.

    A plain file sink: Spark's sink log makes the appends exactly-once.
    """
    rows = E.read_feed_stream(spark, source_dir, glob, max_files_per_trigger)
    q = rows.withColumns(
        {"lag_ms": F.col("received_ms") - F.col("utc_timestamp"), "reason": quarantine_reason()}
    ).where(F.col("reason").isNotNull())
    q = q.select("utc_timestamp", "device_id", "latitude", "longitude", "received_ms", "lag_ms", "reason")
    writer = q.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/quarantine")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_late_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table of the feed's invalid and too-late rows, after the stream drains."""
    out = _out(spark, out_dir, "stream_late_quarantine")
    _run(start_late_quarantine(spark, _feed(data_dir), out, max_files_per_trigger=FILES_PER_BATCH))
    return spark.read.parquet(f"{out}/quarantine")


# -- de-duplication ---------------------------------------------------------------------------


def start_feed_dedup(spark: SparkSession, source_dir: str, out: str, glob: str = "*.parquet",
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each event's first delivery to the clean feed ``{out}/clean``.

    The clean feed is itself the event log (partitioned by event day), so a
    replayed batch finds its events there and appends nothing.  When files
    come out of order, a delivery earlier than the one logged is appended too;
    an event's first delivery is its row with the least ``received_ms``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("device_id").isNotNull() & F.col("utc_timestamp").isNotNull())
        events = E.first_deliveries(rows.select(*E.EVENT_KEY, "received_ms")).withColumn("_day", E.event_day())
        E.append_new(events, f"{out}/clean", "_day", earlier=True)

    return _start(E.read_feed_stream(spark, source_dir, glob, max_files_per_trigger), handle, out, available_now)


def stream_feed_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean feed (one row per event, first delivery) after the stream drains."""
    out = _out(spark, out_dir, "stream_feed_dedup")
    _run(start_feed_dedup(spark, _feed(data_dir), out, max_files_per_trigger=FILES_PER_BATCH))
    return E.first_deliveries(spark.read.parquet(f"{out}/clean").select(*E.EVENT_KEY, "received_ms"))


# -- hourly tile counts --------------------------------------------------------------------


def _valid_events(batch: DataFrame) -> DataFrame:
    return batch.where(~F.col("location_missing") & valid_signal())


def start_tile_hourly_counts(spark: SparkSession, source_dir: str, out: str, precision: int = 6,
                             late_ms: int = LATE_MS, glob: str = "*.parquet", available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Distinct on-time events per tile and UTC hour.

    ``{out}/events``: counted events (log); ``{out}/counts``: current counts
    per (geo_hash, window_start), rewritten per touched event day;
    ``{out}/windows``: windows emitted once final, i.e. once the latest
    arrival seen is past the window end plus the lateness limit;
    ``{out}/quarantine``: invalid and too-late rows per batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        E.append_rows(
            batch.withColumn("reason", quarantine_reason(late_ms)).where(F.col("reason").isNotNull()),
            f"{out}/quarantine", batch_id,
        )
        E.append_rows(batch.agg(F.max("received_ms").alias("max_received_ms")), f"{out}/progress", batch_id)
        on_time = _valid_events(batch).where(F.col("received_ms") - F.col("utc_timestamp") <= F.lit(late_ms))
        events = E.first_deliveries(on_time.select(*E.EVENT_KEY, "received_ms")).withColumn("_day", E.event_day())
        touched = E.append_new(events, f"{out}/events", "_day")
        if touched:
            log = spark.read.parquet(f"{out}/events").where(F.col("_day").isin(touched))
            counts = (
                log.withColumns({
                    "geo_hash": geohash("latitude", "longitude", precision),
                    "window_ms": floor_div("utc_timestamp", HOUR_MS) * F.lit(HOUR_MS),
                })
                .groupBy("_day", "geo_hash", "window_ms")
                .agg(F.count(F.lit(1)).alias("signal_count"), F.countDistinct("device_id").alias("device_count"))
            )
            E.append_version(counts, f"{out}/counts", "_day", batch_id)
        _emit_final_windows(spark, out, late_ms)
        batch.unpersist()

    return _start(E.read_feed_stream(spark, source_dir, glob, max_files_per_trigger), handle, out, available_now)


def _emit_final_windows(spark: SparkSession, out: str, late_ms: int, watermark_ms: int | None = None) -> None:
    """Append windows that can no longer change and were not emitted yet."""
    if watermark_ms is None:
        watermark_ms = spark.read.parquet(f"{out}/progress").agg(F.max("max_received_ms")).collect()[0][0]
    if _maybe(spark, f"{out}/counts") is None or watermark_ms is None:
        return
    counts = E.latest_version(spark, f"{out}/counts", "_day")
    final = counts.where(F.col("window_ms") + F.lit(HOUR_MS + late_ms) < F.lit(watermark_ms))
    emitted = _maybe(spark, f"{out}/windows")
    if emitted is not None:
        final = final.join(emitted.select("geo_hash", "window_ms"), ["geo_hash", "window_ms"], "left_anti")
    final.select("geo_hash", "window_ms", "signal_count", "device_count").write.mode("append").parquet(f"{out}/windows")


def _maybe(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stream_tile_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct on-time feed events per precision-6 tile and UTC hour, over the whole stream.

    At the end of the input every window is final, so the remaining ones
    are emitted too.  The result is the newest count of each window: one that
    was emitted before all its events came, as files can be out of order, is
    right here.
    """
    out = _out(spark, out_dir, "stream_tile_hourly_counts")
    _run(start_tile_hourly_counts(spark, _feed(data_dir), out, max_files_per_trigger=FILES_PER_BATCH))
    _emit_final_windows(spark, out, LATE_MS, watermark_ms=2**62)
    return E.latest_version(spark, f"{out}/counts", "_day").select(
        "geo_hash", F.timestamp_millis("window_ms").alias("window_start"), "signal_count", "device_count"
    )


# -- POI exposure per day ------------------------------------------------------------------


def start_poi_exposure(spark: SparkSession, source_dir: str, out: str, pois: DataFrame, radius_m: float = 60.0,
                       glob: str = "*.parquet", available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily POI scores ``{out}/scores`` kept current as events arrive.

    Each batch logs its new distinct events, then rescores the touched
    event days from the log (counted near each of the static POIs)
    and rewrites those days of the scores table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = E.first_deliveries(_valid_events(batch).select(*E.EVENT_KEY, "received_ms")).withColumn(
            "_day", E.event_day()
        )
        touched = E.append_new(events, f"{out}/events", "_day")
        if not touched:
            return
        log = spark.read.parquet(f"{out}/events").where(F.col("_day").isin(touched))
        scores = visitors_within(log, pois, radius_m, "_day")
        E.append_version(scores, f"{out}/scores", "_day", batch_id)

    return _start(E.read_feed_stream(spark, source_dir, glob, max_files_per_trigger), handle, out, available_now)


def stream_poi_exposure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per POI and UTC day: distinct feed events and devices within 60 m, after the stream drains."""
    out = _out(spark, out_dir, "stream_poi_exposure")
    pois = valid_pois(spark, data_dir)
    _run(start_poi_exposure(spark, _feed(data_dir), out, pois, max_files_per_trigger=FILES_PER_BATCH))
    scores = E.latest_version(spark, f"{out}/scores", "_day")
    return scores.select("poi_id", utc_date(F.col("_day").cast("long") * F.lit(DAY_MS)).alias("date"), "signal_count", "device_count")


# -- device sessions -----------------------------------------------------------------------


SESSION_SCHEMA = "device_id string, start_ms long, end_ms long, events long, batch_id long, _day long"


def _days_of(start_ms: str, end_ms: str, around_ms: int = 0) -> F.Column:
    """The UTC days from ``start_ms`` to ``end_ms``, and those that lie within ``around_ms`` of them."""
    return F.sequence(floor_div(F.col(start_ms) - around_ms, DAY_MS), floor_div(F.col(end_ms) + around_ms, DAY_MS))


def current_sessions(stored: DataFrame) -> DataFrame:
    """The newest form of every stored session.

    Sessions only ever grow, so a stored interval that lies within another one
    is an older form of it, or a copy in the folder of another day.
    """
    order = Window.partitionBy("device_id").orderBy("start_ms", F.desc("end_ms"), F.desc("batch_id"))
    before = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = stored.select("device_id", "start_ms", "end_ms", "events", "batch_id").withColumn("_before", before)
    return rows.where(F.col("_before").isNull() | (F.col("start_ms") > F.col("_before"))).drop("_before", "batch_id")


def merge_sessions(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Join sessions of a device that are at most ``gap_ms`` apart; ``fresh``, true
    on those with new events, is true for a result that has one."""
    order = Window.partitionBy("device_id").orderBy("start_ms", "end_ms")
    before = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = sessions.withColumn("_starts", (F.col("start_ms") - before > gap_ms) | before.isNull())
    numbered = starts.withColumn("_number", F.sum(F.col("_starts").cast("int")).over(order))
    return numbered.groupBy("device_id", "_number").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"), F.max("fresh").alias("fresh")
    ).drop("_number")


def start_device_sessions(spark: SparkSession, source_dir: str, out: str, gap_ms: int = GAP_MS,
                          glob: str = "*.parquet", available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Activity sessions per device in ``{out}/sessions``, late events included.

    The state is the sessions themselves, as intervals in a folder for each UTC
    day that they touch.  A batch makes sessions of its new events, reads the
    stored ones of those days and devices, and appends what they join to; one
    late event may so connect two of them.  No history of events is read again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _valid_events(batch).where(F.col("device_id") != F.lit(ZERO_DEVICE_ID))
        events = checkpointed(E.first_deliveries(valid.select(*E.EVENT_KEY, "received_ms")).withColumn("_day", E.event_day()))
        new = E.append_unseen(events, f"{out}/events", "_day", batch_id)
        if new.isEmpty():
            return
        found = gap_sessions(new, ["device_id"], "utc_timestamp", gap_ms, order=["utc_timestamp", "latitude", "longitude"], bucket=F.col("_day"))
        sessions = checkpointed(found.withColumnRenamed("rows", "events").withColumn("fresh", F.lit(True)))
        stored = E.read_log(spark, f"{out}/sessions", SESSION_SCHEMA)
        if stored is not None:
            days = [r[0] for r in sessions.select(F.explode(_days_of("start_ms", "end_ms", gap_ms))).distinct().collect()]
            near = stored.where(F.col("_day").isin(days) & (F.col("batch_id") < batch_id)).join(sessions.select("device_id").distinct(), "device_id", "left_semi")
            sessions = sessions.unionByName(current_sessions(near).withColumn("fresh", F.lit(False)))
        merged = merge_sessions(sessions, gap_ms).where("fresh").drop("fresh").withColumn("_day", F.explode(_days_of("start_ms", "end_ms")))
        E.append_version(merged, f"{out}/sessions", "_day", batch_id)

    return _start(E.read_feed_stream(spark, source_dir, glob, max_files_per_trigger), handle, out, available_now)


def stream_device_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Device activity sessions (gap 30 minutes) after the stream drains."""
    out = _out(spark, out_dir, "stream_device_sessions")
    _run(start_device_sessions(spark, _feed(data_dir), out, max_files_per_trigger=FILES_PER_BATCH))
    return current_sessions(spark.read.schema(SESSION_SCHEMA).parquet(f"{out}/sessions"))


# -- hourly store ingest ---------------------------------------------------------------------


def start_feed_ingest(spark: SparkSession, source_dir: str, out: str, glob: str = "*.parquet",
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the hourly store ``{out}/store`` current: upsert each batch's latest
    fix per tile, UTC hour and device; invalid rows go to ``{out}/quarantine``.

    Each batch is published under the name of its stream and its number, so
    a replayed batch finds itself in the store and changes nothing, and a new
    stream over an existing store adds to it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        reasons = batch.withColumn("reason", quarantine_reason(None))
        E.append_rows(reasons.where(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        valid = reasons.where(F.col("reason").isNull()).select(*E.EVENT_KEY)
        if valid.limit(1).count():
            merge_into_store(spark, f"{out}/store", valid, f"{_stream_id(spark, out)}-{batch_id}")
        batch.unpersist()

    return _start(E.read_feed_stream(spark, source_dir, glob, max_files_per_trigger), handle, out, available_now)


def feed_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hourly store built from the feed stream, after it drains."""
    out = _out(spark, out_dir, "feed_stream_ingest")
    _run(start_feed_ingest(spark, _feed(data_dir), out, max_files_per_trigger=FILES_PER_BATCH))
    store = read_generations(spark, f"{out}/store")
    return store.select("geo_hash", "year", "month", "day", "hour", "device_id", "utc_timestamp", "latitude", "longitude")
