"""SDK feed queries: redeliveries, arrival lateness and provider quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timeparts import DAY_MS, HOUR_MS, utc_date
from tessera.functions.validity import valid_signal
from tessera.sources.signals import flatten_signals, read_device_feed, table_path

EVENT_KEY = ["device_id", "utc_timestamp", "latitude", "longitude"]


def feed_rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """All feed rows, flattened, with ``received_ms`` and any ``keep`` columns."""
    feed = read_device_feed(spark, table_path(data_dir, "device_feed"))
    return flatten_signals(feed, "geo_location", ["received_ms", *(keep or [])])


def collapse_events(rows: DataFrame) -> DataFrame:
    """One row per event (device, time, position): first/last arrival and deliveries.

    Grouping treats nulls as equal and NaN as equal to NaN, as an event
    identity should; partial aggregation happens before the shuffle.
    """
    return rows.groupBy(*EVENT_KEY).agg(
        F.min("received_ms").alias("first_received_ms"),
        F.max("received_ms").alias("last_received_ms"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def feed_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse feed redeliveries and repeats into one row per event."""
    rows = feed_rows(spark, data_dir).where(F.col("device_id").isNotNull() & F.col("utc_timestamp").isNotNull())
    return collapse_events(rows)


def feed_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: rows, rows over an hour and over a day late, worst delay."""
    rows = feed_rows(spark, data_dir).where(F.col("utc_timestamp").isNotNull())
    lag = F.col("received_ms") - F.col("utc_timestamp")
    return (
        rows.withColumn("_lag", lag)
        .groupBy(utc_date("utc_timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > HOUR_MS, 1)).alias("late_hour"),
            F.count(F.when(F.col("_lag") > DAY_MS, 1)).alias("late_day"),
            F.max("_lag").alias("max_lag_ms"),
        )
    )


def feed_provider_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider value as stored: rows, valid rows, missing accuracy, median accuracy.

    The median is the value at position ceil(n/2) of the sorted accuracies
    of valid rows (``percentile_disc``).
    """
    rows = feed_rows(spark, data_dir, ["provider", "accuracy_m"]).withColumn("_valid", valid_signal())
    acc = F.when(F.col("_valid"), F.col("accuracy_m"))
    return rows.withColumn("_acc", acc).groupBy("provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_valid"), 1)).alias("valid_rows"),
        F.count(F.when(F.col("_valid") & F.col("accuracy_m").isNull(), 1)).alias("null_accuracy"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _acc)").alias("median_accuracy_m"),
    )
