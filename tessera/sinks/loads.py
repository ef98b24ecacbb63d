"""Stores that grow by whole loads, with a log of the loads they hold.

Each load writes its rows as new files in a folder of its own,
``{store}/rows/run=<id>/tile_prefix=.../year=.../month=.../day=...``, and what
it rejects under ``{store}/rejects/run=<id>``.  Only then does it add one row to
the log ``{store}/loads``.  Readers open just the folders that the log names, so
a load counts as a whole or not at all.  A load that was stopped is run again
under the same name: if the log has the name, nothing happens, and otherwise
the folder that was left behind is never read.  Files are never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import files
from tessera.sinks.store import write_partitioned

LOG_SCHEMA = "load string, run string, added_at timestamp"


def logged_runs(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each load in the store.  If two runs of one load were
    logged at the same time, the earlier one counts."""
    if not files.exists(f"{store}/loads"):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/loads")
    return {r.load: r.first.run for r in log.groupBy("load").agg(F.min(F.struct("added_at", "run")).alias("first")).collect()}


def log_load(spark: SparkSession, store: str, load: str, run: str) -> None:
    """Make a load part of the store: one row in one new file."""
    entry = spark.range(1).select(F.lit(load).alias("load"), F.lit(run).alias("run"), F.current_timestamp().alias("added_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{store}/loads")


def append_load(store: str, load: str, rows: DataFrame, sort_cols: list[str], rejects: DataFrame | None = None) -> bool:
    """Add ``rows``, which have the store's columns, as the load of that name.

    Returns whether the load was new.
    """
    spark = rows.sparkSession
    if load in logged_runs(spark, store):
        return False
    run = uuid.uuid4().hex
    if rejects is not None:
        rejects.write.parquet(f"{store}/rejects/run={run}")
    write_partitioned(rows, f"{store}/rows/run={run}", sort_cols)
    log_load(spark, store, load, run)
    return True


def read_loads(spark: SparkSession, store: str, schema: T.StructType, part: str = "rows") -> DataFrame:
    """The rows (or ``rejects``) of all loads in the log, with the declared schema."""
    runs = logged_runs(spark, store).values()
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{store}/{part}").parquet(*(f"{store}/{part}/run={run}" for run in runs))
    return rows.select(*schema.names)
