"""Global ordering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.proximity import size_checked_broadcast
from tessera.session import checkpointed


def index_signals(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Gap-free ``signal_index`` from 0 in ``order``.

    Rows are range-partitioned on the full order (sampled bounds split even
    a busy hour across tasks) and sorted within each partition; each row's
    position inside its partition comes from the partition-local row id,
    and each partition's offset from a running total over the per-partition
    counts (one row per partition, broadcast).  No window spans many rows.
    The tagged rows are checkpointed so the ids are fixed before use.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_pid": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()})
    )
    tagged = checkpointed(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(size_checked_broadcast(offsets), "_pid")
        .withColumn("signal_index", (F.col("_off") + local).cast("long"))
        .drop("_pid", "_rid", "_off")
    )
