"""Indexed signal snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_indexed_snapshot(indexed: DataFrame, path: str, files: int = 10, index_col: str = "signal_index") -> None:
    """Write an indexed table as ``files`` Parquet files of similar size.

    Range partitioning on the index gives each file one contiguous, sorted
    slice of it.
    """
    indexed.repartitionByRange(files, index_col).sortWithinPartitions(index_col).write.parquet(path)
