"""Reading Avro ``Location`` records from tile-and-hour folder trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sinks.avro import AVRO


def read_avro_points(spark: SparkSession, root: str) -> DataFrame:
    """(path, lat, lon) of every Avro ``Location`` record under ``root``, at any depth."""
    df = spark.read.format(AVRO).option("recursiveFileLookup", "true").load(root)
    return df.select(F.col("_metadata.file_path").alias("path"), "lat", "lon")
