"""Readers for the nested signal layouts, POIs and the other input tables.

Two nested layouts carry the same signal: ``group`` (raw signal files) and
``geo_location`` (the SDK feed, which also has extra columns).  Reading a
struct under the wrong name silently gives nulls, so the readers check the
file schema before they read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.validity import valid_point, valid_signal

POINT = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)


def raw_signal_schema(struct_name: str = "group") -> T.StructType:
    """Declared schema of raw signal files."""
    return T.StructType(
        [
            T.StructField("utc_timestamp", T.LongType()),
            T.StructField("device_id", T.StringType()),
            T.StructField(struct_name, POINT),
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of an input folder by its own schema."""
    return spark.read.parquet(table_path(data_dir, name))


def check_point_struct(schema: T.StructType, struct_name: str) -> None:
    """Fail unless ``schema`` has a struct ``struct_name`` with both coordinates."""
    field = next((f for f in schema.fields if f.name == struct_name), None)
    if field is None or not isinstance(field.dataType, T.StructType):
        raise ValueError(f"input has no struct column {struct_name!r}: {schema.simpleString()}")
    names = {f.name for f in field.dataType.fields}
    if not {"latitude", "longitude"} <= names:
        raise ValueError(f"struct {struct_name!r} lacks latitude/longitude: {field.dataType.simpleString()}")


def read_signals(spark: SparkSession, path: str, struct_name: str = "group") -> DataFrame:
    """Scan raw signal Parquet with the declared nested schema.

    The footer schema is checked first, so a file written with the other
    struct name fails loudly instead of reading as nulls.  The declared
    schema lets Spark prune to the nested fields a query uses.
    """
    check_point_struct(spark.read.parquet(path).schema, struct_name)
    return spark.read.schema(raw_signal_schema(struct_name)).parquet(path)


def read_device_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the SDK feed by its own schema, checking for ``geo_location``."""
    df = spark.read.parquet(path)
    check_point_struct(df.schema, "geo_location")
    return df


def flatten_signals(df: DataFrame, struct_name: str = "group", keep: list[str] | None = None) -> DataFrame:
    """Project a nested layout to (utc_timestamp, device_id, latitude, longitude).

    ``keep`` lists extra columns to carry along.  A null struct gives null
    coordinates.
    """
    cols = [
        F.col("utc_timestamp"),
        F.col("device_id"),
        F.col(f"{struct_name}.latitude").alias("latitude"),
        F.col(f"{struct_name}.longitude").alias("longitude"),
    ]
    return df.select(*cols, *(keep or []))


def valid_signals(spark: SparkSession, data_dir: str, table: str = "signal_raw", struct_name: str = "group") -> DataFrame:
    """Valid flat signals of a nested signal table in an input folder."""
    flat = flatten_signals(read_signals(spark, table_path(data_dir, table), struct_name), struct_name)
    return flat.where(valid_signal())


def valid_feed_signals(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid flat rows of the SDK feed, with any extra columns in ``keep``."""
    feed = read_device_feed(spark, table_path(data_dir, "device_feed"))
    return flatten_signals(feed, "geo_location", keep).where(valid_signal())


def valid_pois(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """POIs whose coordinates are valid; ``columns`` adds e.g. name, category."""
    pois = load_table(spark, data_dir, "pois")
    return pois.where(valid_point()).select("poi_id", "latitude", "longitude", *(columns or []))
