"""The packed binary signal format: 16-byte records of two little-endian doubles.

Spark has no expression that reinterprets bytes as a double, so decoding
is one small Arrow-batched pandas UDF (``numpy.frombuffer`` per file);
the explode into records, path parsing and everything after run as
native Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geohash import geohash
from tessera.functions.validity import valid_point

RECORD_BYTES = 16
# Files handed to Spark per Arrow batch when reading a packed tree.
FILES_PER_BATCH = 256

# Path layouts of packed files (any leading folders):
#   padded: {tile}/{yy}/{MM.dd.HH}/{name}.bin, two-digit year, zero-padded
#   plain:  {tile}/{yyyy}/{M.d.H}/{device_id}.bin, full year, no padding
PACKED_PATH = r"([^/]+)/([0-9]{2})/([0-9]{2})\.([0-9]{2})\.([0-9]{2})/([^/]+)\.bin$"
PLAIN_PATH = r"([^/]+)/([0-9]{4})/([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,2})/([^/]+)\.bin$"


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def decode_doubles(content: pd.Series) -> pd.Series:
    """Little-endian doubles of every complete 16-byte record; a shorter tail is ignored."""
    def one(b):
        if b is None:
            return None
        n = len(b) // RECORD_BYTES
        return np.frombuffer(b, dtype="<f8", count=2 * n)

    return content.map(one)


def decode_records(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per complete record: the file's columns plus record_no, latitude, longitude."""
    arr = decode_doubles(F.col(content))
    with_arr = files.withColumn("_d", arr).drop(content)
    n = (F.size("_d") / 2).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = with_arr.withColumn("record_no", F.explode(idx))
    return exploded.withColumns(
        {
            "latitude": F.element_at("_d", 2 * F.col("record_no") + 1),
            "longitude": F.element_at("_d", 2 * F.col("record_no") + 2),
        }
    ).drop("_d")


def path_parts(path: str = "path", layout: str = "padded") -> dict:
    """Tile, year, month, day, hour and file name from a packed path.

    The padded layout gives a two-digit ``yy``; the plain layout a full
    ``year``, and its file name is the device id.
    """
    p = F.col(path)
    rx = PACKED_PATH if layout == "padded" else PLAIN_PATH
    return {
        "path_tile": F.regexp_extract(p, rx, 1),
        ("yy" if layout == "padded" else "year"): F.regexp_extract(p, rx, 2).cast("int"),
        "month": F.regexp_extract(p, rx, 3).cast("int"),
        "day": F.regexp_extract(p, rx, 4).cast("int"),
        "hour": F.regexp_extract(p, rx, 5).cast("int"),
        "file_name": F.regexp_extract(p, rx, 6),
    }


def import_packed_points(files: DataFrame, layout: str = "padded") -> DataFrame:
    """Bulk import: one row per record with tile and UTC hour from the path.

    tile_matches is true when the point is valid and its precision-7 tile
    equals the path's tile, false when valid and different, null when the
    point is invalid.  ``layout`` is 'padded' or 'plain' (see ``path_parts``).
    """
    parts = path_parts(layout=layout)
    recs = decode_records(files.select("path", "content")).withColumns(parts)
    gh = geohash("latitude", "longitude", 7)
    return recs.withColumn("tile_matches", F.when(valid_point(), gh == F.col("path_tile"))).select(
        "path", F.col("record_no").cast("int").alias("record_no"), "latitude", "longitude",
        "path_tile", *[k for k in parts if k not in ("path_tile", "file_name")], "file_name", "tile_matches",
    )


def audit_packed_files(files: DataFrame) -> DataFrame:
    """One row per file: records, tail bytes, invalid points, distinct tiles,
    path tile and whether the first record is valid and in that tile."""
    base = files.select("path", "content", F.length("content").alias("_len"))
    recs = decode_records(base.select("path", "content")).withColumn("_valid", valid_point()).withColumn(
        "_gh", F.when(F.col("_valid"), geohash("latitude", "longitude", 7))
    )
    per_file = recs.groupBy("path").agg(
        F.count(F.when(~F.col("_valid"), 1)).alias("invalid_points"),
        F.countDistinct("_gh").alias("tile_count"),
        F.min(F.when(F.col("record_no") == 0, F.struct(F.col("_valid"), F.col("_gh")))).alias("_first"),
    )
    out = base.drop("content").join(per_file, "path", "left")
    first_ok = F.when(
        F.col("_first").isNotNull(),
        F.col("_first._valid") & F.coalesce(F.col("_first._gh") == F.col("path_tile"), F.lit(False)),
    )
    return out.withColumn("path_tile", path_parts()["path_tile"]).select(
        "path",
        (F.col("_len") / RECORD_BYTES).cast("long").alias("records"),
        (F.col("_len") % RECORD_BYTES).cast("int").alias("tail_bytes"),
        F.coalesce("invalid_points", F.lit(0)).alias("invalid_points"),
        F.coalesce("tile_count", F.lit(0)).alias("tile_count"),
        "path_tile",
        first_ok.alias("first_tile_matches"),
    )


def read_packed_tree(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """(path, length, content) of every ``.bin`` file under ``root``, at any depth.

    Spark's file sources hide names starting with '_' and a base64url file
    name starts that way about once in 64, so listing and reading happen
    on executors with ``pyarrow.fs``: the driver lists only the top-level
    folders (one per tile) and spreads them over tasks.
    """
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(root)
    tops = [i.path for i in fs.get_file_info(pafs.FileSelector(base, recursive=False))
            if i.type == pafs.FileType.Directory]
    n = partitions or max(1, min(len(tops), spark.sparkContext.defaultParallelism * 4))
    folders = spark.createDataFrame([(t,) for t in tops], "folder string").repartition(n)
    prefix = root[: len(root) - len(base)] if root.endswith(base) else ""

    def read_folders(batches):
        fs2, _ = pafs.FileSystem.from_uri(root)
        rows = []
        for pdf in batches:
            for folder in pdf["folder"]:
                sel = pafs.FileSelector(folder, recursive=True)
                for info in fs2.get_file_info(sel):
                    if info.type == pafs.FileType.File and info.path.endswith(".bin"):
                        with fs2.open_input_stream(info.path) as fh:
                            data = fh.read()
                        rows.append((prefix + info.path, len(data), data))
                        if len(rows) >= FILES_PER_BATCH:
                            yield pd.DataFrame(rows, columns=["path", "length", "content"])
                            rows = []
        if rows:
            yield pd.DataFrame(rows, columns=["path", "length", "content"])

    return folders.mapInPandas(read_folders, "path string, length long, content binary")
