"""Export points as packed binary payloads and write one ``.bin`` file each.

Packing is a group-by (one payload per tile and UTC hour) followed by a
small Arrow-batched UDF that lays doubles out little-endian.  Files are
written by executors through ``pyarrow.fs`` with names derived from the
group key, so the same group always lands in the same file name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.BinaryType())
def pack_doubles(lats: pd.Series, lons: pd.Series) -> pd.Series:
    """Interleave (latitude, longitude) pairs as little-endian doubles."""
    out = []
    for la, lo in zip(lats, lons):
        buf = np.empty(2 * len(la), dtype="<f8")
        buf[0::2] = la
        buf[1::2] = lo
        out.append(buf.tobytes())
    return pd.Series(out)


def pack_points(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column] | None = None) -> DataFrame:
    """One row per group of ``keys``: ``point_count``, any further ``totals``
    by name, and ``payload`` with the group's points in ascending ``order``,
    16 bytes per point."""
    totals = totals or {}
    pts = F.struct(*[F.col(c) for c in order], F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_list(pts)).alias("_pts"), *(c.alias(n) for n, c in totals.items()))
    return grouped.select(
        *keys,
        F.size("_pts").cast("long").alias("point_count"),
        *totals,
        pack_doubles(F.col("_pts._lat"), F.col("_pts._lon")).alias("payload"),
    )


def file_name(*cols: str):
    """22-character base64url name derived from the group key (an MD5)."""
    digest = F.unhex(F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols])))
    return F.regexp_replace(F.translate(F.base64(digest), "+/", "-_"), "=+$", "")


def write_payload_files(df: DataFrame, root: str, folder: str = "folder", name: str = "name", payload: str = "payload") -> DataFrame:
    """Write each row's payload to ``{root}/{folder}/{name}.bin`` on executors.

    Returns a lazy frame of (path, bytes) per written file; counting or
    saving it performs the writes.
    """
    import pyarrow.fs as pafs

    def write(batches):
        fs, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            paths, sizes = [], []
            for f, n, data in zip(pdf[folder], pdf[name], pdf[payload]):
                rel = f"{f}/{n}.bin"
                fs.create_dir(f"{base}/{f}", recursive=True)
                with fs.open_output_stream(f"{base}/{rel}") as out:
                    out.write(data)
                paths.append(f"{root.rstrip('/')}/{rel}")
                sizes.append(len(data))
            yield pd.DataFrame({"path": paths, "bytes": sizes})

    return df.select(folder, name, payload).mapInPandas(write, "path string, bytes long")
