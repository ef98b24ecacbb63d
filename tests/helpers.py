"""Comparison helpers: run reference SQL in DuckDB and compare row sets."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb

TABLES = [
    "signal_raw", "device_feed", "pois", "point_lines", "packed_files",
    "location_records", "hourly_positions", "signal_tracks",
]


def reference_sql(name: str) -> str:
    """Reference SQL shipped beside the plans, by query name."""
    return resources.files("tessera.plans").joinpath(f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, duck, digits: int = 6) -> None:
    a = normalise([tuple(r) for r in spark_rows], digits)
    b = normalise(duck, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
