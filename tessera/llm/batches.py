"""Arrow batches of documents: bounded slices, and all words of a slice at once.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to
0x0D.  Words are hashed for a whole slice together, as a polynomial over
their bytes modulo 2**64, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    have = _powers[inverse]
    if len(have) < n:
        size = 1 << max(n - 1, 1).bit_length()
        steps = np.full(size, _BASE_INVERSE if inverse else _BASE, dtype=np.uint64)
        steps[0] = 1
        have = _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a
    longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """The words of several texts: byte positions, and each text's first word."""

    data: np.ndarray  # bytes of all texts, lower-case A-Z, a blank after each text
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words_of(texts: pa.Array) -> Words:
    """Find and hash the words of whole texts; a null text has none."""
    raw = [t or b"" for t in texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()]
    data = _LOWER[np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)]
    text_ends = np.cumsum([len(t) + 1 for t in raw], dtype=np.int64)
    inside = np.concatenate(([False], ~_BLANK[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return Words(data, starts, ends, bounds, hashes)


def map_texts(
    docs: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``fn`` to slices of the columns doc_id and text of ``docs``.

    Other columns are not read.  ``fn`` keeps no state, so a task that is
    run again gives the same rows.
    """

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, max_bytes=max_bytes):
                out = fn(part)
                if out is not None and out.num_rows:
                    yield out

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def read_documents(spark, data_dir: str) -> DataFrame:
    """The table of documents in a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
