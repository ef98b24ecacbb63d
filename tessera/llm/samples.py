"""Bounded samples of labelled rows, to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def crc_remainder(column: str, n: int) -> Column:
    """crc32 of a column's text form modulo ``n``; a null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n


def draw_rows(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, drawn by a hash of their key, so
    the same on every run.  Rows without a label are never drawn."""
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    shares = (F.when(F.col(label) == F.lit(r[label]), F.lit(min(1.0, per_label / r["count"]))) for r in counts)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw < F.coalesce(*shares, F.lit(0.0)))


def collect_texts(drawn: DataFrame, label: str, key: str, max_chars: int) -> list[tuple]:
    """(label, text) of drawn rows, in an order that is the same on every run.

    Whole texts of any length are taken until those of a label hold
    ``max_chars`` characters, so each label has one at least, if it has any text.
    """
    texts = drawn.where(F.length("text") > 0).select(label, "text", F.xxhash64(key, "text").alias("_order"))
    before = Window.partitionBy(label).orderBy("_order", "text").rowsBetween(Window.unboundedPreceding, -1)
    few = texts.withColumn("_before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))).where(F.col("_before") < max_chars)
    return [(r[label], r["text"]) for r in sorted(few.collect(), key=lambda r: (r["_order"], r["text"]))]
