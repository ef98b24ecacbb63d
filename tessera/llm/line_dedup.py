"""Drops lines that many documents share, such as menus and notices.

Every line is reduced to a key (trimmed, A-Z in lower case) and the documents
of each key are counted.  Lines whose key occurs in too many documents go, and
the others are put together again by position.  Keys are compared as two
64-bit hashes, and all work is done by Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import read_documents
from tessera.operators.proximity import size_checked_broadcast
from tessera.session import checkpointed

#: A line goes when its key is found in at least this many documents.
MIN_DOCUMENTS = 10
#: Shorter keys, in code points, never count as common.
MIN_KEY_CHARS = 1

BLANKS = " \t\n\x0b\x0c\r"
HASHES = ["_hash", "_hash_2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without blanks at both ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(key) == F.length(key)  # lower() may change other letters
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def _hashed(rows: DataFrame, key: Column) -> DataFrame:
    return rows.withColumns({HASHES[0]: F.xxhash64(key), HASHES[1]: F.xxhash64(F.lit(1), key)})


def common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Hashes of the keys found in at least ``min_documents`` rows of ``docs``.

    A key counts once in each row, and each task adds up its own rows first,
    so even a line of every document costs one row a task.
    """
    keys = docs.select(F.explode(F.array_distinct(F.transform(_lines(F.col("text")), line_key))).alias("key"))
    long_enough = keys.where(F.length("key") >= max(min_chars, 1))
    return _hashed(long_enough, F.col("key")).groupBy(*HASHES).count().where(F.col("count") >= min_documents).drop("count")


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row of ``docs`` (doc_id, text).

    ``text`` keeps the lines that aren't common, joined by line feeds; it is
    empty if none is left.  A null or empty text is one empty line, which is
    never common.  Each row is a document of its own, also where ids or whole
    rows are repeated or an id is null.  Other columns are not read.
    """
    common = checkpointed(common_lines(docs, min_documents, min_chars))
    numbered = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id())
    lines = numbered.select("doc_id", "_row", F.posexplode(_lines(F.col("text"))).alias("_position", "_line"))
    marked = _hashed(lines, line_key(F.col("_line"))).join(
        size_checked_broadcast(common.withColumn("_common", F.lit(True))), HASHES, "left"
    )
    kept = F.when(F.col("_common").isNull(), F.struct("_position", "_line"))
    together = marked.groupBy("_row", "doc_id").agg(
        F.sort_array(F.collect_list(kept)).alias("_kept"), F.count("*").alias("n_lines"), F.count("_common").alias("n_dropped")
    )
    return together.select("doc_id", F.array_join("_kept._line", "\n").alias("text"), "n_lines", "n_dropped")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after its common lines are dropped."""
    left = drop_common_lines(read_documents(spark, data_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
