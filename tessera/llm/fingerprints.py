"""Order-independent fingerprints that can be updated paragraph by paragraph.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the
sum of its paragraphs' vectors, modulo 2**64 in the digest lanes and modulo
2**32 in the likeness lanes.  So paragraphs can be added or removed without
reading the rest, in any order.  The digest lanes tell equal texts from
unequal ones.  The likeness lanes hold a signed count of the paragraph's
three-word windows, so the angle between two fingerprints tells how much
two texts share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, mix, read_documents, text_slices, words_of

DIGEST_LANES = 8
LIKENESS_LANES = 128

COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def paragraph_sums(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digest lanes and likeness lanes of each text, summed over its lines."""
    digests = np.zeros((len(texts), DIGEST_LANES), dtype=np.uint64)
    for i, text in enumerate(texts):
        if text:
            lines = b"".join([hashlib.blake2b(x, digest_size=8 * DIGEST_LANES).digest() for x in text.encode().split(b"\n")])
            digests[i] = np.frombuffer(lines, dtype="<u8").reshape(-1, DIGEST_LANES).sum(axis=0, dtype=np.uint64)
    words = words_of(pa.array(texts, pa.large_string()))
    owner, n = words.owners(), len(words.starts)
    if not n:
        return digests, np.zeros((len(texts), LIKENESS_LANES), dtype=np.uint32)
    line = np.cumsum(words.data == 10)[words.starts] + owner  # texts and their lines get numbers of their own
    windows = words.hashes
    for back in (1, 2):
        before = np.zeros(n, dtype=np.uint64)
        before[back:] = np.where(line[back:] == line[:-back], words.hashes[:-back], 0)
        windows = mix(windows + before * np.uint64(2 * back + 1))
    lane = owner * LIKENESS_LANES + (windows % np.uint64(LIKENESS_LANES)).astype(np.int64)
    sign = np.where(windows >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(lane, weights=sign, minlength=len(texts) * LIKENESS_LANES)
    return digests, sums.astype(np.int64).astype(np.uint32).reshape(len(texts), LIKENESS_LANES)


def add(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint sums after inserting the paragraphs of ``b``, or deleting them with sign -1."""
    return (a[0] + b[0], a[1] + b[1]) if sign > 0 else (a[0] - b[0], a[1] - b[1])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row, 1 for equal fingerprints, else the cosine of the likeness lanes, at least 0."""
    x, y = (s[1].astype(np.int32).astype(np.float64) for s in (a, b))
    norms = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.clip((x * y).sum(axis=1) / np.maximum(norms, 1), 0, 1)
    return np.where((a[0] == b[0]).all(axis=1), 1.0, cosine)


def printed(sums: tuple[np.ndarray, np.ndarray]) -> list[str]:
    return [base64.b64encode(d.tobytes() + v.tobytes()).decode() for d, v in zip(*sums)]


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; a null text counts as empty.

    Texts with the same lines in any order have the same fingerprint.
    """

    def run(part):
        sums = paragraph_sums([t or "" for t in part.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(printed(sums))], ["doc_id", "fingerprint"])

    return map_texts(docs, run, "doc_id long, fingerprint string")


def with_followers(docs: DataFrame) -> DataFrame:
    """(doc_id, text, bucket, follower), dealt and sorted so that each row's
    successor by doc_id comes right after it.

    The rows are cut into ranges of doc_id, one bucket each.  The first row
    of every bucket is also sent, marked as ``follower``, to the end of the
    bucket before; the first bucket's goes to the end of the last.  Rows with
    the same doc_id are ordered by text; a null doc_id comes last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select(F.col("doc_id").cast("double").alias("_id"), "doc_id")
    cuts = sorted(set(ids.approxQuantile("_id", [i / n_buckets for i in range(1, n_buckets)], 0.2 / n_buckets)))
    splits = [-float("inf"), *cuts, float("inf")] if cuts else [-float("inf"), 0.0, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_id", outputCol="_bucket", handleInvalid="keep")
    heads = bucketizer.transform(ids).groupBy("_bucket").agg(F.min("doc_id").alias("doc_id")).orderBy("_bucket").collect()
    ends = [r["_bucket"] for r in heads]
    targets = spark.createDataFrame(
        [(h["doc_id"], end) for h, end in zip(heads, ends[-1:] + ends[:-1])], "_head long, _target double"
    )
    placed = bucketizer.transform(rows.withColumn("_id", F.col("doc_id").cast("double"))).join(
        F.broadcast(targets), F.col("doc_id").eqNullSafe(F.col("_head")), "left"
    )
    own = F.struct(F.col("_bucket").alias("bucket"), F.lit(False).alias("follower"))
    also = F.struct(F.col("_target").alias("bucket"), F.lit(True).alias("follower"))
    places = F.explode(F.when(F.col("_target").isNull(), F.array(own)).otherwise(F.array(own, also)))
    return (
        placed.select("doc_id", "text", places.alias("_place")).select("doc_id", "text", "_place.*")
        .repartition("bucket").sortWithinPartitions("bucket", "follower", F.col("doc_id").asc_nulls_last(), "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside those of an edited copy and of the next text.

    The edited copy has its last quarter of code points replaced by the first
    as many of the next document by doc_id.  Null texts count as empty; a
    table of one row is its own successor, and an empty table gives no rows.
    """

    def run(batches):
        ids, texts, follower = [], [], []
        for batch in batches:
            for part in text_slices(batch):
                ids += part.column("doc_id").to_pylist()
                texts += part.column("text").to_pylist()
                follower += part.column("follower").to_pylist()
                if len(texts) > 1:
                    yield compared(ids, texts, follower)
                ids, texts, follower = ids[-1:], texts[-1:], follower[-1:]  # waits for its successor

    def compared(ids, texts, follower):
        sums = paragraph_sums(texts)
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:])]
        edited_sums = paragraph_sums(edited)
        own, following = tuple(s[:-1] for s in sums), tuple(s[1:] for s in sums)
        columns = [
            pa.array(ids[:-1], pa.int64()), pa.array(map(len, texts[:-1]), pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(printed(own)),
            pa.array(printed(edited_sums)), pa.array(likeness(own, edited_sums)), pa.array(likeness(own, following)),
        ]
        out = pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COMPARED.split(", ")])
        return out.filter(pa.array([not f for f in follower[:-1]]))

    return with_followers(docs).mapInArrow(run, COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit."""
    return compare_with_edits(read_documents(spark, data_dir))
