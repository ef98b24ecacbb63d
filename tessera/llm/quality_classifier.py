"""Text quality by logistic regression over hashed word n-grams.

Each text gives two streams of n-grams of one and two words: the words
themselves, and their outlines, in which a run of letters is one sign and a
word that repeats an earlier pair is marked.  Weights are learnt online with
the follow-the-regularised-leader update, which leaves rare n-grams at zero.
A score is the sparse dot product of a text's n-gram shares and the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, mix, powers, read_documents, words_of
from tessera.llm.samples import collect_texts, crc_remainder, draw_rows

BUCKETS = 1 << 20
#: The classifier is fitted on at most about so many texts and characters of each label.
TEXTS_PER_LABEL = 2_500
MAX_SAMPLE_CHARS = 10_000_000
EPOCHS = 6
#: Scores from here on predict label 1.
THRESHOLD = 0.3
#: Update settings: step size, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 0.002, 0.0001
#: Scale of the n-gram shares.
SCALE = 10.0

SCORED = "doc_id long, score double, predicted int"

_OUTLINE = np.arange(256, dtype=np.uint64)
_OUTLINE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_OUTLINE[ord("0"):ord("9") + 1] = ord("0")
_OUTLINE = mix(_OUTLINE + np.uint64(1000))
_REPEATED = np.uint64(0xD1B54A32D192ED03)


def _first_seen(keys: np.ndarray) -> np.ndarray:
    """Whether each key has not occurred before it."""
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(keys), dtype=bool)
    first[order[1:]] = keys[order[1:]] != keys[order[:-1]]
    return first


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and the text of each."""
    words = words_of(texts)
    if not len(words.starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owner = words.owners()
    signs = _OUTLINE[words.data]
    new = np.ones(len(signs), dtype=bool)
    new[1:] = signs[1:] != signs[:-1]
    new[words.starts] = True
    place = np.cumsum(new) - 1
    sums = np.concatenate(([0], np.cumsum(np.where(new, signs * powers(len(signs))[place], 0), dtype=np.uint64))).astype(np.uint64)
    outlines = mix((sums[words.ends] - sums[words.starts]) * powers(len(signs), inverse=True)[place[words.starts]])
    start_of_text = np.zeros(len(owner), dtype=bool)
    start_of_text[words.bounds[:-1][np.diff(words.bounds) > 0]] = True

    def pairs(hashes):
        before = np.concatenate(([0], hashes[:-1])).astype(np.uint64)
        before[start_of_text] = 0
        return mix(before * np.uint64(3) + hashes)

    repeated = ~_first_seen(pairs(words.hashes) + mix(owner.astype(np.uint64)))
    outlines = np.where(repeated, _REPEATED, outlines)
    grams = np.concatenate((words.hashes, pairs(words.hashes), outlines, pairs(outlines)))
    return (grams >> np.uint64(44)).astype(np.int64), np.tile(owner, 4)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(sample: list[tuple[int, str]]) -> np.ndarray:
    """Weights of all buckets, and last the intercept, from (label, text) rows.

    Without rows all weights are zero and every score is one half.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    rows = []
    for start in range(0, len(sample), 200):
        part = sample[start:start + 200]
        buckets, owner = ngram_buckets(pa.array([t for _, t in part], pa.string()))
        order = np.argsort(owner, kind="stable")
        groups = np.split(buckets[order], np.searchsorted(owner[order], np.arange(1, len(part))))
        for (label, _), group in zip(part, groups):
            i, times = np.unique(group, return_counts=True)
            rows.append((int(label), np.append(i, BUCKETS), np.append(SCALE * times / max(1, len(group)), 1.0)))
    for _ in range(EPOCHS):
        for label, i, x in rows:
            w = weights(i)
            gradient = (_logistic(w @ x) - label) * x
            squares = gradient ** 2
            z[i] += gradient - (np.sqrt(n[i] + squares) - np.sqrt(n[i])) / ALPHA * w
            n[i] += squares
    return weights(slice(None)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) covers.

    The sample is drawn from the labels alone, so it is known to be small before
    any text is read.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    drawn = F.broadcast(draw_rows(known, "quality", "doc_id", TEXTS_PER_LABEL))
    return fit_weights(collect_texts(docs.select("doc_id", "text").join(drawn, "doc_id"), "quality", "doc_id", MAX_SAMPLE_CHARS))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score, predicted) of every row's whole text.

    ``score`` is between 0 and 1, higher where label 1 is likelier.  A null or
    empty text has no n-grams and gets the score of the intercept alone.
    Repeated rows are scored each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(part):
        weights = shared.value
        buckets, owner = ngram_buckets(part.column("text"))
        sums = np.bincount(owner, weights=weights[buckets], minlength=part.num_rows)
        sizes = np.maximum(np.bincount(owner, minlength=part.num_rows), 1)
        score = _logistic(SCALE * sums / sizes + weights[-1])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"]
        )

    return map_texts(docs, run, SCORED)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc_remainder("doc_id", 5) == 0
    weights = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
