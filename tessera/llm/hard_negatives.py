"""Hard negatives for contrastive training, found with packed R-trees.

An anchor's positives are the rows of its own label that are most like it.  The
hard negatives of a positive are the rows of other labels that come close to
it, but not too close.  Likeness is the inner product of whole-number vectors.

Rows are sorted by label and tiled along their widest axes, so that near
vectors share a leaf.  Each leaf, and each group of leaves above it, has a
bounding box, which limits the inner products of all its rows with an anchor.
A search takes the most promising box first.  It skips boxes whose products
lie outside the wanted scores, and those that can't better what it has.
Spark deals the rows to one tree a partition and sends each anchor to the trees
whose outermost boxes may hold an answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timeparts import floor_div
from tessera.session import checkpointed

POSITIVES, NEGATIVES = 5, 3
#: A negative's score as a percentage of the positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: Numbers in the vectors of one tree, at most about so many.
TREE_NUMBERS = 1 << 25
LEAF_ROWS, FAN_OUT, TILED_AXES = 256, 16, 4
#: Vector components are multiplied by this and rounded down.
SCALE = 256

NO_SCORE = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, codes): rows with an id, a label and a finite vector, in whole numbers.

    Of rows that share an id, the one with the smallest label and vector stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    codes = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    named = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    return named.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes")).alias("_row")).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("_row").alias("_row")).select("vec_id", "_row.*")


def matrix(codes: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    lengths = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(codes), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = codes.flatten().to_numpy()
    return out


def exact(codes: np.ndarray, other: int) -> np.ndarray:
    """``codes`` in the fastest type that gives exact inner products with numbers up to ``other``."""
    bound = int(np.abs(codes).max(initial=0)) * other * codes.shape[1]
    return codes.astype(np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64)


def tiles(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """An order of rows in which each run of ``LEAF_ROWS`` is a tile of near rows.

    Rows are sorted along an axis and cut into slabs, and each slab likewise
    along the next axis, the widest first.  Equal vectors stay in order of id.
    """
    axes = np.argsort(-codes.var(axis=0), kind="stable")[:TILED_AXES]

    def cut(rows, axes):
        if len(rows) <= LEAF_ROWS or not len(axes):
            return [rows]
        rows = rows[np.lexsort((ids[rows], *codes[rows][:, axes[::-1]].T))]
        leaves = -(-len(rows) // LEAF_ROWS)
        size = -(-leaves // int(np.ceil(leaves ** (1 / len(axes))))) * LEAF_ROWS
        return [part for i in range(0, len(rows), size) for part in cut(rows[i:i + size], axes[1:])]

    return np.concatenate(cut(np.argsort(ids), axes)) if len(ids) else np.zeros(0, dtype=np.int64)


class Boxes:
    """Bounding boxes, with the smallest id in each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, first: np.ndarray):
        self.low, self.high, self.first = low, high, first

    def above(self, size: int) -> Boxes:
        """One box around every ``size`` of these."""
        starts = np.arange(0, len(self.first), size)
        return Boxes(np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts), np.minimum.reduceat(self.first, starts))

    def products(self, vectors: np.ndarray, part: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of a vector with any point of each box."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        low, high = self.low[part].T, self.high[part].T
        return up @ low + down @ high, up @ high + down @ low


class Best:
    """The ``k`` best (score, id) within each of several ranges of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.rows: list[list[tuple[int, int]]] = [[] for _ in low]
        self.last = np.full(len(low), NO_SCORE)  # the k-th score and id
        self.last_id = np.full(len(low), np.iinfo(np.int64).max)

    def wants(self, least: int, greatest: int, first: int) -> bool:
        """Whether rows with such scores and ids from ``first`` on may still count."""
        reach = np.minimum(greatest, self.high)
        inside = (reach >= self.low) & (least <= self.high)
        return bool((inside & ((reach > self.last) | ((reach == self.last) & (first < self.last_id)))).any())

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        hits = (scores >= np.maximum(self.low, self.last)[:, None]) & (scores <= self.high[:, None])
        for i in np.flatnonzero(hits.any(axis=1)):
            own = hits[i]
            order = np.lexsort((ids[own], -scores[own]))[:self.k]
            rows = self.rows[i] + [(-int(s), int(v)) for s, v in zip(scores[own][order], ids[own][order])]
            self.rows[i] = rows = sorted(rows)[:self.k]
            if len(rows) == self.k:
                self.last[i], self.last_id[i] = -rows[-1][0], rows[-1][1]


class PackedTree:
    """An R-tree over whole-number vectors, packed by sorting."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, largest_query: int):
        order = tiles(codes, ids)
        self.ids, self.codes = ids[order], exact(codes[order], largest_query)
        self.levels = [Boxes(self.codes, self.codes, self.ids).above(LEAF_ROWS)]
        while len(self.levels[-1].first) > FAN_OUT:
            self.levels.append(self.levels[-1].above(FAN_OUT))

    def search(self, vector: np.ndarray, best: Best, leave_out: int | None = None) -> None:
        """Add this tree's rows to ``best``, going to the most promising boxes first."""
        queue: list[tuple] = []

        def look(level, start, stop):
            boxes = self.levels[level]
            least, greatest = boxes.products(vector, slice(start, stop))
            for i, (a, b, first) in enumerate(zip(least.tolist(), greatest.tolist(), boxes.first[start:stop].tolist()), start):
                if best.wants(a, b, first):
                    heapq.heappush(queue, (-b, first, level, i, a))

        look(len(self.levels) - 1, 0, len(self.levels[-1].first))
        while queue:
            greatest, first, level, i, least = heapq.heappop(queue)
            if not best.wants(least, -greatest, first):
                continue
            if level:
                look(level - 1, i * FAN_OUT, min((i + 1) * FAN_OUT, len(self.levels[level - 1].first)))
            else:
                rows = slice(i * LEAF_ROWS, (i + 1) * LEAF_ROWS)
                scores, ids = (self.codes[rows] @ vector).astype(np.int64), self.ids[rows]
                if leave_out is not None:
                    scores, ids = scores[ids != leave_out], ids[ids != leave_out]
                best.add(scores, ids)


def plant_trees(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with ``tree``: neighbouring rows of one or a few labels in each.

    ``tree`` has the type that anchors are sent with, as Spark deals equal
    numbers of different types to different partitions.
    """
    spark = vectors.sparkSession
    vectors = checkpointed(vectors)
    n = max(spark.sparkContext.defaultParallelism, vectors.count() * width // TREE_NUMBERS + 1)
    return checkpointed(vectors.repartitionByRange(n, "label", F.get("codes", F.lit(0)), "vec_id").withColumn("tree", F.spark_partition_id().cast("long")))


def outer_boxes(planted: DataFrame, width: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """(tree, label, low, high) of each tree's labels: a row for each partition or label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boxes: dict = {}
        for batch in batches:
            codes, trees, labels = matrix(batch.column("codes"), width), batch.column("tree").to_pylist(), batch.column("label").to_numpy()
            for label in np.unique(labels).tolist():
                own, key = codes[labels == label], (trees[0], label)
                low, high = boxes.get(key, (own[0], own[0]))
                boxes[key] = np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))
        if boxes:
            columns = zip(*((tree, label, low.tolist(), high.tolist()) for (tree, label), (low, high) in boxes.items()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "label", "low", "high"])

    found = planted.select("tree", "label", "codes").mapInArrow(run, "tree long, label long, low array<long>, high array<long>")
    return [(r.tree, r.label, np.array(r.low), np.array(r.high)) for r in found.collect()]


def search_trees(planted: DataFrame, anchors: DataFrame, roots: list, width: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of each tree for every anchor and range of scores.

    ``anchors``: vec_id, label, codes and ranges, an array of (positive_id,
    positive_score, low, high).  Rows have the anchor's label or any other.
    """
    shared = planted.sparkSession.sparkContext.broadcast(roots)

    def send(batches):
        trees, labels = (np.array([r[i] for r in shared.value], dtype=np.int64) for i in (0, 1))
        low, high = (np.array([r[i] for r in shared.value], dtype=np.int64).reshape(-1, width) for i in (2, 3))
        boxes = Boxes(low, high, trees)
        for batch in batches:
            vectors, own = matrix(batch.column("codes"), width), batch.column("label").to_numpy()
            least, greatest = boxes.products(vectors)
            for row, ranges in enumerate(batch.column("ranges").to_pylist()):
                fits = (labels == own[row]) == same_label
                fits &= np.any([(greatest[row] >= r["low"]) & (least[row] <= r["high"]) for r in ranges], axis=0)
                where = np.unique(trees[fits])
                if len(where):
                    copies = batch.take(pa.array(np.full(len(where), row)))
                    yield pa.RecordBatch.from_arrays([pa.array(where), *copies.columns], ["tree", *batch.schema.names])

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        vectors = matrix(wanted.column("codes"), width)
        largest = int(np.abs(vectors).max(initial=0))
        labels, ids = rows.column("label").to_numpy(), rows.column("vec_id").to_numpy()
        codes = matrix(rows.column("codes"), width)
        trees = {label: PackedTree(ids[labels == label], codes[labels == label], largest) for label in np.unique(labels).tolist()} if wanted.num_rows else {}
        out = []
        for anchor, label, vector, ranges in zip(*(wanted.column(c).to_pylist() for c in ("vec_id", "label")), vectors, wanted.column("ranges").to_pylist()):
            best = Best(*(np.array([r[c] for r in ranges]) for c in ("low", "high")), k)
            for other, tree in trees.items():
                if (other == label) == same_label:
                    tree.search(vector.astype(tree.codes.dtype), best, anchor if same_label else None)
            out += [(anchor, r["positive_id"], r["positive_score"], found, -score) for r, rows in zip(ranges, best.rows) for score, found in rows]
        names = [field.split()[0] for field in FOUND.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], names=names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    sent = anchors.mapInArrow(send, f"tree long, {fields}")
    return planted.groupBy("tree").cogroup(sent.groupBy("tree")).applyInArrow(search, FOUND)


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` rows of all trees for each key, with their rank from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, label and embedding, and ``is_anchor`` is a condition on
    vec_id.  Higher scores come first, ties by smaller id.  A positive without a
    negative in range gives no row.  Rows with a null id, label, vector or
    component, or one that is not finite, take no part.  Vectors of different
    length are compared as if the shorter one ended in zeros.  Scores must fit
    into 64 bits.
    """
    vectors = whole_vectors(rows)
    width = max(1, vectors.agg(F.max(F.size("codes"))).first()[0] or 0)
    planted = plant_trees(vectors, width)
    roots = outer_boxes(planted, width)
    anchors = planted.where(is_anchor).select("vec_id", "label", "codes")

    limits = [F.lit(v).cast("long").alias(n) for n, v in (("positive_id", None), ("positive_score", None), ("low", NO_SCORE + 1), ("high", -NO_SCORE - 1))]
    everything = anchors.withColumn("ranges", F.array(F.struct(*limits)))
    positives = ranked(search_trees(planted, everything, roots, width, n_positives, True), ["anchor_id"], n_positives)
    share = lambda percent: floor_div(F.col("score") * percent, 100)
    ranges = positives.select(
        "anchor_id", F.struct(
            F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
            (-share(-low_percent)).alias("low"), share(high_percent).alias("high"),
        ).alias("_range"),
    ).where("_range.low <= _range.high").groupBy("anchor_id").agg(F.sort_array(F.collect_list("_range")).alias("ranges"))
    wanted = checkpointed(anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    negatives = ranked(search_trees(planted, wanted, roots, width, n_negatives, False), ["anchor_id", "positive_id"], n_negatives)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
