"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when their sets of five-word shingles overlap
enough.  Each set is summarised by a signature of MinHash symbols.  The
signature is cut into chunks, so that two signatures within the distance
limit must agree on some chunk but for one symbol.  Listing each chunk once
for every symbol left out therefore brings every such pair together under a
shared key.  Within a key, signatures are compared directly.

Documents joined by close signatures form clusters, and only within those
are links confirmed, on the full sets.  Neither step emits all pairs: each
gives as many edges as components need.  Large keys and clusters are cut into
blocks, which meet with one member of the whole group first, and with other
blocks only where that leaves members unconnected.  Documents with equal sets
are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import Words, map_texts, mix, read_documents, words_of
from tessera.operators.components import connected_components, join_summary
from tessera.operators.proximity import size_checked_broadcast
from tessera.session import checkpointed

SHINGLE_WORDS = 5
#: Link where 100 * intersection >= this * union.
MIN_PERCENT = 85
#: Sizes of signature to choose from, and the fewest symbols of a chunk, the best first.
SIGNATURE_SIZES = (48, 96, 144, 192)
CHUNK_SIZES = (4, 3, 2)
#: Largest chance to miss a pair that is just at the link threshold.
MISS_CHANCE = 3e-5
#: Sizes of a block: signatures under one key, shingles of one cluster.
BLOCK_SIGNATURES = 1_000
BLOCK_SHINGLES = 200_000
#: Text summarised at once; hashing its words takes about 70 times as much memory.
SLICE_BYTES = 2 << 20

SETS = "doc_id long, n_shingles long, set_id binary, signature binary"

_random = np.random.default_rng(85)
_FLIPS = _random.integers(0, 1 << 63, SIGNATURE_SIZES[-1], dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, SIGNATURE_SIZES[-1], dtype=np.uint64) | np.uint64(1)


class Scheme(NamedTuple):
    """How signatures are made and compared for a link threshold."""

    symbols: int
    chunks: int

    @property
    def max_distance(self) -> int:
        """Largest number of differing symbols.  One symbol may differ in each
        chunk, and this is the most that leaves some chunk with one at most."""
        return min(2 * self.chunks - 1, self.symbols)

    def miss_chance(self, min_percent: int) -> float:
        """The chance that a pair just at the threshold differs by more."""
        same, n = min_percent / 100, self.symbols
        return sum(math.comb(n, k) * (1 - same) ** k * same ** (n - k) for k in range(self.max_distance + 1, n + 1))


@lru_cache
def scheme_for(min_percent: int) -> Scheme:
    """The fewest chunks that find pairs at the threshold almost surely.

    Long chunks bring few strangers together and short signatures are cheap,
    so a lower threshold first gets longer signatures, then shorter chunks.
    """
    for size in CHUNK_SIZES:
        for symbols in SIGNATURE_SIZES:
            for chunks in range(1, symbols // size + 1):
                if Scheme(symbols, chunks).miss_chance(min_percent) <= MISS_CHANCE:
                    return Scheme(symbols, chunks)
    raise ValueError(f"no signature finds pairs that overlap by {min_percent}%")


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and where each
    text's begin.  A text with fewer than five words has one shingle, all of
    its words; one without words has none."""
    n, counts = len(words.starts), np.diff(words.bounds)
    owner = words.owners()
    left = np.repeat(words.bounds[1:], counts) - np.arange(n)  # words from here to the end of the text
    hashes = np.zeros(n, dtype=np.uint64)
    for ahead in range(SHINGLE_WORDS):
        there = np.concatenate((words.hashes[ahead:], np.zeros(min(ahead, n), dtype=np.uint64)))
        hashes = mix(hashes * np.uint64(3) + np.where(left > ahead, there, np.uint64(ahead)))
    first = np.arange(n) == np.repeat(words.bounds[:-1], counts)
    use = (left >= SHINGLE_WORDS) | (first & (np.repeat(counts, counts) < SHINGLE_WORDS))
    hashes, owner = hashes[use], owner[use]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each set, as two sums."""
    sums = [np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes ^ np.uint64(k)), dtype=np.uint64))) for k in (1, 2)]
    return np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def summarise_sets(docs: DataFrame, symbols: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature) of every whole text."""

    def run(part):
        hashes, bounds = shingle_sets(words_of(part.column("text")))
        sizes = np.diff(bounds)
        signatures = np.zeros((len(sizes), symbols), dtype=np.uint16)
        some = sizes > 0
        if some.any():
            for k in range(symbols):
                signatures[some, k] = mix(np.minimum.reduceat((hashes ^ _FLIPS[k]) * _FACTORS[k], bounds[:-1][some]))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), _binary(_set_ids(hashes, bounds)), _binary(signatures)],
            ["doc_id", "n_shingles", "set_id", "signature"],
        )

    return map_texts(docs, run, SETS, SLICE_BYTES)


def chunk_keys(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """(key, set_id): each chunk of a signature with each one symbol left out."""
    chunks = np.array_split(np.arange(scheme.symbols), scheme.chunks)

    def run(batches):
        for batch in batches:
            symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, scheme.symbols)
            codes = mix(symbols.astype(np.uint64) + (np.arange(scheme.symbols, dtype=np.uint64) << np.uint64(16)))
            for chunk in chunks:
                whole = codes[:, chunk].sum(axis=1, dtype=np.uint64)
                for left_out in chunk:
                    keys = mix(whole - codes[:, left_out] + np.uint64(left_out)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("set_id")], ["key", "set_id"])

    return sets.select("set_id", "signature").mapInArrow(run, "key long, set_id binary")


def connect_members(members: DataFrame, group: str, connect: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges (src, dst) that connect all linked members of each group.

    ``members``: the group, set_id, _blocks (how many tasks the group is dealt
    to) and what ``connect`` needs.  That takes rows with ``meeting`` and gives,
    for all that can be reached from each other in a meeting, edges from the
    smallest set_id to the others.

    The blocks of a large group first meet with its hub alone, the member with the
    smallest set_id.  Near copies are mostly linked with it.  Only members that
    aren't then meet with all other blocks, so the work grows with the group and
    not with its square.
    """
    members = checkpointed(members.withColumn("_block", F.expr("int(pmod(xxhash64(set_id, 5), _blocks))")))
    large = members.where("_blocks > 1")
    hubs = checkpointed(large.groupBy(group).agg(F.min_by(F.struct(*large.columns), "set_id").alias("_hub")).select("_hub.*"))
    guests = hubs.withColumn("_own", F.col("_block")).withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    first = members.unionByName(guests.where("_block != _own").drop("_own"))
    edges = checkpointed(connect(first.withColumn("meeting", F.xxhash64(group, "_block")).drop("_blocks", "_block")))

    reached = edges.join(size_checked_broadcast(hubs.select(F.col("set_id").alias("src")).distinct()), "src", "left_semi")
    hub_of = join_summary(large, hubs.select(group, F.col("set_id").alias("_hub")), group).where("set_id != _hub")
    left = checkpointed(hub_of.join(reached.toDF("_hub", "set_id"), ["_hub", "set_id"], "left_anti").drop("_hub"))
    if left.isEmpty():
        return edges
    widths = left.groupBy(group).agg(F.count("*").alias("_left")).join(large.groupBy(group).agg(F.count("*").alias("_all")), group)
    n_parts = F.ceil(F.col("_left") * F.col("_blocks") / F.col("_all")).cast("int")  # as many members in each as in a block
    part = F.expr("int(pmod(xxhash64(set_id, 6), _parts))")
    everyone = join_summary(large, widths, group).withColumn("_part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop("_left", "_all")
    visitors = join_summary(left, widths, group).withColumn("_parts", n_parts).withColumn("_part", part).withColumn("_own", F.col("_block"))
    visitors = visitors.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).where("_block != _own")
    second = everyone.unionByName(visitors.drop("_left", "_all", "_parts", "_own"))
    return edges.unionByName(connect(second.withColumn("meeting", F.xxhash64(group, "_block", "_part")).drop("_blocks", "_block", "_part")))


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by meeting as tables of complete meetings, with their bounds."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        ids = waiting.column("meeting").to_numpy()
        last = int(np.searchsorted(ids == ids[-1], True))  # the last one may go on in the next batch
        if last:
            yield waiting.slice(0, last), np.concatenate(([0], np.flatnonzero(ids[1:last] != ids[:last - 1]) + 1, [last]))
            waiting = waiting.slice(last)
    if waiting is not None and waiting.num_rows:
        yield waiting, np.array([0, *np.flatnonzero(np.diff(waiting.column("meeting").to_numpy())) + 1, waiting.num_rows])


def stars(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect all of ``n`` nodes that can be reached from each other,
    from the first of them to the others.

    ``linked(i, others)`` tells which of ``others`` node ``i`` is linked with;
    it is only asked about nodes not reached so far.
    """
    edges, rest = [], np.arange(n)
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        frontier = [first]
        while frontier and len(rest):
            hit = linked(frontier.pop(), rest)
            edges += [(first, int(j)) for j in rest[hit]]
            frontier += rest[hit].tolist()
            rest = rest[~hit]
    return edges


def _edges(ids: list[bytes], edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[i] for i, _ in edges], pa.binary()), pa.array([ids[j] for _, j in edges], pa.binary())], ["src", "dst"]
    )


def close_signatures(sets: DataFrame, scheme: Scheme) -> DataFrame:
    """Edges (src, dst) that connect all sets whose signatures differ by at
    most the scheme's distance, directly or through others."""
    keys = checkpointed(chunk_keys(sets, scheme))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who")).where("n > 1")
    once = shared.groupBy("n", "who").agg(F.min("key").alias("key"))  # near copies share many keys
    members = join_summary(keys, once.select("key", "n"), "key")

    def run(batches):
        for table, bounds in whole_meetings(batches):
            ids = table.column("set_id").to_pylist()
            symbols = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, scheme.symbols)
            starts, sizes = bounds[:-1], np.diff(bounds)
            two = starts[sizes == 2]
            two = two[(symbols[two] != symbols[two + 1]).sum(axis=1) <= scheme.max_distance]
            edges = [(int(i), int(i) + 1) for i in two]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = symbols[start:start + size]
                near = lambda i, others: (own[others] != own[i]).sum(axis=1) <= scheme.max_distance
                edges += [(start + i, start + j) for i, j in stars(size, near)]
            yield _edges(ids, edges)

    def connect(met):
        signed = met.select("meeting", "set_id").join(sets.select("set_id", "signature"), "set_id").select("meeting", "set_id", "signature")
        return signed.repartition("meeting").sortWithinPartitions("meeting", "set_id").mapInArrow(run, "src binary, dst binary")

    return connect_members(members.withColumn("_blocks", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int")), "key", connect)


def confirmed_links(docs: DataFrame, clusters: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Edges (src, dst) that connect the sets of each cluster which overlap
    enough, directly or through others.

    ``clusters``: set_id, cluster, n_shingles and doc_id, a document that has the set.
    """
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("_total"))
    sized = join_summary(clusters, sizes, "cluster")
    sized = sized.select("cluster", "set_id", "doc_id", F.ceil(F.greatest(F.col("_total"), F.lit(1)) / BLOCK_SHINGLES).cast("int").alias("_blocks"))

    def run(batches):
        for table, bounds in whole_meetings(batches):
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(start, stop - start)
                hashes, ends = shingle_sets(words_of(part.column("text").combine_chunks()))
                right = [own.tobytes() == i for own, i in zip(_set_ids(hashes, ends), part.column("set_id").to_pylist())]
                if not all(right):  # rows that share a doc_id but have other texts
                    part = part.filter(pa.array(right))
                    hashes, ends = shingle_sets(words_of(part.column("text").combine_chunks()))
                ids = part.column("set_id").to_pylist()
                counts = np.diff(ends)
                numbers = np.unique(hashes, return_inverse=True)[1]
                marked = np.zeros(len(hashes) + 1, dtype=np.int64)

                def overlap(i, others):
                    marked[:] = 0
                    marked[numbers[ends[i]:ends[i + 1]]] = 1
                    sums = np.concatenate(([0], np.cumsum(marked[numbers])))
                    common = sums[ends[others + 1]] - sums[ends[others]]
                    return 100 * common >= min_percent * (counts[i] + counts[others] - common)

                yield _edges(ids, stars(len(ids), overlap))

    def connect(met):
        wanted = size_checked_broadcast(met.select("doc_id", "set_id", "meeting"))  # so that other texts mostly stay where they are
        texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("meeting", "set_id", "text")
        return texts.repartition("meeting").sortWithinPartitions("meeting", "set_id").mapInArrow(run, "src binary, dst binary")

    return connect_members(sized, "cluster", connect)


def near_duplicate_components(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links,
    and ``kept`` marks the row that has it.  A text without words is linked
    with nothing.  Rows that repeat a doc_id are documents of their own, of
    which the component's smallest id may mark several; a null doc_id is
    never a component's id unless all of its rows have none.
    """
    scheme = scheme_for(min_percent)
    sets = checkpointed(summarise_sets(docs, scheme.symbols))
    nodes = checkpointed(sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    ))
    clusters = connected_components(close_signatures(nodes, scheme)).select(F.col("vertex").alias("set_id"), F.col("component").alias("cluster"))
    links = confirmed_links(docs, nodes.drop("signature").join(clusters, "set_id"), min_percent)
    linked = connected_components(links).select(F.col("vertex").alias("set_id"), F.col("component").alias("_component"))
    labelled = nodes.select("set_id", "doc_id").join(linked, "set_id", "left").withColumn("_component", F.coalesce("_component", "set_id"))
    smallest = labelled.groupBy("_component").agg(F.min("doc_id").alias("component_id"))
    by_set = labelled.join(smallest, "_component").select("set_id", "component_id")
    some = F.col("n_shingles") > 0
    return join_summary(sets, by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(some, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest doc_id.

    Exact repeats of a row that stays are dropped; a row that repeats its
    doc_id with another text stays with it.
    """
    kept = near_duplicate_components(docs, min_percent).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_documents(spark, data_dir))
