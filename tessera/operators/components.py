"""Connected components of an edge list, with alternating star contractions.

Each round runs a *large-star* step (every node links its larger
neighbours to the smallest node of its neighbourhood) and a *small-star*
step (every node links itself and its smaller neighbours to the smallest
of them).  Both are a group-by and a join, and the rounds needed grow
with the logarithm of the component size (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014).  When the edge set stops
changing it is a set of stars whose centre is each component's smallest
node.

Before and after every round each task replaces its own edges by stars, with
a union-find.  That leaves fewer edges and shorter paths, and as soon as one
task can hold all edges that are left, it finishes the job.

Vertex ids may be numbers, strings or binary.  Edges are checkpointed every
round in the shared checkpoint folder, so the lineage stays short and a lost
executor only recomputes one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

#: So many edges are few enough for one task, with its union-find in memory.
EDGES_PER_TASK = 250_000


def _orient(edges: DataFrame) -> DataFrame:
    """Edges as (src, dst) with src > dst, no self loops, no duplicates."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def join_summary(rows: DataFrame, summary: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``summary``, an aggregate grouped by ``key``.

    The join compares structs, so Spark shuffles both sides for it instead of
    reusing the aggregate's partitions.  Only such a join is split where one
    key has very many rows.
    """
    other = summary.select(F.struct(key).alias("_key"), *(c for c in summary.columns if c != key))
    return rows.join(other, F.struct(F.col(key)) == F.col("_key"), how).drop("_key")


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest ``dst`` of each ``src``."""
    return join_summary(edges, edges.groupBy("src").agg(F.min("dst").alias("m")), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = _with_smallest(both).where(F.col("dst") > F.col("src"))
    return _orient(linked.select(F.col("dst").alias("src"), F.least("m", "src").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are (big, small): each node's smaller neighbours are its dst values
    links = F.array(F.struct(F.col("dst").alias("src"), F.col("m").alias("dst")), F.struct("src", F.col("m").alias("dst")))
    return _orient(_with_smallest(edges).select(F.inline(links)))


def _contents(edges: DataFrame) -> tuple:
    """Two numbers that tell one set of edges from another."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _local_stars(edges: DataFrame) -> DataFrame:
    """The edges of each task replaced by fewer that connect the same vertices:
    every vertex is linked with the smallest one that it reaches there."""

    def stars(parent: dict, types: pa.Schema) -> pa.RecordBatch:
        links = [(v, root) for v in parent if (root := root_of(parent, v)) != v]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in links], types.field(i).type) for i in (0, 1)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}
        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = root_of(parent, a), root_of(parent, b)
                parent[max(a, b)] = min(a, b)
            if len(parent) > 2 * EDGES_PER_TASK:
                yield stars(parent, batch.schema)
                parent = {}
        if parent:
            yield stars(parent, batch.schema)

    linked = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return linked.mapInArrow(run, linked.schema)


def root_of(parent: dict, vertex):
    """The smallest vertex known to be connected with ``vertex``; halves the path to it."""
    parent.setdefault(vertex, vertex)
    while parent[vertex] != vertex:
        parent[vertex] = parent[parent[vertex]]
        vertex = parent[vertex]
    return vertex


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component): every vertex of ``edges`` (columns src, dst) with
    the smallest vertex of its component.  Runs until nothing changes."""
    current, before = checkpointed(_local_stars(edges)), None
    while (contents := _contents(current)) != before:
        if contents[0] <= EDGES_PER_TASK:
            current = checkpointed(_local_stars(current.coalesce(1)))
            break
        current, before = checkpointed(_local_stars(_small_star(_large_star(current)))), contents
    roots = current.select(F.col("dst").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    members = current.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    return members.unionByName(roots)


def star_edges(memberships: DataFrame, group: list[str], member: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    Connects each group without emitting all pairs within it: a group of n
    members gives n - 1 edges.
    """
    first = memberships.groupBy(*group).agg(F.min(member).alias("_min"))
    return memberships.join(first, group).where(F.col(member) != F.col("_min")).select(
        F.col(member).alias("src"), F.col("_min").alias("dst")
    )
