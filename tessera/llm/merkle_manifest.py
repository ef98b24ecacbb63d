"""A Merkle tree over documents, and a check of every document against its root.

A leaf is the digest of one record.  The leaves of a language form a tree in
which every eight nodes in a row have one parent, and the roots of all
languages form the tree above.  Changing any record changes the one root, and
the siblings on a leaf's way up are enough to prove that it belongs.

Proofs are made for many leaves at once.  Each run of neighbouring leaves works
out which nodes it can't derive from its own leaves, which is a few at both of
its ends on every level.  It fetches just these, derives all nodes that its
leaves share, and cuts each leaf's proof out of them.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.proximity import size_checked_broadcast
from tessera.session import checkpointed

#: Children of a node, a power of two.
FAN_OUT = 8
SHIFT = 3
DIGEST_CHARS = 64
#: Leaves whose proofs one task makes together, at most about so many.
RUN_LEAVES = 200_000

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROVED = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value with its length in bytes, or a dash for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def place_leaves(docs: DataFrame, received: str = "text") -> tuple[DataFrame, DataFrame]:
    """All leaves in order, and the runs of leaves that they are dealt to.

    Leaves: doc_id, lang, leaf, received (the digest with the text in the column
    of that name), run and position, which counts from 0 in each language.
    Runs: run, lang, start, size and total, the leaves of the language.  A run
    holds one row for each of its languages.
    """
    others = [F.col(c) for c in FIELDS[:-1]]
    leaves = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang",
        record_digest(*others, F.col("text")).alias("leaf"), record_digest(*others, F.col(received)).alias("received"),
    ))
    order = ["lang", "doc_id", "leaf", "received"]
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), leaves.count() // RUN_LEAVES + 1)
    dealt = checkpointed(
        leaves.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumns({"run": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    language = Window.partitionBy("lang")
    before = F.sum("size").over(language.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = checkpointed(
        dealt.groupBy("run", "lang").agg(F.min("_row").alias("_first"), F.count("*").alias("size"))
        .withColumns({"start": F.coalesce(before, F.lit(0)), "total": F.sum("size").over(language)})
    )
    ends = size_checked_broadcast(runs.select(F.col("run").alias("_run"), F.col("lang").alias("_lang"), "_first", "start", "total"))
    placed = dealt.join(ends, (F.col("run") == F.col("_run")) & F.col("lang").eqNullSafe(F.col("_lang")))
    position = F.col("start") + F.col("_row") - F.col("_first")
    return placed.select("doc_id", "lang", "leaf", "received", "run", position.alias("position"), "total"), runs.drop("_first")


def tree_nodes(leaves: DataFrame, largest: int) -> DataFrame:
    """(lang, level, position, nodes, digest) of every node, leaves at level 0.

    ``nodes`` counts the nodes of the language on that level, and ``largest`` is
    the number of leaves of the largest language.  The node of a level that has
    no other is the language's root.
    """
    level = leaves.select("lang", F.lit(0).alias("level"), "position", F.col("total").alias("nodes"), F.col("leaf").alias("digest"))
    tree, height = level, 0
    while largest > 1:
        largest, height = -(-largest // FAN_OUT), height + 1
        run = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
        parents = level.where("nodes > 1").groupBy("lang", "nodes", F.shiftright("position", SHIFT).alias("_parent")).agg(
            F.sha2(F.array_join(run, ""), 256).alias("digest")
        )
        level = checkpointed(parents.select(
            "lang", F.lit(height).alias("level"), F.col("_parent").alias("position"),
            (F.shiftright(F.col("nodes") - 1, SHIFT) + 1).alias("nodes"), "digest",
        ))
        tree = tree.unionByName(level)
    return tree


def missing_nodes(runs: DataFrame) -> DataFrame:
    """(run, lang, level, position) of the nodes that each run has to fetch.

    On every level a run derives a row of neighbouring nodes.  It lacks those
    that share a parent with the first or the last of them.
    """
    levels = runs.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(63 // SHIFT - 1))))
    up = f"level * {SHIFT}"
    levels = levels.withColumns({
        "_low": F.expr(f"shiftright(start, {up})"), "_high": F.expr(f"shiftright(start + size - 1, {up})"),
        "_nodes": F.expr(f"shiftright(total - 1, {up}) + 1"),
    }).where("_nodes > 1")
    siblings = lambda end: f"transform(sequence(0, {FAN_OUT - 1}), i -> {end} - pmod({end}, {FAN_OUT}) + i)"
    wanted = f"concat(filter({siblings('_low')}, p -> p < _low), filter({siblings('_high')}, p -> p > _high AND p < _nodes))"
    return levels.select("run", "lang", "level", F.explode(F.expr(wanted)).alias("position"))


def shared_rows(own: list[str], start: int, total: int, fetched: dict[tuple[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """Derive the nodes above neighbouring leaves.

    Gives for each level the number of the first parent and, for it and each one
    after it, its children's digests in one text; and the root.
    """
    rows, level, nodes = [], 0, own
    while total > 1:
        stop = start + len(nodes)
        nodes = [
            *(fetched[level, i] for i in range(start - start % FAN_OUT, start)), *nodes,
            *(fetched[level, i] for i in range(stop, min(-(-stop // FAN_OUT) * FAN_OUT, total))),
        ]
        children = ["".join(nodes[i:i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        start, total, level = start // FAN_OUT, -(-total // FAN_OUT), level + 1
        rows.append((start, children))
        nodes = [sha256(c.encode()).hexdigest() for c in children]
    return rows, nodes[0]


def climb(position: int, digest: str, rows: list[tuple[int, list[str]]]) -> tuple[list[str], str]:
    """A node's siblings on each level up to the root, and the root that they give with ``digest``."""
    proof = []
    for first, children in rows:
        parent, child = divmod(position, FAN_OUT)
        run, at = children[parent - first], child * DIGEST_CHARS
        left, right = run[:at], run[at + DIGEST_CHARS:]
        proof.append(left + right)
        digest = sha256((left + digest + right).encode()).hexdigest()
        position = parent
    return proof, digest


def prove_documents(docs: DataFrame, received: str = "text", with_proofs: bool = False) -> DataFrame:
    """Prove every row of ``docs`` (doc_id, source, lang, n_chars, text), and
    check the text that was received for it, in the column of that name.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (from the
    received text and the proof), verified and, if asked for, the proof itself:
    the siblings of each level as one text.  Rows that share a doc_id are leaves of their own, in the order
    of their digests, and a null doc_id comes first.  A null differs from an
    empty text.  Without rows there is no root and the result is empty.  Other
    columns are not read.  One root for each language passes through the driver.
    """
    leaves, runs = place_leaves(docs, received)
    tree = tree_nodes(leaves, runs.agg(F.max("total")).first()[0] or 0)
    subroots = {r.lang: r.digest for r in tree.where("nodes = 1").select("lang", "digest").collect()}
    languages = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = shared_rows([subroots[lang] for lang in languages], 0, len(languages), {}) if languages else None
    shared = docs.sparkSession.sparkContext.broadcast((top, {lang: i for i, lang in enumerate(languages)}))

    missing = missing_nodes(runs)
    wanted = size_checked_broadcast(missing.toDF(*(f"_{c}" for c in missing.columns)))
    same_node = F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("level") == F.col("_level")) & (F.col("position") == F.col("_position"))
    fetched = tree.join(wanted, same_node).select("_run", "_lang", "_level", "_position", "digest").toDF(
        "run", "lang", "level", "position", "digest"
    )

    def prove(own: pa.Table, others: pa.Table) -> pa.Table:
        (top_rows, root), ranks = shared.value
        nodes: dict = {}
        for lang, level, position, digest in zip(*(others.column(c).to_pylist() for c in ("lang", "level", "position", "digest"))):
            nodes.setdefault(lang, {})[level, position] = digest
        parts: dict = {}
        for row in sorted(zip(*(own.column(c).to_pylist() for c in ("position", "lang", "doc_id", "leaf", "received", "total"))), key=lambda r: r[0]):
            parts.setdefault(row[1], []).append(row)
        out = []
        for lang, rows in parts.items():
            below, subroot = shared_rows([r[3] for r in rows], rows[0][0], rows[0][5], nodes.get(lang, {}))
            above, _ = climb(ranks[lang], subroot, top_rows)
            for position, _, doc_id, leaf, seen, _ in rows:
                proof, folded = climb(position, seen, below)
                proof += above
                folded = root if folded == subroot else climb(ranks[lang], folded, top_rows)[1]
                digest = sha256("".join(proof).encode()).hexdigest()
                out.append((doc_id, leaf, subroot, root, digest, folded, folded == root, *([proof] if with_proofs else [])))
        types = [pa.int64(), *[pa.string()] * 5, pa.bool_(), pa.list_(pa.string())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    schema = PROVED + ", proof array<string>" * with_proofs
    names = [field.split()[0] for field in schema.split(", ")]
    return leaves.groupBy("run").cogroup(fetched.groupBy("run")).applyInArrow(prove, schema)
