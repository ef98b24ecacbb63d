"""Merkle proofs, hard negatives and common lines, against plain versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, line_dedup, merkle_manifest

RECORD = "doc_id long, source string, lang string, n_chars int, text string, received string, run int, level string"


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(nodes):
    """The root of the tree over ``nodes``, and each one's siblings on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 8
            proofs[i] += [n for j, n in enumerate(nodes[first:first + 8], first) if j != place]
            at[i] = place // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("run_leaves", [merkle_manifest.RUN_LEAVES, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, run_leaves):
    monkeypatch.setattr(merkle_manifest, "RUN_LEAVES", run_leaves)
    rnd, rows = random.Random(run_leaves), []
    for lang, n in (("en", 150), ("de", 65), ("é", 9), ("fr", 1), (None, 8), ("", 2)):
        for _ in range(n):  # made-up records, some of which arrive altered
            text = rnd.choice([None, "", "Some text", "é" * rnd.randrange(9), f"Text {len(rows)}"])
            received = text.upper() if text and rnd.random() < 0.3 else text
            rows.append((1000 - len(rows), rnd.choice([None, "web"]), lang, None if text is None else len(text), text, received, 1, "x"))
    table = spark.createDataFrame(rows, RECORD)
    got = {r.doc_id: r for r in merkle_manifest.prove_documents(table, "received", with_proofs=True).collect()}
    assert len(got) == len(rows)
    languages = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in languages:
        own = sorted(r for r in rows if r[2] == lang)
        trees[lang] = own, *plain_proofs([record(r[0], r[1], r[2], r[3], r[4]) for r in own])
    root, above = plain_proofs([trees[lang][1] for lang in languages])
    for lang, upper in zip(languages, above):
        own, subroot, proofs = trees[lang]
        for r, proof in zip(own, proofs):
            found = got[r[0]]
            assert (found.leaf, found.subroot, found.root) == (record(*r[:5]), subroot, root)
            assert "".join(found.proof) == "".join(proof + upper)
            assert found.proof_sha256 == digest(*proof, *upper)
            assert found.verified == (r[4] == r[5]) == (found.folded_root == root)


def test_proofs_of_odd_documents(spark, odd_documents, no_documents):
    docs = odd_documents.withColumn("n_chars", F.length("text"))
    got = merkle_manifest.prove_documents(docs).collect()
    assert len(got) == docs.count() and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert merkle_manifest.prove_documents(no_documents.withColumn("n_chars", F.lit(0))).count() == 0
    one = merkle_manifest.prove_documents(docs.where("doc_id = 4")).first()
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == digest()


def plain_negatives(rows, every):
    rows = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own == label) for i, own, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(6, 12))
    rows = [(i, int(rnd.integers(4)), (centres[i % 6] + 0.4 * rnd.normal(size=12)).round(1).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(300)]  # one vector very often
    rows += [(2000, None, rows[1][2]), (2050, 1, None), (2100, 1, [1.0, None]), (2150, 1, [float("nan")] * 12), (2200, 2, [float("inf")] * 12),
             (2250, 2, [0.0] * 12), (2300, 3, [1e5] * 12), (2350, 1, []), (2400, 9, [0.5] * 3)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, embedding array<double>, tree int")
    want = plain_negatives(rows, 50)
    assert want
    for leaf, fan_out in ((256, 16), (8, 3)):
        monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf)
        monkeypatch.setattr(hard_negatives, "FAN_OUT", fan_out)
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0
    doubled = table.where("vec_id < 60").union(table.where("vec_id < 60"))
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(doubled, F.col("vec_id") % 50 == 0).collect())) == plain_negatives(rows[:60], 50)


def test_anchors_reach_every_tree_when_partitions_stay_apart(spark):
    rnd = np.random.default_rng(8)
    rows = [(i, int(rnd.integers(5)), rnd.normal(size=6).round(2).tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == plain_negatives(rows, 50)


def test_a_search_skips_most_boxes_of_clustered_vectors():
    rnd = np.random.default_rng(1)
    codes = np.concatenate([rnd.integers(-5, 5, (2000, 6)) + rnd.integers(-200, 200, 6) for _ in range(40)])
    tree = hard_negatives.PackedTree(np.arange(len(codes)), codes, 250)
    scanned = []

    class Counting(hard_negatives.Best):
        def add(self, scores, ids):
            scanned.append(len(ids))
            super().add(scores, ids)

    best = Counting(np.array([-10**9]), np.array([10**9]), 5)
    tree.search(codes[7].astype(tree.codes.dtype), best)
    scores = codes @ codes[7]
    assert best.rows[0] == sorted(zip((-scores).tolist(), range(len(codes))))[:5]
    assert sum(scanned) < len(codes) / 10


def plain_common_lines(texts, min_documents, min_chars):
    blanks = " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blanks))
    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or counts[key(line)] < min_documents]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("min_documents, min_chars", [(10, 1), (3, 1), (3, 9)])
def test_common_lines_equal_a_plain_count(spark, odd_documents, no_documents, min_documents, min_chars):
    rnd = random.Random(min_documents)
    lines = ["Home | News", " home | NEWS\t", "É", "é", "", "  ", "\r", "a line of its own", "x", "\xa0x", "Seen twice\r"]
    texts = ["\n".join(rnd.choice(lines) + (str(rnd.randrange(9)) if rnd.random() < 0.3 else "") for _ in range(rnd.randrange(8))) for _ in range(60)]
    texts += ["Home | News\n" * 4000 + "last", "\n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    got = line_dedup.drop_common_lines(docs, min_documents, min_chars)
    want = plain_common_lines([r.text for r in docs.collect()], min_documents, min_chars)
    assert sorted((r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert any(n for _, _, n in want)
    assert line_dedup.drop_common_lines(no_documents).count() == 0
