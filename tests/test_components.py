"""Connected components against a union-find on made-up graphs."""

import random

import pytest

from tessera.operators import components
from tessera.operators.components import connected_components, star_edges
from tessera.session import checkpointed


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


@pytest.mark.parametrize("edges_per_task", [components.EDGES_PER_TASK, 20])
def test_chains_stars_and_cycles(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(200)]  # a long chain
    edges += [(1000, 1000 + k) for k in range(1, 50)]  # a star
    edges += [(2000 + i, 2000 + (i + 1) % 30) for i in range(30)]  # a cycle
    edges += [(rnd.randrange(3000, 3400), rnd.randrange(3000, 3400)) for _ in range(300)]
    edges += [(5, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    want = union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_a_long_chain_takes_few_checkpoints(spark, monkeypatch):
    made = []
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    monkeypatch.setattr(components, "checkpointed", lambda df: made.append(df) or checkpointed(df))
    chain = spark.range(0, 3000, 1, 6).selectExpr("id AS src", "id + 1 AS dst")
    assert connected_components(chain).where("component != 0").count() == 0
    assert len(made) <= 4


def test_string_vertices_and_star_edges(spark):
    members = [("s1", "b"), ("s1", "a"), ("s1", "c"), ("s2", "c"), ("s2", "d"), ("s3", "x"), ("s3", "y"), ("s4", "lonely")]
    df = spark.createDataFrame(members, "slot string, device string")
    edges = star_edges(df, ["slot"], "device")
    assert edges.count() == 4  # a group of n members gives n - 1 edges
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}
