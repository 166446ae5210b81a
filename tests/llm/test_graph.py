"""Components against a plain walk, and how they are found."""

from __future__ import annotations

import random

from surgecast.llm.graph import components


def test_components_without_joins(spark, monkeypatch):
    """A join of small tables is a broadcast, which the driver has to hold in every round."""
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(7, 7), (101, 100)]
    root = {n: n for p in pairs for n in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    edges = spark.createDataFrame(pairs, "a long, b long")
    monkeypatch.delattr(type(edges), "join")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {n: r for n, r in root.items() if n != r}
