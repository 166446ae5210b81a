"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from surgecast.llm import similarity
from surgecast.llm.counting import restored, small_keys
from surgecast.llm.graph import components


def sets(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def expected(docs, size, share):
    own = {k: sets(t, size) for k, t in docs}
    root = {k: k for k in own}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(own)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            both = len(own[a] & own[b])
            if own[a] and own[b] and share[1] * both >= share[0] * (len(own[a]) + len(own[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(own[k]), find(k)) for k in own}


def corpus(rng):
    vocabulary = [f"w{i}" for i in range(300)]
    docs = []
    for _ in range(30):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            for _ in range(rng.randrange(0, 4)):
                base = base[:]
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            docs.append(" ".join(base).title() if rng.random() < 0.3 else "  ".join(base))
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    docs += [passage + " " + " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 30))) for _ in range(40)]
    docs += [None, "", " ", "one", "ONE", "one two", docs[0], docs[0]]
    order = list(range(len(docs)))
    rng.shuffle(order)
    return [(k, d) for k, d in zip(order, docs, strict=True)]


@pytest.mark.parametrize(("region", "small"), [(4_000_000, 64), (400, 4)])
def test_equals_all_pairs(spark, monkeypatch, region, small):
    monkeypatch.setattr(similarity, "REGION", region)
    monkeypatch.setattr(similarity, "SMALL", small)
    docs = corpus(random.Random(6))
    frame = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, n int")
    for size, share in ((4, (85, 100)), (5, (80, 100))):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(frame, size, share).collect()}
        assert got == expected(docs, size, share)


def test_regions_of_pivots(monkeypatch):
    monkeypatch.setattr(similarity, "SMALL", 4)
    docs = corpus(random.Random(7))
    names = {}
    own = [np.unique([names.setdefault(s, len(names)) for s in sets(t, 4)]) for _, t in docs if sets(t, 4)]
    region = similarity.Region(own, (85, 100))
    region.join(np.arange(len(own)))
    roots = expected([(i, t) for i, (_, t) in enumerate([d for d in docs if sets(d[1], 4)])], 4, (85, 100))
    assert {i: int(r) for i, r in enumerate(region.root)} == {i: r for i, (_, r) in roots.items()}


def test_empty_and_chains(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity.near_duplicates(empty).count() == 0
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(1, 51)} | {(100, 99)}


def test_counting_takes_little_memory():
    """A worker counts far more shingles than it holds, and none is lost."""
    texts = (pa.array([" ".join(map(str, range(k, k + 50_000)))] * 2) for k in range(0, 2_000_000, 50_000))
    total = {}
    tracemalloc.start()
    try:
        for row in similarity.count_shingles((pa.record_batch([t], ["text"]) for t in texts), 5, 4):
            for part, keys, counts in zip(*(c.to_pylist() for c in row.columns), strict=True):
                number = restored(counts, np.uint8)
                assert len(small_keys(keys, np.uint64)) == len(number)
                total[part] = total.get(part, 0) + int(number.sum())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(total) == [0, 1, 2, 3] and sum(total.values()) == 2 * 40 * 49_996
    assert peak < 80_000_000, peak
