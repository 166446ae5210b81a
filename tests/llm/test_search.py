"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from surgecast.llm import search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, queries, limit):
    own = {k: Counter(terms_of(t)) for k, t in docs}
    sizes = {k: sum(c.values()) for k, c in own.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in own.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    out = set()
    for name, text in queries:
        scores = {k: sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * sizes[k] * n // total))) for t in terms_of(text) if t in c) for k, c in own.items()}
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:limit]
        out |= {(name, i, k, -s) for i, (s, k) in enumerate(best, 1)}
    return out


def corpus(rng, number):
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "ÜBER", "x1", "A", "a"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [rng.choice(["-", " ", "\n", "."]).join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60))) for _ in range(number)]
    return docs + [None, "", " .-", docs[0], docs[0], docs[0].upper(), "w1 " * 3000]


@pytest.mark.parametrize(("segment", "block", "range_"), [(2000, 4, 8), (4_000_000, 128, 512)])
def test_equals_scores_of_all_documents(spark, monkeypatch, segment, block, range_):
    for name, value in (("SEGMENT", segment), ("BLOCK", block), ("RANGE", range_)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(8)
    texts = corpus(rng, 700)
    docs = [*zip(rng.sample(range(10_000), len(texts)), texts, strict=True)]
    queries = [(i, t) for i, t in enumerate(corpus(rng, 25))] + [(90, "nowhere"), (91, "w0"), (92, "w0 w0 w0 W1")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    found = search.search(search.build_index(frame), spark.createDataFrame(queries, "item_id long, text string"), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(scored(docs, queries, 7))


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 2)
    docs = [(1, "a b"), (2, "b c"), (3, None)]
    frame, empty = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    queries = [("p", "a"), ("q", "c b"), (None, "b"), ("q", "a"), ("r", None)]
    asked = spark.createDataFrame(queries, "item_id string, text string")
    got = search.search(search.build_index(frame), asked).collect()
    assert sorted(map(tuple, got), key=str) == sorted((r for q in queries for r in scored(docs, [q], 20)), key=str)
    assert search.search(search.build_index(empty), asked).count() == 0
    assert search.search(search.build_index(frame), asked.limit(0)).count() == 0


def test_weak_terms_stay_packed(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 16)
    size = 40_000
    common = [np.arange(size), np.ones(size, int)]
    rare = [np.arange(0, size, 1000), np.full(40, 3)]
    terms = np.concatenate([np.full(size, 1), np.full(120, 2)])
    docs = np.concatenate([common[0], np.repeat(rare[0], 3)])
    order = np.argsort(docs, kind="stable")
    lengths = np.bincount(docs)
    _, rows = search.segment_rows(0, np.arange(size), terms[order], lengths)
    norm_of = 75 + 25 * np.arange(10)
    weak, strong = (search.Postings(r["blocks"], r["postings"], r["documents"], norm_of[lengths], norm_of) for r in rows.to_pylist())
    scores, found = search.best_documents([(weak, 1), (strong, 1000)], size, 20)
    assert found.tolist() == list(range(0, 20_000, 1000)) and len({*scores.tolist()}) == 1
    assert weak.ready.mean() < 0.1
