"""Benchmark overlap against a direct count of shared spans."""

from __future__ import annotations

import random
import re

from surgecast.llm.decontamination import shared_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, span=13):
    out = {}
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            theirs = words(passage)
            size = min(span, len(theirs))
            spans = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if size and tuple(own[i:i + size]) in spans:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        out[key] = (len(own), len(hit), sorted(found))
    return out


def test_equals_direct_count(spark):
    rng = random.Random(5)
    vocabulary = ["Alpha", "béta", "C3", "delta", "Él", "foo", "bar", "x", "Y", "zed"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 12, 7, 3, 0, 60])] + [(8, None), (9, "... !!"), (1, text(20)), (10, "Lone")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(80)]
    for i in range(80, 140):
        passage = words(rng.choice(items)[1])
        cut = rng.randrange(0, 3)
        docs.append((i, f"{text(rng.randrange(30))}; {'-'.join(passage[cut:])} {text(rng.randrange(30))}"))
    docs += [(200, None), (201, ""), (202, "?!"), (203, items[0][1] * 50)]
    frame = spark.createDataFrame([(k, t, "extra") for k, t in docs], "doc_id long, text string, span string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for span in (13, 5):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in shared_words(frame, bench, span).collect()}
        assert got == expected(docs, items, span)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in shared_words(docs, bench).collect()] == [(1, 3, 0, [])]
    items = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    assert shared_words(docs.limit(0), items).count() == 0
    assert shared_words(docs.union(docs), items).collect()[0].n_hit == 3
