"""Scores against the model written out for single words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from surgecast.llm.counting import Lookup, add_up, indexed, restored, squeezed
from surgecast.llm.perplexity import KneserNey, Runs, discounts, gathered_up, scattered, write_keys
from surgecast.llm.storage import ArrayFolder


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]


def direct(train, texts):
    """Probabilities by dictionaries."""
    words, pairs = Counter(), Counter()
    for t in train:
        own = tokens(t)
        words.update(own)
        pairs.update(zip(["<s>", *own], own))
    total, after, before = Counter(), defaultdict(list), Counter()
    for (a, b), n in pairs.items():
        total[a] += n
        after[a].append(n)
        before[b] += 1
    of = lambda values: np.array([sum(v == k for v in values) for k in (1, 2, 3, 4)])
    off, low = discounts(of(pairs.values())), discounts(of(before.values()))
    wide = sum(before.values())
    even = sum(low[min(v, 3)] for v in before.values()) / max(wide, 1) / (len(words) + 1) if wide else 1 / (len(words) + 1)
    out = []
    for t in texts:
        own, base, score = tokens(t), 0, 0
        for a, b in zip(["<s>", *own], own):
            p = max(before[b] - low[min(before[b], 3)], 0) / max(wide, 1) + even
            if total[a]:
                p = max(pairs[a, b] - off[min(pairs[a, b], 3)], 0) / total[a] + sum(off[min(n, 3)] for n in after[a]) / total[a] * p
            score += math.log10(p)
            base += math.log10((words[b] + 1) / (sum(words.values()) + len(words) + 1))
        out.append((len(own), sum(words[b] > 0 for b in own), base, score))
    return out


@pytest.mark.parametrize("parts", [1, 5])
def test_equals_dictionaries(spark, parts):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice(["a", "B", "c", "é", f"w{int(rng.paretovariate(0.6))}"]) for _ in range(rng.randrange(0, 40)))
    train = [text() for _ in range(300)] + [None, "", "a b " * 400]
    other = [text() for _ in range(50)] + [None, "", "never seen words", "A  b\n"]
    frame = lambda texts: spark.createDataFrame([(i, 0.0, t) for i, t in enumerate(texts)], "doc_id long, score double, text string")
    model = KneserNey(frame(train).repartition(3), parts=parts)
    rows = {r.doc_id: tuple(r)[1:] for r in model.score(frame(other)).collect()}
    for i, expected in enumerate(direct(train, other)):
        assert rows[i] == pytest.approx(expected)
    assert (model.tokens, model.distinct) == (sum(len(tokens(t)) for t in train), len({w for t in train for w in tokens(t)}))


def test_probabilities_sum_to_one(spark):
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = KneserNey(frame(["a b c a b", "b a", "c c c"]))
    # After a word that was never seen, the next token is drawn from all words, the end and one unknown word.
    score = {r.doc_id: r.score for r in model.score(frame(["new a", "new b", "new c", "new other", "new"])).collect()}
    end = model.score(frame([""])).first().score
    assert end < 0
    after = lambda text: direct(["a b c a b", "b a", "c c c"], [text])[0][3]
    assert all(score[i] == pytest.approx(after(t)) for i, t in enumerate(["new a", "new b", "new c", "new other", "new"]))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in KneserNey(docs.limit(0)).score(docs).collect()}
    assert rows == {1: (3, 0, 0.0, 0.0), 2: (1, 0, 0.0, 0.0)}
    assert KneserNey(docs).score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [2, 7, 40, 64])
def test_scattered_numbers_come_back(bits):
    x = np.unique(np.random.default_rng(1).integers(0, (1 << bits) - 1, 1000, dtype=np.uint64, endpoint=True))
    there = scattered(x, bits)
    assert (gathered_up(there, bits) == x).all() and len(np.unique(there)) == len(x) and int(there.max()) < 1 << bits


def by_triples(train, texts):
    """Log10 probabilities of a model of three words in a row, by dictionaries."""
    runs = lambda t, n: list(zip(*[["<s>", "<s>", *tokens(t)][i:] for i in range(3 - n, 3)]))
    triples = Counter(g for t in train for g in runs(t, 3))
    pairs = Counter(g[1:] for g in triples)
    words = Counter(g[1:] for g in pairs)
    levels = [words, pairs, triples]
    off = [discounts(np.array([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])) for c in levels]
    after = [defaultdict(list) for _ in levels]
    for level, c in zip(after, levels):
        for g, n in c.items():
            level[g[:-1]].append(n)
    distinct = len({w for t in train for w in tokens(t)})

    def chance(g):
        k = len(g) - 1
        seen = after[k][g[:-1]]
        lower = chance(g[1:]) if k else 1 / (distinct + 1)
        return max(levels[k][g] - off[k][min(levels[k][g], 3)], 0) / sum(seen) + sum(off[k][min(n, 3)] for n in seen) / sum(seen) * lower if seen else lower

    return [sum(math.log10(chance(g)) for g in runs(t, 3)) for t in texts]


@pytest.mark.parametrize("parts", [1, 5])
def test_three_words_in_a_row(spark, parts):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choice(["a", "b", "c", f"w{int(rng.paretovariate(0.6))}"]) for _ in range(rng.randrange(0, 40)))
    train = [text() for _ in range(300)] + [None, "", "a b " * 400]
    other = [text() for _ in range(50)] + [None, "", "never seen words", "a never b a"]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in KneserNey(frame(train).repartition(3), parts=parts, order=3).score(frame(other)).collect()}
    assert [rows[i] for i in range(len(other))] == pytest.approx(by_triples(train, other))
    nothing = KneserNey(frame(train).limit(0), parts=parts, order=3).score(frame(other))
    assert {r.score for r in nothing.collect()} == {0.0}


def test_a_search_looks_at_few_keys(tmp_path):
    folder = ArrayFolder(f"file://{tmp_path}")
    words = Lookup(folder, "run1", [1 << 18])
    unused = np.uint64(64 - 2 * 19)
    every = np.unique(np.random.default_rng(2).integers(0, 1 << 38, 100_000, dtype=np.uint64)) << unused
    key, other = every[::2], every[1::2]
    write_keys(folder, 2, 0, key, words)
    runs = Runs(folder, 2, [len(key)], words)
    *_, starts = runs.stored(0)
    assert np.diff(starts.astype(int)).max() <= 100
    assert (runs.keys(0) == key).all()
    assert (runs.find(key) == np.arange(len(key))).all() and (runs.find(other) == -1).all()


def test_sorted_helpers_equal_plain_ones():
    rng = np.random.default_rng(3)
    # The last values differ only in bits that make room for positions.
    for values in (rng.integers(0, 1 << 63, 1000, dtype=np.uint64)[rng.integers(0, 300, 1000)], np.zeros(0, np.uint64), np.array([7, 5, 7, 6, 5], np.uint64)):
        for got, expected in zip(indexed(values), np.unique(values, return_inverse=True), strict=True):
            assert (got == expected).all() and len(got) == len(expected)
        assert (restored(squeezed(values), np.uint64) == values).all()
    keys, counts = rng.integers(0, 50, (3, 40), dtype=np.uint64), rng.integers(1, 4, (3, 40))
    sums = Counter()
    for k, c in zip(keys.ravel().tolist(), counts.ravel().tolist()):
        sums[k] += c
    key, count = add_up(list(keys), list(counts))
    assert list(zip(key.tolist(), count.tolist())) == sorted(sums.items())
