"""Classifiers on small made-up texts: accuracy on rows that they haven't seen, and odd rows."""

from __future__ import annotations

import random

from surgecast.llm.language import LanguageModel
from surgecast.llm.toxicity import CUT, ToxicityModel

# Invented languages and invented insults.
SYLLABLES = {"aa": ["the", "ing", "ou", "sh"], "bb": ["ß", "sch", "ei", "und"], "cc": ["é", "eau", "que", "le"]}
INSULTS = ["grobnik", "flarn", "zutz"]


def words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)]


def test_language(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(3, 60))), lang, 0.5) for i in range(400)]
    odd = [(1000, None, "aa", 0.0), (1001, "", "bb", 0.0), (1002, "12 !? _", "aa", 0.0), (1003, rows[0][1], None, 0.0), (1004, rows[0][1] * 3000, rows[0][2], 0.0),
           (1005, "\u00bd 12", "aa", 0.0), (1006, "\u2460\u2461 \u2167", "bb", 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = LanguageModel(docs.where("doc_id % 3 <> 1"))
    got = {r.doc_id: r for r in model.predict(docs).collect()}
    assert len(got) == len(rows + odd)
    unseen = [r for r in rows if r[0] % 3 == 1]
    assert sum(got[r[0]].lang_pred == r[2] for r in unseen) > 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002, 1005, 1006)] == [("und", 0.0)] * 5
    assert got[1003].lang_pred == got[0].lang_pred == got[1004].lang_pred
    assert {r.lang_pred for r in LanguageModel(docs.limit(0)).predict(docs).collect()} == {"und"}


def test_toxicity(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        lang, toxic = rng.choice(list(SYLLABLES)), rng.random() < 0.3
        body = words(rng, lang, rng.randrange(5, 80))
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            body.insert(rng.randrange(len(body) + 1), rng.choice(INSULTS).title())
        rows.append((i, " ".join(body), lang, int(toxic), 1.0))
    odd = [(1000, None, "aa", 0, 0.0), (1001, "", None, None, 0.0), (1002, "flarn " + "the " * 50000, "aa", None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, toxic int, score double")
    model = ToxicityModel(docs, docs.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    unseen = [r for r in rows if r[0] % 3 == 1]
    assert sum((got[r[0]] >= CUT) == bool(r[3]) for r in unseen) > 0.97 * len(unseen)
    assert got[1002] >= CUT > max(got[1000], got[1001]) and got[1000] == got[1001]
    assert model.thresholds and all(0 < t < 1 for t in model.thresholds.values())
    assert docs.select(model.threshold()).distinct().count() >= 2
    assert max(r.score for r in ToxicityModel(docs, docs.where("toxic = 0")).score(docs).collect()) < CUT
