"""The stages on a few made-up documents: each drops what it should and keeps the rest whole."""

from __future__ import annotations

import random

import corpus_pipeline as p


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    syllables = {"en": ["the", "ing", "th", "on"], "fr": ["é", "eau", "que", "le"]}
    text = lambda lang, n=60: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(2, 6))) for _ in range(n))
    good = [(i, text(lang := rng.choice(["en", "fr"])), lang, "s", 1, "more") for i in range(300)]
    passage = text("en", 20)
    bad = [(1000, "12 34 !!", "en", "s", 1, ""), (1001, None, None, None, None, None), (1002, "le the", "en", "s", 1, ""), (1003, " ".join(w + "$#*" for w in text("en").split()), "en", "s", 1, ""),
           (1004, good[5][1] + " end", "fr", "s", 1, ""), (1005, f"{text('en', 30)} {passage}", "en", "t", 1, "")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string, n_chars long, id string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    gone = [{1000, 1001}, {1002, 1003}, {1004}, {1005}]
    for (_, stage), drops in zip(p.STAGES, gone, strict=False):
        kept = p.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert kept.columns == docs.columns
        now = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left - now == drops and now <= left
        docs, left = kept, now
    ids = p.run(spark, str(tmp_path))
    assert {r.doc_id for r in ids.collect()} == left and ids.where("size(ids) = 0").count() == 0
