"""Fingerprints against plain sets of passages and a sequential pass over the documents."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from surgecast.llm import fingerprints as marks
from surgecast.llm.jobs import fingerprint_documents


def passages(text):
    return {p.strip(" ") for p in re.findall(marks.PASSAGE, text or "")} - {""}


def alike(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_differing_passages_are_recovered(spark):
    rng = random.Random(3)
    lines = [f"line {i}" for i in range(3000)]
    pairs = [("", None), ("a", ""), ("a\n a \n\nb", "b\na"), ("\n".join(lines), "\n".join(lines[:-1] + ["new"])), ("\n".join(lines[:1500]), "\n".join(lines[1500:]))]
    pairs += [("\n".join(rng.sample(lines[:80], rng.randrange(60))), "\n".join(rng.sample(lines[:80], rng.randrange(60)))) for _ in range(200)]
    own, other = (marks.passage_digests(F.col(c)) for c in "ab")
    sketch = lambda d: marks.sketch(d, F.lit(marks.WIDTH))
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", own.alias("own"), other.alias("other"))
    frame = frame.withColumn("found", marks.differing(sketch(F.col("own")), sketch(F.col("other")), F.col("own"), F.col("other")))
    rows = frame.select("*", marks.likeness(F.col("found"), F.col("own")).alias("near")).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        a, b = map(passages, pairs[r.i])
        assert sorted(r.found.here) == sorted({*r.own} - {*r.other}) and sorted(r.found.there) == sorted({*r.other} - {*r.own})
        assert r.near == pytest.approx(alike(a, b))


def test_documents_against_a_sequential_pass(spark, tmp_path):
    rng = random.Random(4)
    line = lambda: " ".join("".join(rng.choices("abcdé😀", k=4)) for _ in range(rng.randrange(1, 40))) + rng.choice([".", "", "!"])
    texts = [None, "", " \n ", "x", "\n".join(line() for _ in range(900)), "same\ntext", "same\ntext"]
    texts += ["\n".join(line() for _ in range(rng.randrange(12))) for _ in range(150)]
    ids = rng.sample(range(10_000), len(texts))
    spark.createDataFrame([(i, t, 5, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, n_chars long, digests string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprint_documents(spark, str(tmp_path)).collect()}
    docs = sorted((i, t or "") for i, t in zip(ids, texts, strict=True))
    assert len(got) == len(docs)
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].near_edited == pytest.approx(alike(passages(text), passages(edited)))
        assert got[i].near_next == pytest.approx(alike(passages(text), passages(after)))
    marks_of = {}
    for i, text in docs:
        assert marks_of.setdefault(text, got[i].fingerprint) == got[i].fingerprint


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_next_rows(spark, parts):
    keys = [None, None, 4, 4, 4, 9, -3, 12, 13, 14, 15]
    rows = [(k, f"t{i}") for i, k in enumerate(keys)]
    got = marks.with_next(spark.createDataFrame([(*r, 1) for r in rows], "k long, t string, range int"), "k", ["t"], parts).collect()
    order = [t for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
    assert {r.t: r.next_t for r in got} == dict(zip(order, order[1:] + order[:1], strict=True))
    assert marks.with_next(spark.createDataFrame([], "k long, t string"), "k", ["t"], parts).count() == 0
