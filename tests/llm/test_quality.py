"""Quality thresholds on made-up texts: junk is rejected however much of it a source has."""

from __future__ import annotations

import random

import pytest

from surgecast.llm.quality import TRAITS, quality_rules


def prose(rng, mark=""):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) + mark for _ in range(40))


@pytest.mark.parametrize("copied", [True, False])
def test_junk_does_not_set_its_own_limit(spark, copied):
    rng = random.Random(3)
    # Four parts in ten of one source are texts full of symbols, invented for this test.
    sources = ["a"] if copied else ["a", "b", "c", "d"]
    good = [(i, prose(rng), "en", s) for i, s in enumerate(sources * 300)]
    one = prose(rng, "#*|")
    junk = [(10_000 + i, one if copied else prose(rng, "#*|"), "en", "a") for i in range(200)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules(docs).where("kept").collect()}
    assert kept == {r[0] for r in good}


def test_every_threshold_can_reject(spark):
    """For each trait, a made-up text that passes the base rules and is rejected."""
    rng = random.Random(4)
    odd = {"symbol_share": prose(rng, "#*|"), "dup_line_share": "\nyes\n".join(prose(rng).split()), "word_length": prose(rng, "abcdefghijkl")}
    assert odd.keys() == TRAITS.keys()
    docs = spark.createDataFrame([(i, prose(rng), "en", "a") for i in range(250)] + [(1000 + i, t, "en", "a") for i, t in enumerate(odd.values())],
                                 "doc_id long, text string, lang string, source string")
    rejected = {r.doc_id: r.base_failed for r in quality_rules(docs).where("not kept").collect()}
    assert rejected == {1000: False, 1001: False, 1002: False}
