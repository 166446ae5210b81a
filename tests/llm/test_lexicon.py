"""Ids and decoded texts equal those of the reference tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from surgecast.llm import lexicon
from surgecast.llm.lexicon import Codec, compile_words, find_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_ranks_words():
    rng = random.Random(1)
    words = sorted({bytes(rng.choice(b"abcd") for _ in range(rng.randrange(0, 7))) for _ in range(500)})
    built = compile_words(words)
    others = [b"abcdabcdabcd", b"zz", b"a\xff"]
    ranks = find_words(words + others, **built)
    assert list(ranks[:len(words)]) == list(range(len(words)))
    assert [r for r, w in zip(ranks[len(words):], others, strict=True)] == [-1] * 3
    assert len(built["ends"]) < sum(len(w) for w in words) / 4
    assert list(find_words([b"a"], **compile_words([]))) == [-1]


def test_equals_library(spark):
    rng = random.Random(2)
    pieces = ["Hello", " world", "'ll", "  ", "\n\n", "\t", "naïve", "日本語", "🙂🙃", "123", "4567", "<|endoftext|>", "<|endof", "!!", " (x)", " ", "aaaaaaaa", "Thonineath", "é", "\x00"]
    texts = [None, "", " ", "<|endoftext|>", "a<|endoftext|><|endoftext|> b "] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 60))) for _ in range(300)] + ["word " * 30000, "x" * 5000]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokenizer = Tokenizer.from_file(PATH)
    for words in (50, 0):
        codec = Codec(docs, PATH, words=words) if words else Codec(docs.limit(0), PATH)
        rows = codec.decode(codec.encode(docs)).collect()
        assert len(rows) == len(texts)
        for row in rows:
            expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert row.ids == expected
            assert row.text == tokenizer.decode(expected, skip_special_tokens=False)
    assert codec.encode(docs.limit(0)).count() == 0
    assert np.all([r.doc_id == 1 for r in codec.encode(docs.where("doc_id = 1").union(docs.where("doc_id = 1"))).collect()])


def test_lexicon_is_compiled_by_a_task(spark, monkeypatch):
    """The driver only passes the finished arrays on."""
    called = []
    # A worker gets a copy of the list, so only calls in this process show in it.
    monkeypatch.setattr(lexicon, "compile_words", lambda words: called.append(len(words)) or compile_words(words))
    docs = spark.createDataFrame([(1, "one two one two one"), (2, None)], "doc_id long, text string")
    ids = {r.doc_id: r.ids for r in Codec(docs, PATH).encode(docs).collect()}
    assert not called and len(ids[1]) >= 5 and ids[2] == []
