"""Hashed words and word runs tell texts apart exactly as their words do."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from surgecast.llm import hashing

TEXTS = ["The cat  sat\non the mat", None, "", "  ", "the CAT", "É é x", "one", "a" * 40, "the cat sat on the mat", " lead trail "]


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def test_words_and_runs(monkeypatch):
    for piece in (1 << 20, 7):
        monkeypatch.setattr(hashing, "PIECE", piece)
        words, offsets = hashing.word_hashes(pa.array(TEXTS))
        expected = [split(t) for t in TEXTS]
        assert list(np.diff(offsets)) == [len(w) for w in expected]
        names = {}
        for word, value in zip((w for t in expected for w in t), words, strict=True):
            assert names.setdefault(word, value) == value
        assert len(set(names.values())) == len(names)
        runs, at = hashing.run_hashes(words, offsets, 4, whole=True)
        grams = [{tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for w in expected]
        got = [set(runs[at[i]:at[i + 1]].tolist()) for i in range(len(TEXTS))]
        assert [len(g) for g in got] == [len(g) for g in grams]
        assert all(len(got[i] & got[j]) == len(grams[i] & grams[j]) for i in range(len(TEXTS)) for j in range(len(TEXTS)))


def test_no_texts():
    words, offsets = hashing.word_hashes(pa.array([], pa.string()))
    assert len(words) == 0 and list(offsets) == [0]
    assert len(hashing.run_hashes(words, offsets, 3)[0]) == 0


def test_word_longer_than_a_piece():
    long = "ab" * hashing.PIECE
    words, offsets = hashing.word_hashes(pa.array([long, f"{long.upper()} ab", f"{long}a"]))
    assert list(offsets) == [0, 1, 3, 4]
    assert words[0] == words[1] and len(set(words.tolist())) == 3
