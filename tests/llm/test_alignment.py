"""Aligned tokens against a plain walk over each text's bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from surgecast.llm import alignment
from surgecast.llm.jobs import align_vocabularies

TEXTS = [None, "", " ", "\n\n  x", "one", "The quick brown fox, aged 12345 days!", "naïve café 😀😀 中文字", "<s> and <|endoftext|> </s>", "a▁b", "tab\tand  double  blanks ",
         "tail  ", "x" * 3000, "internationalisation " * 400, "one", "\x00<0x41>"]


def walked(text, a_encode, b_encode):
    """Groups and end-to-end links of one text; none if the tokens don't give back the text."""
    a, b = (f(text) for f in (a_encode, b_encode)) if text else ([], [])
    whole = f" {text}".encode()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return [], [], [], []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    cuts = sorted({*ends[0]} & {*ends[1]})
    groups, at = [], 0
    for cut in cuts:
        groups.append([[i for (i, _), e in zip(side, own, strict=True) if at < e <= cut] for side, own in zip((a, b), ends, strict=True)])
        at = cut
    links = [(i, j) for (i, _), e in zip(a, ends[0], strict=True) for (j, _), f in zip(b, ends[1], strict=True) if e == f]
    return a, b, groups, links


@pytest.fixture(scope="module")
def encoders():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    known = alignment.tokens_by_id(f"{folder}/byte_bpe_50k.json")
    bytes_of = lambda i: bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
    return (lambda t: [(i, known[i]) for i in one.encode(f" {t}", add_special_tokens=False).ids]), (lambda t: [(i, bytes_of(i)) for i in two.encode(t)])


def test_documents_against_a_walk(spark, tmp_path, monkeypatch, encoders):
    monkeypatch.setattr(alignment, "CHUNK", 50)
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int, groups string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in align_vocabularies(spark, str(tmp_path)).collect()}
    want = {i: walked(t, *encoders) for i, t in enumerate(TEXTS)}
    count = Counter(link for _, _, _, links in want.values() for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    assert got.keys() == want.keys()
    for i, (a, b, groups, links) in want.items():
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert got[i].groups_sha256 == (hashlib.sha256(line.encode()).hexdigest() if line else ""), TEXTS[i]
        assert tuple(got[i])[1:7] == (len(a), len(b), len(groups), len(links), sum(count[k] == most[k[1]] for k in links), sum(count[k] for k in links))


def test_empty_table(spark, tmp_path, encoders):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert align_vocabularies(spark, str(tmp_path)).count() == 0


def test_groups_of_any_intervals():
    start, end = np.array([0, 5, 2, 9, 9, 12]), np.array([3, 9, 5, 10, 12, 13])
    assert alignment.coalesced(start, end).tolist() == [0, 1, 0, 2, 2, 3]
    one, other = alignment.overlaps((np.array([0, 4]), np.array([4, 9])), (np.array([0, 3, 5]), np.array([3, 5, 9])))
    assert [*zip(one.tolist(), other.tolist(), strict=True)] == [(0, 0), (0, 1), (1, 1), (1, 2)]


def test_packed_links_are_small_and_count_alike(spark, encoders):
    rng = np.random.default_rng(3)
    words = ["river", "stone", "internationally", "of", "the", "seventeen", "café", "42"]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 500)) if i else None) for i in range(20)], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    plain, packed = (alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", packed=p) for p in (False, True))
    # What passes between Spark and a worker: two numbers of four bytes for each link, or the packed ones.
    size = packed.selectExpr("sum(octet_length(links)) size", "sum(n_links) n").first()
    assert 0 < size["size"] < 8 * size["n"] / 2
    counted = [sorted(map(tuple, alignment.counted_links(a).collect())) for a in (plain, packed)]
    assert counted[0] == counted[1] and len(counted[0]) == 20
