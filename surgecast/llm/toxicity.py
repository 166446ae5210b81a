"""Toxicity scores from a small convolutional network over hashed words.

Every word has the sum of two hashed embeddings, so that two words rarely share both. Filters of several widths slide
over the text, each keeps its strongest response, and a logistic unit weighs these. Training is plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.hashing import word_hashes
from surgecast.llm.sampling import labelled_sample
from surgecast.llm.storage import Shipped

BUCKETS = 1 << 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
# The score from which a text counts as toxic where its language has no threshold of its own.
CUT = 0.7
# Words that go through the filters at once.
PIECE = 1 << 18


def buckets(words: np.ndarray) -> np.ndarray:
    """The two embedding rows of each word."""
    low = np.uint64(BUCKETS - 1)
    return np.stack([(words & low).astype(np.int64), ((words >> np.uint64(32)) & low).astype(np.int64) + BUCKETS])


class Network:
    def __init__(self, table: np.ndarray, filters: list[np.ndarray], out: np.ndarray) -> None:
        self.table, self.filters, self.out = table, filters, out

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter to one text, and where it begins; zero at least."""
        words = rows.shape[1]
        best, where = np.zeros(len(WIDTHS) * FILTERS, np.float32), np.zeros(len(WIDTHS) * FILTERS, np.int64)
        for at in range(0, words, PIECE):
            part = rows[:, at:at + PIECE + WIDTHS[-1] - 1]
            x = self.table[part[0]] + self.table[part[1]]
            starts = min(PIECE, words - at)
            x = np.concatenate([x, np.zeros((max(starts + WIDTHS[-1] - 1 - len(x), 0), SIZE), np.float32)])
            for k, (width, f) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                z = sum(x[j:j + starts] @ f[j] for j in range(width))
                top, own = z.argmax(axis=0), slice(k * FILTERS, (k + 1) * FILTERS)
                high = z[top, np.arange(FILTERS)]
                where[own] = np.where(high > best[own], top + at, where[own])
                best[own] = np.maximum(high, best[own])
        return best, where

    def logit(self, pooled: np.ndarray) -> float:
        return float(pooled @ self.out[:-1] + self.out[-1])


def train(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 3, rate: float = 0.05, seed: int = 1) -> Network:
    """Fit the network; embeddings start from how much more toxic than other texts have a word of the bucket."""
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (2 * BUCKETS, SIZE)).astype(np.float32)
    # So many sightings that a word which only a few texts have says nothing yet.
    prior = max(2.0, toxic.sum() / 50)
    seen = np.full((2, 2 * BUCKETS), prior)
    rows = [buckets(np.unique(t)) for t in texts]
    for r, y in zip(rows, toxic, strict=True):
        seen[int(y), np.unique(r)] += 1
    share = np.bincount(toxic.astype(int), minlength=2) + 2 * prior
    table[:, 0] = np.log(seen[1] / share[1]) - np.log(seen[0] / share[0]) - (np.log(prior / share[1]) - np.log(prior / share[0]))
    filters = [rng.normal(0, 0.05, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 0.5 / len(f)
    net = Network(table, filters, np.append(np.full(len(WIDTHS) * FILTERS, 1 / (len(WIDTHS) * FILTERS)), -1.0))
    rows = [buckets(t) for t in texts]
    for turn in range(rounds):
        step = rate / (turn + 1)
        for i in rng.permutation(len(rows)):
            pooled, where = net.pool(rows[i])
            error = 1 / (1 + np.exp(-np.clip(net.logit(pooled), -30, 30))) - toxic[i]
            back = error * net.out[:-1] * (pooled > 0)
            net.out -= step * error * np.append(pooled, 1.0)
            for k, (width, f) in enumerate(zip(WIDTHS, filters, strict=True)):
                for n in range(FILTERS):
                    g = back[k * FILTERS + n]
                    if g:
                        for j in range(min(width, rows[i].shape[1] - where[k * FILTERS + n])):
                            pair = rows[i][:, where[k * FILTERS + n] + j]
                            x, own = table[pair].sum(axis=0), f[j, :, n].copy()
                            f[j, :, n] -= step * g * x
                            table[pair] -= step * g * own
    return net


def best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap at which the F1 measure is highest."""
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(toxic.sum(), 1))
    at = int(f1.argmax())
    below = logits[order[at + 1]] if at + 1 < len(order) else logits[order[at]] - 1
    return float((logits[order[at]] + below) / 2)


class ToxicityModel:
    """Learns from labelled texts: at most about ``per_label`` toxic and as many other ones.

    ``labels`` has the key and the label (1 is toxic, null is left out), ``docs`` the text and its language. A fifth of
    the sample sets the cut of the scores and, for languages with at least ``least`` toxic and other rows in it, a
    threshold of their own.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", label: str = "toxic", per_label: int = 10_000, least: int = 10) -> None:
        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, at = word_hashes(batch.column(2))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.LargeListArray.from_arrays(pa.array(at), pa.array(words.view(np.int64))).cast(pa.list_(pa.int64()))], ["y", "lang", "words"])

        # The sample is bounded by ``per_label``, so every executor can hold its keys.
        chosen = F.broadcast(labelled_sample(labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("y")), "y", "id", per_label))
        texts = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(chosen, "id")
        sample = texts.select("y", "lang", "text").mapInArrow(hashed, "y int, lang string, words array<long>").toArrow()
        toxic = sample.column("y").to_numpy().astype(float)
        texts = [x.values.to_numpy().view(np.uint64) for x in sample.column("words")]
        apart = np.arange(len(texts)) % 5 == 4
        net = train([t for t, a in zip(texts, apart, strict=True) if not a], toxic[~apart])
        # A sample too small to hold rows back is judged by its own training rows.
        check = apart if toxic[apart].sum() >= 3 else np.ones(len(texts), bool)
        logits = np.array([net.logit(net.pool(buckets(t))[0]) for t, c in zip(texts, check, strict=True) if c])
        shift = np.log(CUT / (1 - CUT))
        self.thresholds: dict[str, float] = {}
        if toxic[check].any():
            middle = best_cut(logits, toxic[check])
            net.out[-1] += shift - middle
            langs = np.array([str(x) for x in sample.column("lang").to_pylist()])[check]
            for name in sorted(set(langs)):
                own = langs == name
                if min(toxic[check][own].sum(), (1 - toxic[check][own]).sum()) >= least:
                    self.thresholds[name] = float(1 / (1 + np.exp(-(best_cut(logits[own], toxic[check][own]) + shift - middle))))
        else:
            # Nothing toxic to learn from: no text reaches the cut.
            net.out[:] = np.append(np.zeros(len(net.out) - 1), -shift - 3)
        self.model = Shipped(docs.sparkSession, table=net.table, out=net.out, **{f"f{w}": f for w, f in zip(WIDTHS, net.filters, strict=True)})

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key`` and the score of the whole text, from 0 to 1.

        Null and empty texts get the lowest score. Repeated rows are scored alike, an empty table gives no rows, and
        other columns are not read.
        """
        model = self.model

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = model.arrays()
            net = Network(np.asarray(m["table"]), [np.array(m[f"f{w}"]) for w in WIDTHS], np.array(m["out"]))
            for batch in batches:
                for first in range(0, len(batch), 500):
                    part = batch.slice(first, 500)
                    words, at = word_hashes(part.column(1))
                    rows = buckets(words)
                    logits = np.array([net.logit(net.pool(rows[:, a:b])[0]) for a, b in zip(at, at[1:])])
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))], [key, "score"])

        return docs.select(key, text).mapInArrow(run, T.StructType([docs.schema[key], T.StructField("score", T.DoubleType())]))

    def threshold(self, lang: str = "lang") -> object:
        """A column with the score from which a text of its language counts as toxic."""
        return F.coalesce(*[F.when(F.col(lang) == k, F.lit(v)) for k, v in self.thresholds.items()], F.lit(CUT))
