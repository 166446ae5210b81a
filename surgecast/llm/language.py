"""Language identification by sparse logistic regression over character n-grams.

Texts become TF-IDF weighted counts of hashed runs of one to three characters. The weights are learned with
follow-the-regularised-leader under an elastic-net penalty, which leaves most of them at zero. A temperature fitted on
rows kept back from the training makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.sampling import labelled_sample
from surgecast.llm.storage import Shipped, tidy

BUCKETS = 1 << 13
LONGEST = 3
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"

# Characters of one text that are counted at once; bounds memory for very long texts.
PIECE = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of character n-grams occurs in the whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(len(text), 1), PIECE):
        # The next piece's first characters end the n-grams that begin here.
        codes = np.frombuffer(text[at:at + PIECE + LONGEST - 1].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        hashed = codes
        for n in range(LONGEST):
            hashed = codes if n == 0 else hashed[:-1] * np.uint32(0x01000193) ^ codes[n:]
            own = hashed[:PIECE] * np.uint32(0x9E3779B1) + np.uint32(n)
            counts += np.bincount(own >> np.uint32(32 - 13), minlength=BUCKETS)
            if len(hashed) < 2:
                break
    return counts


def document_shares(docs: DataFrame, text: str) -> np.ndarray:
    """The inverse document frequency of each bucket over all documents."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for body in pc.fill_null(batch.column(0), ""):
                found += gram_counts(body.as_py()) > 0
                rows += 1
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "n": np.append(found, rows)})

    # One row for each bucket, and the last for the number of documents.
    totals = {r.bucket: r.n for r in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    found = np.array([totals.get(i, 0) for i in range(BUCKETS + 1)], float)
    return np.log((found[-1] + 1) / (found[:-1] + 1)) + 1


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one; zero for an empty text."""
    x = counts * idf
    return x / max(np.sqrt(x @ x), 1e-9)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rounds: int = 4, rate: float = 0.5,
          sparse: float = 0.02, ridge: float = 0.01, seed: int = 1) -> np.ndarray:
    """Weights by bucket and class. A row is its buckets and their values, and updates only these."""
    gradient, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradient[at]
        return np.where(np.abs(z) <= sparse, 0, -(z - np.sign(z) * sparse) / ((1 + np.sqrt(squares[at])) / rate + ridge))

    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = np.outer(x, error)
            gradient[at] += g - (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / rate * w
            squares[at] += g * g
    return weights(slice(None))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Learns the languages that ``labelled`` names and predicts them from text alone.

    Document frequencies come from all rows of ``labelled``, the weights from a sample of about ``per_language`` rows
    for each language; a fifth of these set the temperature. Null languages are left out.
    """

    def __init__(self, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 1000) -> None:
        labelled = labelled.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
        idf = document_shares(labelled, "text")

        @tidy
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    counts = gram_counts(body.as_py() or "")
                    at = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "at": [at.astype(np.int32)], "n": [counts[at].astype(np.int32)]})

        chosen = labelled_sample(labelled, "lang", "id", per_language).select("lang", "text")
        sample = chosen.mapInArrow(count, "lang string, at array<int>, n array<int>").toArrow()
        langs = sample.column("lang").to_pylist()
        self.languages = sorted(set(langs))
        rows = []
        for at, n in zip(sample.column("at"), sample.column("n"), strict=True):
            at = at.values.to_numpy()
            rows.append((at, weigh(n.values.to_numpy(), idf[at])))
        labels = np.array([self.languages.index(x) for x in langs], int)
        apart = np.arange(len(rows)) % 5 == 4
        weights = train([r for r, a in zip(rows, apart, strict=True) if not a], labels[~apart], max(len(self.languages), 1))
        self.temperature = 1.0
        if apart.any():
            raw, own = np.stack([x @ weights[at] for (at, x), a in zip(rows, apart, strict=True) if a]), labels[apart]
            loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(own)), own] + 1e-12).mean()
            self.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
        self.model = Shipped(labelled.sparkSession, weights=weights / self.temperature, idf=idf)

    def predict(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key``, lang_pred and score, the probability of that language.

        Null texts and texts without a letter are ``und`` with score 0, as is everything if no language was learned.
        The whole text counts. Repeated rows are judged alike, ties go to the language first in the alphabet, an empty
        table gives no rows, and other columns are not read.
        """
        model, languages = self.model, self.languages

        @tidy
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = model.arrays()
            weights, idf = np.array(m["weights"]), np.array(m["idf"])
            for batch in batches:
                names, scores = [], []
                for body in pc.fill_null(batch.column(1), ""):
                    body = body.as_py()
                    if languages and LETTER.search(body):
                        chances = softmax(weigh(gram_counts(body), idf) @ weights)
                        names.append(languages[int(chances.argmax())])
                        scores.append(float(chances.max()))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [key, "lang_pred", "score"])

        schema = T.StructType([docs.schema[key], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
        return docs.select(key, text).mapInArrow(run, schema)
