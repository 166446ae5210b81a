"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

The index consists of segments with some thousand documents each. A segment's row for a term holds its postings in
packed blocks, and for each block what bounds the scores in it. A query's terms are ordered by the most that they can
add to a score. Only documents with one of the strong terms can still enter the best ones; what the other terms add
is bounded block by block, so most of their blocks are never unpacked. Each segment gives its best documents, and Spark
merges these.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.hashing import text_bytes, word_hashes
from surgecast.llm.storage import stored

# Terms of a segment's documents, repeats included; postings of a block; queries that are answered together.
SEGMENT = 4_000_000
BLOCK = 128
QUERIES = 10_000

# Documents of a segment that are scored first. Each later range is twice as long.
RANGE = 512

# Rows of an index that go to Spark together.
ROWS = 100_000

# Bytes that end a term, as blanks: all of ASCII but digits and letters.
TERMS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)

# The row without a term lists a segment's documents: lengths as ``blocks``, keys as ``postings``.
INDEX = "segment long, term long, documents long, occurrences long, blocks binary, postings binary"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of the texts, A to Z in lower case, and where each text's terms begin."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(TERMS[data]))
    words, at = word_hashes(plain)
    return words.view(np.int64), at


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes as they need, seven bits in each, and where each number begins."""
    size = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    at = np.append(0, np.cumsum(size))
    out = np.empty(at[-1], np.uint8)
    for k in range(5):
        long = size > k
        out[at[:-1][long] + k] = values[long] >> 7 * k & 127 | np.where(size[long] > k + 1, 128, 0)
    return out, at


def unpacked(data: np.ndarray) -> np.ndarray:
    begins = np.flatnonzero(np.append(True, data[:-1] < 128))
    shift = 7 * (np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data)))))
    return np.add.reduceat((data & 127).astype(np.int64) << shift, begins)


def binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def segment_rows(segment: int, keys: np.ndarray, terms: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The index of some documents, whose terms follow each other in the order of ``keys``."""
    names = [column.split()[0] for column in INDEX.split(", ")]
    order = np.argsort(keys, kind="stable")
    place = np.argsort(order)
    yield pa.RecordBatch.from_pydict(dict(zip(names, ([segment], pa.array([None], pa.int64()), [int((lengths > 0).sum())], [int(lengths.sum())], [lengths[order].tobytes()], [keys[order].tobytes()]), strict=True)))
    if not len(terms):
        return
    doc = np.repeat(place, lengths)
    by_term = np.lexsort((doc, terms))
    terms, doc = terms[by_term], doc[by_term]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])))
    times = np.diff(np.append(first, len(terms)))
    terms, doc = terms[first], doc[first]
    own = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    held = np.diff(np.append(own, len(terms)))
    # Every block begins with a whole document number and goes on with distances.
    block = np.flatnonzero((np.arange(len(doc)) - np.repeat(own, held)) % BLOCK == 0)
    gap = np.diff(doc, prepend=0)
    gap[block] = doc[block]
    data, at = packed(np.stack([gap, times], axis=1).ravel())
    ends = np.append(block[1:], len(doc))
    begin = at[2 * own]
    blocks = np.stack([doc[ends - 1], np.maximum.reduceat(times, block), np.minimum.reduceat(lengths[order][doc], block),
                       at[2 * ends] - np.repeat(begin, -(-held // BLOCK))], axis=1).astype(np.int32)
    block_at = np.append(0, np.cumsum(-(-held // BLOCK))) * blocks.itemsize * 4
    columns = [pa.array(np.full(len(own), segment)), pa.array(terms[own]), pa.array(held), pa.array(np.add.reduceat(times, own)),
               binary(block_at, blocks), binary(np.append(begin, len(data)), data)]
    for row in range(0, len(own), ROWS):
        yield pa.RecordBatch.from_arrays([c.slice(row, ROWS) for c in columns], names)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of all documents. ``key`` is a whole number; terms are runs of letters, digits and non-ASCII."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                terms, at = term_hashes(part.column(1))
                held.append((part.column(0).to_numpy(zero_copy_only=False).astype(np.int64), terms, np.diff(at)))
                size += len(terms)
                if size >= SEGMENT:
                    yield from segment_rows(segment, *map(np.concatenate, zip(*held, strict=True)))
                    held, size, segment = [], 0, segment + 1
        if held:
            yield from segment_rows(segment, *map(np.concatenate, zip(*held, strict=True)))

    known = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    return stored(known.mapInArrow(run, INDEX), "search-index")


class Postings:
    """A term's documents in a segment. Blocks are unpacked when they are first needed."""

    def __init__(self, blocks: bytes, data: bytes, number: int, norms: np.ndarray, norm_of: np.ndarray) -> None:
        self.last, most, least, self.end = np.frombuffer(blocks, np.int32).reshape(-1, 4).T.astype(np.int64)
        self.bound = impact(most, norm_of[least])
        self.data, self.norms = np.frombuffer(data, np.uint8), norms
        self.ready = np.zeros(len(self.last), bool)
        # Until a block is unpacked, its last document stands for all of them, which keeps the order.
        self.docs = np.repeat(self.last, BLOCK)[:number]
        self.values = np.zeros(number, np.int64)

    def unpack(self, blocks: Iterable[int]) -> None:
        for b in blocks:
            if not self.ready[b]:
                gaps, times = unpacked(self.data[self.end[b - 1] if b else 0:self.end[b]]).reshape(-1, 2).T
                here = slice(b * BLOCK, b * BLOCK + len(gaps))
                self.docs[here] = np.cumsum(gaps)
                self.values[here] = impact(times, self.norms[self.docs[here]])
                self.ready[b] = True

    def between(self, low: int, high: int) -> slice:
        """The unpacked postings of documents from ``low`` to before ``high``."""
        a, b = np.searchsorted(self.last, (low, high))
        self.unpack(range(a, min(b + 1, len(self.last))))
        return slice(*np.searchsorted(self.docs, (low, high)))


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def best_documents(lists: list[tuple[Postings, int]], size: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and numbers of the ``limit`` best of ``size`` documents, the first of equals before the later ones."""
    lists = sorted(((p, weight, weight * int(p.bound.max())) for p, weight in lists), key=lambda x: x[2])
    # The most that each term adds together with all weaker ones.
    most = np.cumsum([0, *(x[2] for x in lists)])
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high, least = 0, RANGE, 0
    while low < size:
        high = min(high, size)
        weak = int(np.searchsorted(most[1:], least, "right"))
        if weak == len(lists):
            break
        total = np.zeros(high - low, np.int64)
        for postings, weight, _ in lists[weak:]:
            here = postings.between(low, high)
            total[postings.docs[here] - low] += weight * postings.values[here]
        docs = np.flatnonzero(total)
        total, docs = total[docs], docs + low
        for k in range(weak - 1, -1, -1):
            postings, weight, _ = lists[k]
            block = np.searchsorted(postings.last, docs)
            inside = block < len(postings.last)
            bound = np.where(inside, weight * postings.bound[np.where(inside, block, 0)], 0)
            able = total + bound + most[k] > least
            total, docs, block, inside = total[able], docs[able], block[able], inside[able]
            postings.unpack(np.unique(block[inside]))
            at = np.minimum(np.searchsorted(postings.docs, docs), len(postings.docs) - 1)
            total = total + np.where(postings.docs[at] == docs, weight * postings.values[at], 0)
        able = total > least
        scores, found = np.concatenate([scores, total[able]]), np.concatenate([found, docs[able]])
        order = np.lexsort((found, -scores))[:limit]
        scores, found = scores[order], found[order]
        least = int(scores[-1]) if len(scores) == limit else 0
        low, high = high, high + 2 * (high - low)
    return scores, found


def search(index: DataFrame, queries: DataFrame, limit: int = 20, query_key: str = "item_id", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``limit`` documents with the highest scores above 0 for each query, as its key, rank, ``key`` and score.

    With N documents that have a term, of L terms together, a term in df of them weighs floor(1000 ln((2N+2)/(2df+1))). A
    document of n terms has the norm m = 75 + 25nN div L and scores the sum of weight * (10^9 tf div (1000 tf + 12m)) over
    the query's terms, repeats included. Of equal scores the smaller key comes first. Queries without a term found give
    no rows, and each row of ``queries`` is a query of its own, so repeated keys are ranked apart. Documents without a
    key can't be returned and aren't indexed. Queries are answered in blocks of QUERIES, each in one pass over the index.
    """
    spark = index.sparkSession
    about = index.where("term is null").agg(F.sum("documents"), F.sum("occurrences")).first()
    documents, occurrences = about[0] or 0, about[1] or 0
    schema = T.StructType([T.StructField("query", T.IntegerType()), queries.schema[query_key], T.StructField(key, T.LongType()), T.StructField("score", T.LongType())])
    rows, parts = queries.select(query_key, text).toLocalIterator(), []
    while block := [*islice(rows, QUERIES)]:
        terms, at = term_hashes(pa.array([r[1] for r in block], pa.string()))
        asked = [Counter(terms[a:b].tolist()) for a, b in zip(at, at[1:])]
        wanted = F.broadcast(spark.createDataFrame([(t,) for t in {*terms.tolist()}], "term long"))
        own = index.join(wanted, "term", "left_semi").select(index.columns)
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in own.groupBy("term").agg(F.sum("documents")).collect()}
        names = pa.array([r[0] for r in block], pa.int64() if isinstance(queries.schema[query_key].dataType, T.LongType) else None)
        parts.append(own.union(index.where("term is null")).repartition("segment").sortWithinPartitions("segment", F.col("term").asc_nulls_first())
                     .mapInArrow(ranked(names, asked, weights, documents, max(occurrences, 1), limit, schema.names), schema))
    if not parts:
        parts = [spark.createDataFrame([], schema)]
    found = parts[0]
    for part, more in enumerate(parts[1:], 1):
        found = found.union(more.withColumn("query", F.col("query") + part * QUERIES))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), key)).alias("rank")
    return found.select("*", rank).where(F.col("rank") <= limit).select(query_key, "rank", key, "score")


def ranked(names: pa.Array, asked: list[Counter], weights: dict[int, int], documents: int, occurrences: int, limit: int, columns: list[str]):
    """A function that answers the queries on each segment among its rows."""
    def answer(keys: np.ndarray, lengths: np.ndarray, rows: list[tuple]) -> pa.RecordBatch:
        norm_of = 75 + 25 * np.arange(lengths.max(initial=0) + 1) * documents // occurrences
        norms = norm_of[lengths]
        lists = {term: Postings(blocks, data, number, norms, norm_of) for term, number, blocks, data in rows if weights[term]}
        query, docs, scores = [], [], []
        for q, terms in enumerate(asked):
            own = [(lists[t], times * weights[t]) for t, times in terms.items() if t in lists]
            if own:
                score, doc = best_documents(own, len(keys), limit)
                query.append(np.full(len(doc), q, np.int32))
                docs.append(keys[doc])
                scores.append(score)
        query, docs, scores = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((query, np.int32), (docs, np.int64), (scores, np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(query), names.take(pa.array(query)), pa.array(docs), pa.array(scores)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = lengths = None
        rows: list[tuple] = []
        for batch in batches:
            for _, term, number, _, blocks, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if term is None:
                    if keys is not None:
                        yield answer(keys, lengths, rows)
                    keys, lengths, rows = np.frombuffer(data, np.int64), np.frombuffer(blocks, np.int64), []
                else:
                    rows.append((term, number, blocks, data))
        if keys is not None:
            yield answer(keys, lengths, rows)

    return run
