"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences are intervals over the text's bytes. All intervals of many texts are sorted by their start, and the
running maximum of their ends tells where a start begins a new group: no token of either kind crosses the border. Within
the groups every token meets the tokens of the other kind that it overlaps.

One side is a byte-level BPE, the other a sentencepiece model that puts a space before the text; the byte-level side gets
the same space. Texts that either side doesn't give back byte by byte have no tokens; neither have null and empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.counting import add_up, restored, squeezed
from surgecast.llm.lexicon import Vocabulary
from surgecast.llm.storage import Shipped

# How the byte-level side splits a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters that are aligned together, and documents whose links are looked up together; they bound a worker's memory.
CHUNK = 250_000
LOOKUP = 1000


class Tokenizers:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, tokens: list[bytes], model: bytes) -> None:
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = tokens
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both sides' ids of each text; none where they don't give back the text's bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}".encode()
            a = self.a.encode_ordinary(f" {text}") if text else []
            exact = text and b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a, b) if exact else ([], [])


def tokens_by_id(path: str) -> list[bytes]:
    """The bytes of each mergeable token of a byte-level vocabulary file; empty for special tokens."""
    vocabulary = Vocabulary(path)
    if (np.diff(vocabulary.merged) <= 0).any():
        raise ValueError("ids have to follow the order of merges")
    special = {*vocabulary.special.values()}
    return [b"" if i in special else t for i, t in enumerate(vocabulary.tokens)]


def coalesced(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval; intervals of different groups have no point in common."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(np.append(False, start[order][1:] >= reach[:-1])) if len(start) else 0
    return group


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an interval of ``a`` and one of ``b`` that overlap; each side is (starts, ends) in order."""
    first = np.searchsorted(b[1], a[0], "right")
    number = np.maximum(np.searchsorted(b[0], a[1], "left") - first, 0)
    before = np.cumsum(number) - number
    return np.repeat(np.arange(len(first)), number), np.repeat(first - before, number) + np.arange(number.sum())


class Written:
    """Ids as decimal text, for whole arrays at a time."""

    def __init__(self, ids: int) -> None:
        width = len(str(ids))
        digits = np.arange(ids)[:, None] // 10 ** np.arange(width - 1, -1, -1)
        self.table = np.concatenate([np.where(digits > 0, digits % 10 + 48, 0), np.zeros((ids, 1), int)], axis=1).astype(np.uint8)
        self.table[0, -2] = 48

    def __call__(self, ids: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters of all ids, each followed by its character of ``after``, and every id's number of them."""
        rows = self.table[ids]
        rows[:, -1] = after
        shown = rows > 0
        return rows[shown], shown.sum(axis=1)


SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string"


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text", packed: bool = False) -> DataFrame:
    """For each document ``key`` and how the ids of both tokenizers lie over its text.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``groups`` lists them in order, such as ``5,7|9;8|2,3``:
    the ids of the byte-level side, a bar, those of the other, with a semicolon between groups. ``link_a`` and
    ``link_b`` hold the links, the overlapping pairs that end at the same byte. With ``packed`` a binary column ``links``
    takes their place, which ``counted_links`` reads too and which needs a fraction of the memory on its way between
    Spark and its workers. Texts without tokens have zeros and empty values.
    Repeated rows are aligned alike, an empty table gives no rows, and other columns are not read.
    """
    with open(piece_model, "rb") as file:
        files = docs.sparkSession.sparkContext.broadcast((tokens_by_id(byte_vocabulary), file.read()))

    def align(found: list[tuple[list[int], list[int]]], sizes: tuple[np.ndarray, np.ndarray], write: Written) -> list[pa.Array]:
        counts = [np.array([len(f[side]) for f in found]) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(f[side] for f in found), np.int64, counts[side].sum()) for side in (0, 1)]
        ends = [np.cumsum(sizes[side][ids[side]]) for side in (0, 1)]
        a, b = ((e - sizes[side][ids[side]], e) for side, e in enumerate(ends))
        group = coalesced(*(np.concatenate(x) for x in zip(a, b)))
        group_a, group_b = np.split(group, [len(ids[0])])
        # In the text of the groups, each group's ids of one side follow those of the other.
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=group.max(initial=-1) + 1)) for g in (group_a, group_b))
        at_a, at_b = np.arange(len(group_a)) + np.append(0, upto_b)[group_a], np.arange(len(group_b)) + upto_a[group_b]
        line, after = np.empty(len(group), np.int64), np.full(len(group), ord(","))
        line[at_a], line[at_b] = ids[0], ids[1]
        after[at_a[upto_a - 1]], after[at_b[upto_b - 1]] = ord("|"), ord(";")
        token_ends = np.cumsum(counts[0] + counts[1])
        after[token_ends[counts[0] > 0] - 1] = 0
        characters, lengths = write(line, after)
        offsets = np.append(0, np.append(0, np.cumsum(lengths))[token_ends])
        groups = pa.StringArray.from_buffers(len(found), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(characters))
        owner = np.repeat(np.arange(len(found)), counts[1])
        one, other = overlaps(a, b)
        together = a[1][one] == b[1][other]
        one, other = one[together], other[together]
        n_links = np.bincount(owner[other], minlength=len(found))
        cuts = np.append(0, np.cumsum(n_links))
        if packed:
            keys = ids[1][other] << 32 | ids[0][one]
            links = [pa.array([squeezed(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())]
        else:
            links = [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(x.astype(np.int32))) for x in (ids[0][one], ids[1][other])]
        return [*(pa.array(c) for c in (*counts, np.bincount(owner[upto_b - 1], minlength=len(found)), n_links)), groups, *links]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(*files.value)
        sizes = tuple(np.array([len(t) for t in side]) for side in (both.a_bytes, both.b_bytes))
        write = Written(max(map(len, sizes)))
        for batch in batches:
            names, texts = batch.column(0), pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
            first = 0
            while first < len(texts):
                to = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK, "right")))
                found = [*both.encode(texts[first:to].to_pylist())]
                yield pa.RecordBatch.from_arrays([names.slice(first, to - first), *align(found, sizes, write)], schema.names)
                first = to

    links = "links binary" if packed else "link_a array<int>, link_b array<int>"
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(f"{SCHEMA}, {links}").fields])
    return docs.select(key, text).mapInArrow(run, schema)


def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few rows at a time, the ids of all their links as one number each, and every row's number of links."""
    for batch in (b.slice(first, LOOKUP) for b in batches for first in range(0, max(b.num_rows, 1), LOOKUP)):
        if "links" in batch.schema.names:
            each = [restored(x, np.int64) for x in batch["links"].to_pylist()]
            yield batch, np.concatenate([np.zeros(0, np.int64), *each]), np.array([len(x) for x in each], np.int64)
        else:
            yield batch, batch["link_b"].flatten().to_numpy().astype(np.int64) << 32 | batch["link_a"].flatten().to_numpy(), batch["link_b"].value_lengths().to_numpy()


def counted_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links, by how often the corpus has each pair of ids.

    ``count_sum`` adds up the counts of a document's links; ``n_best`` counts the links whose pair is the most frequent
    one of its ``link_b`` id, ties included. ``aligned`` is read twice, so it should be a stored table. The counts pass
    through the driver. Of two tokens that end together one ends with the other's bytes, so there are no more pairs than
    the vocabularies' tokens have endings: about a million.
    """
    links = [c for c in aligned.columns if c in ("links", "link_a", "link_b")]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, keys, _ in linked(batches):
            total = add_up(*([old, new] for old, new in zip(total, np.unique(keys, return_counts=True), strict=True)))
        yield pa.RecordBatch.from_arrays([*map(pa.array, total)], ["pair", "n"])

    pairs = aligned.select(*links).mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    key, count = (c.to_numpy() for c in pairs.columns)
    order = np.argsort(key)
    key, count = key[order], count[order]
    heads = np.flatnonzero(np.diff(key >> 32, prepend=-1))
    best = np.repeat(np.maximum.reduceat(count, heads), np.diff(np.append(heads, len(key)))) == count if len(key) else count
    table = Shipped(aligned.sparkSession, keys=key, counts=count, best=best.astype(np.int64))
    kept = [c for c in aligned.columns if c not in links]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.arrays()
        for batch, keys, lengths in linked(batches):
            at, ends = np.searchsorted(known["keys"], keys), np.append(0, np.cumsum(lengths))
            total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values[at]))[ends]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), total(known["best"]), total(known["counts"])], [*kept, "n_best", "count_sum"])

    schema = T.StructType([*(aligned.schema[c] for c in kept), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.mapInArrow(run, schema)
