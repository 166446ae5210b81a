"""Byte-level BPE with a lexicon of frequent words.

The ids of the corpus's most frequent words are compiled into a minimal acyclic transducer: words share prefixes and
suffixes, and the numbers on a word's path add up to the place of its ids. Workers map the transducer into memory and
walk it for all distinct words of a batch together. Words that it lacks are merged by the vocabulary's rules, so the
lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.storage import Shipped, tidy

# How texts split into words before merging: endings, letters, digits, marks and white space.
WORDS = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def narrow_pattern() -> re.Pattern:
    """The same split for texts of characters below 256, which the standard library matches several times faster."""
    low = "".join(map(chr, range(256)))
    letters, numbers, spaces = ("".join(map(re.escape, regex.findall(kind, low))) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


NARROW = narrow_pattern()


def split_text(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return NARROW.findall(text)


# Characters that are split and encoded together; bounds a worker's memory.
CHUNK = 2_000_000


def byte_characters() -> list[str]:
    """The character by which vocabulary files write each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        byte = {c: b for b, c in enumerate(byte_characters())}
        ids = data["model"]["vocab"]
        self.tokens = [b""] * (max([*ids.values(), *(t["id"] for t in data["added_tokens"])]) + 1)
        for token, i in ids.items():
            self.tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings aren't supported")
        self.bytes = np.array([ids[c] for c in byte_characters()], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)


def merge_words(words: list[bytes], pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word by the merge rules: in every pass each word joins its best pair, the leftmost of equals."""
    lengths = np.array([len(w) for w in words], np.int64)
    ids = first[np.frombuffer(b"".join(words), np.uint8)].astype(np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    none = len(merged)

    def ranked(where: np.ndarray) -> np.ndarray:
        """The rank of the merge of each of these ids with the next one of its word."""
        after = np.minimum(where + 1, len(ids) - 1)
        keys = ids[where] << 32 | ids[after]
        at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        return np.where((pairs[at] == keys) & (word[where] == word[after]) & (after > where), ranks[at], none).astype(np.int64)

    done_ids, done_words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rank = ranked(np.arange(len(ids)))
    while len(ids):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
        merging = best >> 32 < none
        stay = np.repeat(merging, np.diff(np.append(starts, len(ids))))
        done_ids.append(ids[~stay])
        done_words.append(word[~stay])
        left = best[merging] & 0xFFFFFFFF
        ids[left] = merged[rank[left]]
        stay[left + 1] = False
        # Only the new id's pairs with its neighbours have changed.
        changed = np.zeros(len(ids), bool)
        changed[left] = True
        changed[np.maximum(left - 1, 0)] = True
        ids, word, rank = ids[stay], word[stay], rank[stay]
        again = np.flatnonzero(changed[stay])
        rank[again] = ranked(again)
    owner = np.concatenate(done_words)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(done_ids)[order].astype(np.int32), np.bincount(owner, minlength=len(words))


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal acyclic automaton of sorted distinct words whose path numbers add up to a word's rank.

    Words are added in order; whatever of the previous word's path can no longer change is replaced by an equal state
    that is already there, so equal endings exist once.
    """
    final, arcs, size = [False], [{}], [0]
    equal: dict[tuple, int] = {}

    def close(path: list[tuple[int, int]], down_to: int) -> None:
        while len(path) > down_to:
            parent, label = path.pop()
            state = arcs[parent][label]
            size[state] = final[state] + sum(size[t] for t in arcs[state].values())
            arcs[parent][label] = same = equal.setdefault((final[state], *arcs[state].items()), state)
            if same != state:
                arcs[state] = None

    path: list[tuple[int, int]] = []
    before = b""
    for word in words:
        common = len(os.path.commonprefix([before, word]))
        close(path, common)
        state = arcs[path[-1][0]][path[-1][1]] if path else 0
        for label in word[common:]:
            final.append(False), arcs.append({}), size.append(0)
            arcs[state][label] = len(arcs) - 1
            path.append((state, label))
            state = len(arcs) - 1
        final[state], before = True, word
    close(path, 0)
    number, todo, keys, targets, skips, ends = {0: 0}, [0], [], [], [], []
    for state in todo:
        skipped = int(final[state])
        ends.append(final[state])
        for label, target in sorted(arcs[state].items()):
            if target not in number:
                number[target] = len(todo)
                todo.append(target)
            keys.append(number[state] << 8 | label), targets.append(number[target]), skips.append(skipped)
            skipped += size[target]
    return {"keys": np.array(keys, np.int64), "targets": np.array(targets, np.int32), "skips": np.array(skips, np.int32), "ends": np.array(ends, bool)}


def find_words(words: list[bytes], keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The rank of each word in the automaton, -1 where it isn't in it; all words take a step together."""
    rank = np.full(len(words), -1, np.int64)
    if not len(keys):
        return rank
    lengths = np.array([len(w) for w in words], np.int64)
    begin = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(words), np.uint8)
    live, state, total = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for depth in range(int(lengths.max(initial=0)) + 1):
        over = lengths[live] == depth
        found = over & ends[state]
        rank[live[found]] = total[found]
        live, state, total = live[~over], state[~over], total[~over]
        if not len(live):
            break
        key = state << 8 | data[begin[live] + depth]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        on = keys[at] == key
        live, state, total = live[on], targets[at[on]].astype(np.int64), total[on] + skips[at[on]]
    return rank


def chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about CHUNK characters."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK:
            yield at, i + 1
            at, size = i + 1, 0
    if at < len(texts):
        yield at, len(texts)


class Codec:
    """Encodes and decodes documents with one vocabulary file.

    ``words`` is the lexicon's size: that many of the most frequent words over all documents.
    """

    def __init__(self, docs: DataFrame, vocabulary: str, text: str = "text", words: int = 1 << 17) -> None:
        own = Vocabulary(vocabulary)
        rules = {"pairs": own.pairs, "ranks": own.ranks, "merged": own.merged, "first": own.bytes}

        def compiled(lexicon: list[bytes]) -> dict[str, np.ndarray]:
            ids, counts = merge_words(lexicon, **rules)
            return {**compile_words(lexicon), "ids": ids, "at": np.append(0, np.cumsum(counts))}

        @tidy
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, values in compiled(sorted(word.encode() for batch in batches for word in batch.column(0).to_pylist())).items():
                yield pa.RecordBatch.from_pydict({"name": [name], "kind": [values.dtype.str], "data": [values.tobytes()]})

        # A task compiles the lexicon: on the way it takes many times the memory of the arrays, which the driver passes on.
        rows = frequent_words(docs, own.special, text, words).coalesce(1).mapInArrow(build, "name string, kind string, data binary").collect()
        # Without any words Spark may not start a task.
        lexicon = {r.name: np.frombuffer(r.data, r.kind) for r in rows} or compiled([])
        self.special = own.special
        self.model = Shipped(docs.sparkSession, **lexicon, **rules, tokens=np.frombuffer(b"".join(own.tokens), np.uint8),
                             token_at=np.append(0, np.cumsum([len(t) for t in own.tokens])))

    def encode(self, docs: DataFrame, key: str = "doc_id", text: str = "text", ids: str = "ids") -> DataFrame:
        """``key`` and the token ids of the whole text, in order; none for null or empty text.

        A special token's own spelling in a text becomes that token. Repeated rows are encoded alike, an empty table
        gives no rows, and other columns are not read.
        """
        model, special = self.model, self.special

        @tidy
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(special, model.arrays())
            for batch in batches:
                texts = pc.fill_null(batch.column(1), "").to_pylist()
                for a, b in chunks(texts):
                    values, offsets = encoder.encode(texts[a:b])
                    column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), column], [key, ids])

        schema = T.StructType([docs.schema[key], T.StructField(ids, T.ArrayType(T.IntegerType()))])
        return docs.select(key, text).mapInArrow(run, schema)

    def decode(self, encoded: DataFrame, key: str = "doc_id", ids: str = "ids", text: str = "text") -> DataFrame:
        """``key``, the ids and the text that they spell, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        model = self.model

        @tidy
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = model.arrays()
            data, at = m["tokens"].tobytes(), m["token_at"].tolist()
            tokens = [data[a:b] for a, b in zip(at, at[1:])]
            for batch in batches:
                column = batch.column(1)
                for first in range(0, len(column), 256):
                    part = column.slice(first, 256)
                    texts = [b"".join(map(tokens.__getitem__, x)).decode("utf-8", "replace") for x in part.to_pylist()]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, 256), part, pa.array(texts, pa.string())], [key, ids, text])

        schema = T.StructType([encoded.schema[key], encoded.schema[ids], T.StructField(text, T.StringType())])
        return encoded.select(key, ids).mapInArrow(run, schema)


def plain_parts(text: str, special: dict[str, int]) -> list[str | int]:
    """The text cut at special tokens, which are given as their ids."""
    parts: list[str | int] = [text]
    for content, i in special.items():
        if content in text:
            parts = [y for x in parts for y in (sum(([i, p] for p in x.split(content)), [])[1:] if isinstance(x, str) else [x])]
    return parts


class Encoder(dict):
    """Numbers words as they first appear and knows the ids of each; starts anew once it holds very many.

    Special tokens are kept under their ids.
    """

    def __init__(self, special: dict[str, int], model: dict[str, np.ndarray], most: int = 400_000) -> None:
        self.special, self.model, self.most, self.new = special, model, most, []
        self.table, self.begin, self.count = model["ids"], np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str | int) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def learn(self) -> None:
        """Look the new words up in the lexicon and merge those that it lacks."""
        m = self.model
        spelled = [w.encode() if isinstance(w, str) else b"" for w in self.new]
        rank = find_words(spelled, m["keys"], m["targets"], m["skips"], m["ends"])
        count, begin = np.zeros(len(spelled), np.int64), np.zeros(len(spelled), np.int64)
        old, other = np.flatnonzero(rank >= 0), np.flatnonzero(rank < 0)
        begin[old] = m["at"][rank[old]]
        count[old] = m["at"][rank[old] + 1] - begin[old]
        ids, count[other] = merge_words([spelled[i] for i in other], m["pairs"], m["ranks"], m["merged"], m["first"])
        begin[other] = len(self.table) + np.cumsum(count[other]) - count[other]
        marks = [i for i in other if not spelled[i]]
        begin[marks], count[marks] = len(self.table) + len(ids) + np.arange(len(marks)), 1
        self.table = np.concatenate([self.table, ids, np.array([self.new[i] for i in marks], np.int32)])
        self.begin, self.count = np.append(self.begin, begin), np.append(self.count, count)
        self.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end and where each text's begin."""
        if len(self) > self.most:
            self.clear()
            self.__init__(self.special, self.model, self.most)
        words: list[str | int] = []
        ends = [0]
        for text in texts:
            for part in plain_parts(text, self.special):
                words += split_text(part) if isinstance(part, str) else [part]
            ends.append(len(words))
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.learn()
        each = self.count[codes]
        total = np.append(0, np.cumsum(each))
        return self.table[np.repeat(self.begin[codes] - total[:-1], each) + np.arange(total[-1])], total[np.array(ends)]


def frequent_words(docs: DataFrame, special: dict[str, int], text: str, most: int) -> DataFrame:
    """The ``most`` most frequent words over all documents; words seen once in a chunk don't count there."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "").to_pylist()
            for a, b in chunks(texts):
                counts: Counter = Counter()
                for body in texts[a:b]:
                    for part in plain_parts(body, special):
                        if isinstance(part, str):
                            counts.update(split_text(part))
                often = [(w, n) for w, n in counts.items() if n > 1]
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # No more rows than the lexicon has words; very long words would only bloat it.
    return counted.where(F.octet_length("word") <= 64).orderBy(F.desc("n"), "word").limit(most).select("word")

