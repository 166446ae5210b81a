"""Interpolated modified Kneser-Ney scores from runs of words counted over a whole corpus.

Words and runs are kept as sorted arrays of hashes, cut into parts by their leading bits; a run is known by the places of
the two shorter runs that it begins and ends with. Tasks count the distinct runs of their rows, Spark brings each part's
counts together, and one task per part adds them up and writes its arrays. Scoring maps these into memory and looks the
distinct runs of many texts up in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.counting import PACKED, Counter, Lookup, add_up, by_part, indexed, packed, packed_small, restored, small_keys, squeezed, starts_of
from surgecast.llm.hashing import STEP, mix, word_hashes
from surgecast.llm.storage import ArrayFolder
from surgecast.session import fresh_work_dir

# Tokens that no text has: one ends every text and is predicted like a word, one comes before the first word.
END, START = mix(np.array([101, 102], np.uint64) * STEP)

# Tokens that are looked up together.
BATCH = 1_000_000


# Odd factors that spread a number's bits over those before them.
SPREAD = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def scattered(x: np.ndarray, bits: int) -> np.ndarray:
    """Numbers of ``bits`` bits, each turned into another one of as many bits that looks random."""
    half, most = np.uint64((bits + 1) // 2), np.uint64((1 << bits) - 1)
    for factor in SPREAD:
        x = (x ^ (x >> half)) * np.uint64(factor) & most
    return x ^ (x >> half)


def gathered_up(x: np.ndarray, bits: int) -> np.ndarray:
    """The numbers that ``scattered`` turns into ``x``."""
    half, most = np.uint64((bits + 1) // 2), np.uint64((1 << bits) - 1)
    for factor in reversed(SPREAD):
        x = (x ^ (x >> half)) * np.uint64(pow(factor, -1, 1 << 64)) & most
    return x ^ (x >> half)


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of texts with their tokens and where each text begins."""
    for first in range(0, len(texts), 300):
        part = texts[first:first + 300]
        words, at = word_hashes(part)
        yield first, first + len(part), np.insert(words, at[1:], END), at[:-1] + np.arange(len(part))


def discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, given how many keys have a count of 1, 2, 3 and 4."""
    n = np.maximum(seen.astype(float), 1e-9)
    share = n[0] / (n[0] + 2 * n[1])
    wanted = [k - (k + 1) * share * n[k] / n[k - 1] if seen[k - 1] else 0.5 for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.1), k) for k, d in zip((0.9, 1.8, 2.7), wanted, strict=True))])


def freed(count: np.ndarray, off: np.ndarray) -> np.ndarray:
    """What is left of counts after their discounts."""
    return np.maximum(count - off[np.minimum(count, 3)], 0)


class KneserNey:
    """A model of runs of up to ``order`` words, counted over all rows of ``docs``.

    Words are runs without white space, A to Z in lower case; every text, null and empty ones too, closes with an end
    token that is counted and predicted like a word, and begins after ``order`` - 1 start tokens. ``parts`` is the number
    of files per array, by default the session's number of shuffle partitions.
    """

    def __init__(self, docs: DataFrame, text: str = "text", parts: int | None = None, order: int = 2) -> None:
        if order < 2:
            raise ValueError("order must be 2 or more")
        spark = docs.sparkSession
        parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = self.folder = ArrayFolder(fresh_work_dir(spark, "language-model"))
        self.order = order

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = Counter(parts, packed_small)
            for batch in batches:
                for _, _, tokens, _ in tokens_of(batch.column(0)):
                    yield from counter.add(tokens)
            yield from counter.flush()

        def summed(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            return add_up([small_keys(k, np.uint64) for k in keys], [restored(c, np.uint32).astype(np.int64) for c in counts])

        def keep_words(part: int, keys: list[bytes], counts: list[bytes]) -> Iterator[pa.RecordBatch]:
            key, count = summed(keys, counts)
            total, known = int(count.sum()), len(key)
            if starts_of(parts)[part] <= START and (part + 1 == parts or START < starts_of(parts)[part + 1]):
                at = np.searchsorted(key, START)
                key, count = np.insert(key, at, START), np.insert(count, at, 0)
            folder.write(f"run1-keys-{part}", key)
            folder.write(f"run1-counts-{part}", count)
            yield pa.RecordBatch.from_pydict({"part": [part], "size": [len(key)], "known": [known], "total": [total]})

        # The start token needs a place too, so its part is there even without words.
        nothing = spark.createDataFrame([(int(np.searchsorted(starts_of(parts), START, "right")) - 1, squeezed(np.zeros(0, np.uint64)), squeezed(np.zeros(0, np.uint32)))], PACKED)
        rows = by_part(docs.select(text).mapInArrow(count_words, PACKED).union(nothing), keep_words, "part long, size long, known long, total long").collect()
        self.tokens, self.distinct = sum(r.total for r in rows), sum(r.known for r in rows)

        def level(length: int, found: list) -> Lookup:
            sizes = [0] * parts
            for r in found:
                sizes[r.part] = r["size"]
            if length < order and sum(sizes) >= 1 << 32:
                raise ValueError(f"more distinct runs of {length} words than longer ones have room for")
            return Runs(folder, length, sizes, levels[-1]) if length > 1 else Lookup(folder, "run1", sizes)

        def counted(known: list[Lookup]) -> DataFrame:
            """Counts of the runs that are one word longer than the longest known ones."""
            def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                counter = Counter(parts, packed_small)
                for tokens, at, _ in gathered(batches):
                    places, depth = places_of(known, tokens, at, order)
                    distinct, back = places[-1]
                    yield from counter.add(joined(distinct[back], known[-1])[depth >= len(known)])
                yield from counter.flush()

            return docs.select(text).mapInArrow(count_runs, PACKED)

        def keep_keys(length: int) -> Callable[[int, list[bytes], list[bytes]], Iterator[pa.RecordBatch]]:
            def keep(part: int, keys: list[bytes], counts: list[bytes]) -> Iterator[pa.RecordBatch]:
                key, _ = summed(keys, counts)
                write_keys(folder, length, part, key, levels[length - 2])
                yield pa.RecordBatch.from_pydict({"part": [part], "size": [len(key)]})

            return keep

        levels: list[Lookup] = []
        levels.append(level(1, rows))
        for length in range(2, order):
            levels.append(level(length, by_part(counted(levels), keep_keys(length), "part long, size long").collect()))

        def facts_of(key: np.ndarray, count: np.ndarray, shorter: Lookup) -> Iterator[pa.RecordBatch]:
            """For each shorter run: sum and number of counts 1, 2, 3 and more after it, and number of words before it."""
            former, last = parted(key[count > 0], shorter)
            # Places and counts fit into half a number each, so one sort brings the counts of a shorter run together.
            both = former.astype(np.uint64) << np.uint64(32) | np.minimum(count[count > 0], (1 << 32) - 1).astype(np.uint64)
            both.sort()
            former, count = (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32)
            last = np.sort(last.astype(np.uint32))
            begin, follows = (np.flatnonzero(np.append(True, x[1:] != x[:-1])[:len(x)]) for x in (former, last))
            place = np.sort(np.concatenate([former[begin], last[follows]]))
            place = place[np.append(True, place[1:] != place[:-1])[:len(place)]]
            values = np.zeros((5, len(place)), np.uint32)
            if len(place):
                at = np.searchsorted(place, former[begin])
                for row, fact in zip(values, (count, count == 1, count == 2, count >= 3)):
                    row[at] = np.add.reduceat(fact, begin, dtype=np.int64)
                values[4, np.searchsorted(place, last[follows])] = np.diff(np.append(follows, len(last)))
            cuts = np.searchsorted(place, np.append(0, np.cumsum(shorter.sizes)))
            for to, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    # Columns one by one pack better than rows.
                    yield packed_small(to, place[a:b], values[:, a:b].ravel())

        def about(length: int, part: int, size: int, count: np.ndarray) -> pa.RecordBatch:
            """What the driver needs to know of a part; goes through the later steps as a part of its own."""
            seen = np.bincount(np.minimum(count, 5), minlength=6)[1:5]
            return packed(parts, np.array([length, part, size, count.sum(), (count >= 3).sum(), *seen], np.int64), np.zeros(0, np.int64))

        def keep_longest(part: int, keys: list[bytes], counts: list[bytes]) -> Iterator[pa.RecordBatch]:
            key, count = summed(keys, counts)
            write_keys(folder, order, part, key, levels[-1])
            write_small(folder, f"run{order}-counts", part, count[:, None])
            yield from facts_of(key, count, levels[-1])
            yield about(order, part, len(key), count)

        def keep_facts(length: int) -> Callable[[int, list[bytes], list[bytes]], Iterator[pa.RecordBatch]]:
            own = levels[length - 1]

            def keep(part: int, keys: list[bytes], counts: list[bytes]) -> Iterator[pa.RecordBatch]:
                if part == parts:
                    for k in keys:
                        yield packed(parts, np.frombuffer(k, np.int64), np.zeros(0, np.int64))
                    return
                values = np.zeros((5, own.sizes[part]), np.int64)
                for k, c in zip(keys, counts, strict=True):
                    place = small_keys(k, np.uint32).astype(np.int64) - sum(own.sizes[:part])
                    for row, fact in zip(values, restored(c, np.uint32).reshape(5, len(place))):
                        row[place] += fact
                write_small(folder, f"run{length}-facts", part, values.T)
                if length > 1:
                    # Shorter runs count by how many words come before them.
                    yield from facts_of(own.keys(part), values[4], levels[length - 2])
                yield about(length, part, own.sizes[part], values[4])

            return keep

        facts = by_part(counted(levels), keep_longest, PACKED)
        for length in range(order - 1, 0, -1):
            facts = by_part(facts, keep_facts(length), PACKED)
        told = np.array([np.frombuffer(r["keys"], np.int64) for r in facts.collect()], np.int64).reshape(-1, 9)
        sizes = [0] * parts
        for _, part, size, *_ in told[told[:, 0] == order].tolist():
            sizes[part] = size
        self.levels = [*levels, Runs(folder, order, sizes, levels[-1])]
        self.off = [discounts(told[told[:, 0] == length, 5:].sum(axis=0)) for length in range(1, order + 1)]
        _, _, _, wide, many, one, two, *_ = told[told[:, 0] == 1].sum(axis=0).tolist()
        self.wide = max(wide, 1)
        # What the discounts free is spread evenly over all words and one unknown one.
        self.even = (self.off[0][1:] @ [one, two, many] / self.wide if wide else 1.0) / (self.distinct + 1)

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key``, n_tokens, n_known, base_score and score of the whole text.

        ``n_known`` counts tokens that the model has seen, ``base_score`` is the text's log10 probability by add-one
        word frequencies and ``score`` that by the model; the perplexity is 10 ** (-score / n_tokens). Null and empty
        texts are the end token alone. Repeated rows are scored alike, an empty table gives no rows, and other columns
        are not read. A model of no documents gives every token the same probability.
        """
        levels, off, wide, even, order = self.levels, self.off, self.wide, self.even, self.order
        total, distinct = self.tokens, self.distinct

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokens, at, names in gathered(batches, keyed=True):
                places, depth = places_of(levels, tokens, at, order)
                real = np.flatnonzero(depth >= order - 1)
                runs, back = places[0]
                facts, seen = take_small(levels[0], "facts", runs, 5), levels[0].take("counts", np.int64, runs)
                chance = (freed(facts[:, 4], off[0]) / wide + even)[back[real]]
                # What depends on a run alone is worked out once for each distinct one.
                for length in range(2, order + 1):
                    total_after = np.maximum(facts[:, 0], 1)
                    free = np.where(facts[:, 0] > 0, facts[:, 1:4] @ off[length - 1][1:] / total_after, 1.0)
                    context = back[real - 1]
                    runs, back = places[length - 1]
                    if length < order:
                        facts = take_small(levels[length - 1], "facts", runs, 5)
                        number = facts[:, 4]
                    else:
                        number = take_small(levels[-1], "counts", runs, 1)[:, 0]
                    chance = freed(number, off[length - 1])[back[real]] / total_after[context] + free[context] * chance
                word = places[0][1][real]
                add = lambda x: np.add.reduceat(x, at)
                yield pa.RecordBatch.from_arrays([
                    names, pa.array(np.diff(np.append(at, len(tokens)))), pa.array(add((seen > 0).astype(np.int64)[word])),
                    pa.array(add(np.log10((seen + 1) / (total + distinct + 1))[word])), pa.array(add(np.log10(chance)))],
                    [name_of, "n_tokens", "n_known", "base_score", "score"])

        name_of = key
        schema = T.StructType([docs.schema[key], *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")), *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])
        return docs.select(key, text).mapInArrow(run, schema)


def gathered(batches: Iterator[pa.RecordBatch], keyed: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array | None]]:
    """Tokens, beginnings and keys of texts that together have about BATCH tokens."""
    held: list[tuple] = []
    size = 0

    def together() -> tuple[np.ndarray, np.ndarray, pa.Array | None]:
        shift = np.cumsum([0, *(len(h[0]) for h in held)])
        return (np.concatenate([h[0] for h in held]), np.concatenate([h[1] + s for h, s in zip(held, shift)]),
                pa.concat_arrays([h[2] for h in held]) if keyed else None)

    for batch in batches:
        for a, b, tokens, at in tokens_of(batch.column(batch.num_columns - 1)):
            held.append((tokens, at, batch.column(0).slice(a, b - a)))
            size += len(tokens)
            if size > BATCH:
                yield together()
                held, size = [], 0
    if held:
        yield together()


def width_of(level: Lookup) -> int:
    """Bits that hold every place of a level."""
    return max(sum(level.sizes).bit_length(), 1)


def joined(place: np.ndarray, level: Lookup) -> np.ndarray:
    """Keys of the runs made of each run of a level and the one that ends a word earlier.

    A key is no wider than the two places and begins at the highest bit, so that sorted keys lie close together.
    """
    width = width_of(level)
    room = np.uint64((1 << width) - 1)
    both = (np.roll(place, 1).astype(np.uint64) & room) << np.uint64(width) | place.astype(np.uint64) & room
    return scattered(both, 2 * width) << np.uint64(64 - 2 * width)


def parted(key: np.ndarray, level: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a level that ``joined`` made each key of."""
    width = width_of(level)
    both = gathered_up(key >> np.uint64(64 - 2 * width), 2 * width)
    return (both >> np.uint64(width)).astype(np.int64), (both & np.uint64((1 << width) - 1)).astype(np.int64)


def write_keys(folder: ArrayFolder, length: int, part: int, key: np.ndarray, shorter: Lookup) -> None:
    """Write sorted keys as their last 32 bits, and where the keys of each beginning start.

    A beginning holds all bits before the last 32 and as many more as leave about 16 to 32 keys to each.
    """
    key = key >> np.uint64(64 - 2 * width_of(shorter))
    folder.write(f"run{length}-keys-{part}", key.astype(np.uint32))
    rest = min((int(key[-1] - key[0]) * 16 // len(key)).bit_length(), 32) if len(key) else 32
    head = (key >> np.uint64(rest)).astype(np.int64)
    first, end = (head[0], head[-1] + 1) if len(head) else (0, 0)
    starts = np.searchsorted(head, np.arange(first, end + 1)).astype(np.uint32)
    folder.write(f"run{length}-heads-{part}", np.append(np.array([first, rest], np.int64).view(np.uint32), starts))


class Runs(Lookup):
    """The places of runs of two or more words, whose keys ``write_keys`` wrote."""

    def __init__(self, folder: ArrayFolder, length: int, sizes: list[int], shorter: Lookup) -> None:
        super().__init__(folder, f"run{length}", sizes)
        self.unused = np.uint64(64 - 2 * width_of(shorter))

    def stored(self, part: int) -> tuple[np.ndarray, int, int, np.ndarray]:
        """A part's key endings, its first beginning, the bits after a beginning, and where the keys of each beginning start."""
        heads = self.folder.read(f"{self.name}-heads-{part}", np.uint32)
        first, rest = heads[:4].view(np.int64).tolist()
        return self.folder.read(f"{self.name}-keys-{part}", np.uint32), first, rest, heads[4:]

    def keys(self, part: int) -> np.ndarray:
        """All keys of a part in order."""
        tails, first, rest, starts = self.stored(part)
        heads = np.repeat(np.arange(len(starts) - 1) + first >> 32 - rest, np.diff(starts)).astype(np.uint64)
        return (heads << np.uint64(32) | tails.astype(np.uint64)) << self.unused

    def places_in(self, part: int, keys: np.ndarray) -> np.ndarray:
        tails, first, rest, starts = self.stored(part)
        keys = keys >> self.unused
        head, tail = (keys >> np.uint64(rest)).astype(np.int64) - first, keys.astype(np.uint32)
        inside = (head >= 0) & (head < len(starts) - 1)
        head = np.where(inside, head, 0)
        low, end = starts[head].astype(np.int64), starts[head + 1].astype(np.int64)
        # All keys are searched for at once, each among those with its own beginning.
        for bit in reversed(range(int((end - low).max()).bit_length())):
            near = low + (1 << bit)
            low = np.where((near <= end) & (tails[np.minimum(near, end) - 1] < tail), near, low)
        found = inside & (low < end) & (tails[np.minimum(low, len(tails) - 1)] == tail)
        return np.where(found, low, -1)


def places_of(levels: list[Lookup], tokens: np.ndarray, at: np.ndarray, order: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each length, the places of distinct runs, -1 for unknown ones, and which of these ends at each token; also the tokens' positions.

    Each text has its start tokens before it, so the positions of its own tokens begin with ``order`` - 1.
    """
    tokens = np.insert(tokens, np.repeat(at, order - 1), START)
    begin = at + (order - 1) * np.arange(len(at))
    depth = np.arange(len(tokens)) - np.repeat(begin, np.diff(np.append(begin, len(tokens))))
    distinct, back = indexed(tokens)
    places = [(levels[0].find(distinct), back)]
    last = places[0][0][back]
    for length, (shorter, level) in enumerate(zip(levels, levels[1:]), 2):
        distinct, back = indexed(joined(last, shorter))
        inside = (depth >= length - 1) & (last >= 0) & (np.roll(last, 1) >= 0)
        # The last place stands for all runs with an unknown part.
        found = np.append(level.find(distinct), -1)
        places.append((found, np.where(inside, back, len(distinct))))
        last = found[places[-1][1]]
    return places, depth


def write_small(folder: ArrayFolder, name: str, part: int, values: np.ndarray) -> None:
    """Nearly all values fit into a byte; rows with others are kept whole beside them."""
    folder.write(f"{name}-{part}", np.minimum(values, 255).astype(np.uint8))
    high = np.flatnonzero((values >= 255).any(axis=1))
    folder.write(f"{name}-high-{part}", np.column_stack([high, values[high]]).astype(np.int64))


def take_small(level: Lookup, value: str, at: np.ndarray, width: int) -> np.ndarray:
    """Rows of values at the given places; zeros where the place is -1."""
    out = level.take(value, np.uint8, at, width).reshape(len(at), width)
    high = np.flatnonzero(out.ravel() == 255) // width
    high = high[np.append(True, high[1:] != high[:-1])[:len(high)]]
    out = out.astype(np.int64)
    ends = np.append(0, np.cumsum(level.sizes))
    part = np.searchsorted(ends, at[high], "right") - 1
    for p in np.unique(part):
        own = high[part == p]
        whole = level.folder.read(f"{level.name}-{value}-high-{p}", np.int64).reshape(-1, width + 1)
        out[own] = whole[np.searchsorted(whole[:, 0], at[own] - ends[p]), 1:]
    return out
