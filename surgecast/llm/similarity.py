"""Exact near-duplicate components by a join in the metric space of Jaccard distances.

Most documents have no shingle in common, so their distance is 1 and no document is a useful pivot for all. The first
pivots are therefore single shingles: a document can only have a partner among those that share one of its rarest
shingles, and the groups that this gives are the first regions. Within a region, documents are pivots. Each document
belongs to its nearest pivot, and the triangle inequality tells which others' partners may lie across the border, so
that these are joined there too. Regions are split again until they are small or one component. Texts with equal
shingles are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.llm.counting import PACKED, Counter, Lookup, add_up, by_part, indexed, packed_small, restored, small_keys
from surgecast.llm.graph import components
from surgecast.llm.hashing import mix, run_hashes, word_hashes
from surgecast.llm.storage import ArrayFolder, stored, tidy
from surgecast.session import fresh_work_dir

# Shingles that one task joins at once. Larger regions are cut into blocks, and every two blocks are joined.
REGION = 4_000_000

# Shingles of whole texts that a task counts at once; sorting them takes several times their room. Twice as many are
# looked up at once, as each lookup opens the files of the whole table.
GROUP = 250_000

# Documents of a region that are compared without further pivots, and pivots of larger ones.
SMALL = 64
PIVOTS = 8


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order; a shorter text is one shingle."""
    for first in range(0, len(texts), 500):
        words, at = word_hashes(texts[first:first + 500])
        runs, at = run_hashes(words, at, size, whole=True)
        for a, b in zip(at, at[1:]):
            yield np.unique(runs[a:b])


def describe(docs: DataFrame, size: int) -> DataFrame:
    """For each document the size of its set and two sums that tell sets apart."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(own), mix(own).sum(dtype=np.uint64), mix(own ^ np.uint64(0xABCDEF)).sum(dtype=np.uint64)) for own in shingle_sets(batch.column(1), size)]
            n, x, y = (pa.array(np.array(c, np.uint64).view(np.int64)) for c in zip(*rows)) if rows else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), n, x, y], ["id", "n", "x", "y"])

    return docs.mapInArrow(run, "id long, n long, x long, y long")


def count_shingles(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """In how many of the texts each shingle is, as packed rows; more than 255 texts count as 255."""
    def pack(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return packed_small(part, keys, np.minimum(counts, 255).astype(np.uint8))

    # Most shingles are in one text only, so that holding more of them would hardly save rows.
    counter = Counter(parts, pack, held=2 * GROUP)
    for batch in batches:
        for sets in together(shingle_sets(batch.column(0), size), GROUP):
            yield from counter.add(np.concatenate(sets))
    yield from counter.flush()


def shared_shingles(docs: DataFrame, size: int) -> Lookup:
    """All shingles that at least two documents have, with the number of these documents up to 255."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = ArrayFolder(fresh_work_dir(docs.sparkSession, "shingles"))

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_shingles(batches, size, parts)

    def keep(part: int, keys: list[bytes], counts: list[bytes]) -> Iterator[pa.RecordBatch]:
        key, number = add_up([small_keys(k, np.uint64) for k in keys], [restored(c, np.uint8).astype(np.uint32) for c in counts])
        several = number > 1
        folder.write(f"shingle-keys-{part}", key[several])
        folder.write(f"shingle-counts-{part}", np.minimum(number[several], 255).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"part": [part], "size": [int(several.sum())]})

    sizes = [0] * parts
    for r in by_part(docs.select("text").mapInArrow(count, PACKED), keep, "part long, size long").collect():
        sizes[r.part] = r["size"]
    return Lookup(folder, "shingle", sizes)


def together(sets: Iterator[np.ndarray], most: int) -> Iterator[list[np.ndarray]]:
    """Lists of sets with about ``most`` shingles each."""
    held, number = [], 0
    for own in sets:
        held.append(own)
        number += len(own)
        if number > most:
            yield held
            held, number = [], 0
    if held:
        yield held


def rare_shingles(docs: DataFrame, shared: Lookup, size: int, share: tuple[int, int]) -> DataFrame:
    """As many of each document's rarest shingles as it takes to share one with every near duplicate.

    Those that no other document has are left out, so most documents without a near duplicate give no rows.
    """
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sets in together(shingle_sets(batch.column(1), size), 2 * GROUP):
                distinct, back = indexed(np.concatenate(sets))
                number = shared.take("counts", np.uint8, shared.find(distinct)).astype(np.uint64)
                ranked = (number << np.uint64(56) | distinct >> np.uint64(8))[back]
                ends = np.append(0, np.cumsum([len(s) for s in sets]))
                found = []
                for a, b in zip(ends, ends[1:]):
                    need = b - a - -(-share[0] * (b - a) // share[1]) + 1
                    rare = np.partition(ranked[a:b], need - 1)[:need] if b > a else ranked[a:b]
                    found.append(rare[rare >> np.uint64(56) > 0])
                tokens = np.concatenate(found)
                names = batch.column(0).slice(first, len(sets)).take(pa.array(np.repeat(np.arange(len(sets)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([names, pa.array(tokens.view(np.int64))], ["id", "token"])
                first += len(sets)

    return docs.mapInArrow(run, "id long, token long")


def neighbours(tokens: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Edges among documents that share a rare shingle and have sizes that allow for the similarity.

    In order of size, a document hangs under the first one before it without a gap between that is too wide.
    """
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = head = None
        for batch in batches:
            token, n, name = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(token):
                continue
            fresh = np.append(True, (token[1:] != token[:-1]) | (share[1] * n[:-1] < share[0] * n[1:]))
            joins = before is not None and before[0] == token[0] and share[1] * before[1] >= share[0] * n[0]
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(token)), 0))
            heads = name[first]
            if joins:
                heads[first == 0] = head
            pairs = np.unique(np.stack([name, heads])[:, name != heads], axis=1)
            before, head = (token[-1], n[-1]), heads[-1]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return tokens.select("token", "n", "id").repartition("token").sortWithinPartitions("token", "n", "id").mapInArrow(run, "a long, b long")


class Region:
    """Joins the sets of one region exactly. ``root`` leads every set to that of its component."""

    def __init__(self, sets: list[np.ndarray], share: tuple[int, int]) -> None:
        self.share, self.size = share, np.array([len(s) for s in sets])
        self.root = np.arange(len(sets))
        token = indexed(np.concatenate(sets).astype(np.uint64, copy=False))[1].astype(np.int32)
        count = np.bincount(token)
        # Only shingles of several sets can be in an intersection.
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.size)
        common = count[token] > 1
        self.token, self.at = token[common], np.append(0, np.cumsum(np.bincount(owner[common], minlength=len(sets))))
        order = np.argsort(self.token, kind="stable")
        self.owner, self.from_ = owner[common][order], np.append(0, np.cumsum(np.bincount(self.token, minlength=len(count))))

    def shared(self, one: int) -> np.ndarray:
        """How many shingles each set has in common with one of them."""
        own = self.token[self.at[one]:self.at[one + 1]]
        start, number = self.from_[own], self.from_[own + 1] - self.from_[own]
        total = np.cumsum(number)
        spread = np.repeat(start - total + number, number) + np.arange(total[-1] if len(total) else 0)
        return np.bincount(self.owner[spread], minlength=len(self.size))

    def link(self, one: int, common: np.ndarray) -> np.ndarray:
        """Unite a set with all that are similar enough; returns its distance from every set."""
        union = self.size + self.size[one] - common
        near = self.share[1] * common >= self.share[0] * union
        near[one] = True
        roots = np.unique(self.root[near])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]
        return 1 - common / np.maximum(union, 1)

    def join(self, members: np.ndarray) -> None:
        if len(np.unique(self.root[members])) == 1:
            return
        if len(members) > SMALL:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            far = np.stack([self.link(p, self.shared(p))[members] for p in pivots])
            radius = 1 - self.share[0] / self.share[1]
            border = far <= far.min(axis=0) + 2 * radius + 1e-9
            if (border.sum(axis=1) < 0.8 * len(members)).all():
                for cell in border:
                    self.join(members[cell])
                return
        for one in members:
            # Once all members are one component, nothing is left to find.
            if (self.root[members] == self.root[members[0]]).all():
                return
            self.link(one, self.shared(one))


def join_regions(rows: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """Links (``a``, ``b``) that connect the near duplicates of each region; regions come whole and in order."""
    def solve(names: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        region = Region(sets, share)
        groups: list[np.ndarray] = [np.arange(len(sets))]
        for members in groups:
            region.join(members)
        name = np.array(names, np.int64)
        linked = np.flatnonzero(region.root != np.arange(len(sets)))
        return pa.RecordBatch.from_arrays([pa.array(name[linked]), pa.array(name[region.root[linked]])], ["a", "b"])

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sets, held, last = [], [], 0, None
        for batch in batches:
            for key, name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), size), strict=True):
                if key != last and names:
                    yield solve(names, sets)
                    names, sets = [], []
                last = key
                names.append(name)
                sets.append(own)
        if names:
            yield solve(names, sets)

    return rows.select("region", "id", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, share: tuple[int, int] = (80, 100), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents whose sets of ``size``-word shingles have a Jaccard similarity of ``share`` or more.

    Returns ``key``, n_shingles and component_id, the smallest key that links lead to. Words are runs without white
    space, A to Z in lower case. A text of fewer words is one shingle as a whole; null and empty texts have none and
    are linked with nothing. The key is a whole number; rows that repeat one are one document if their texts are equal.
    An empty table gives no rows, and other columns are not read.
    """
    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(describe(slim, size), "sets")
    same = described.where("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("first"))
    named = stored(described.join(same, ["n", "x", "y"], "left").select("id", "n", F.coalesce("first", "id").alias("first")), "firsts")
    single = named.where("id = first and n > 0").select("id", "n").distinct()

    rare = rare_shingles(slim, shared_shingles(slim, size), size, share).join(single, "id")
    near = components(neighbours(rare, share))
    regions = stored(near.union(near.select("root", "root").distinct()).toDF("id", "region").join(single, "id"), "regions")

    # A region beyond what a task holds is cut into blocks by key, and each two blocks are a region of their own.
    blocks = regions.groupBy("region").agg(F.ceil(F.sum("n") / F.lit(REGION / 2)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") <= 2, F.array(F.lit("0"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.concat_ws("-", F.least(j, block), F.greatest(j, block))))
    placed = regions.join(blocks, "region").select("id", "region", F.explode(pairs).alias("pair"))
    whole = slim.join(placed, "id").select(F.concat_ws(":", "region", "pair").alias("region"), "id", "text")
    links = components(join_regions(whole.repartition("region").sortWithinPartitions("region", "id"), size, share))
    root = named.join(links, F.col("first") == F.col("node"), "left")
    return root.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "first").alias("component_id"))
