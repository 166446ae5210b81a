"""Counts of hashes over a whole corpus, kept as sorted arrays that workers map into memory.

Tasks count the distinct hashes of their rows. Spark brings the counts of each part, a range of hashes, together, and
one task per part adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from surgecast.llm.storage import ArrayFolder, tidy

# Distinct hashes that a task gathers before it passes them on.
HELD = 6_000_000


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    if not len(key):
        return key, count
    # Most counts are 1. Sorting keys alone is many times faster than sorting them with their counts.
    other = np.flatnonzero(count != 1)
    others, more = key[other], count[other] - 1
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    key, count = key[first], np.diff(np.append(first, len(key))).astype(count.dtype)
    if len(others):
        order = np.argsort(others)
        others, more = others[order], more[order]
        first = np.flatnonzero(np.append(True, others[1:] != others[:-1]))
        count[np.searchsorted(key, others[first])] += np.add.reduceat(more, first)
    return key, count


def indexed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit values in order, and for each value its place among them.

    What is sorted are the leading bits of the values, with the position in place of the last bits.
    """
    room = np.uint64((1 << len(values).bit_length()) - 1)
    both = values & ~room | np.arange(len(values), dtype=np.uint64)
    both.sort()
    order = (both & room).astype(np.int64)
    there = values[order]
    if (there[1:] < there[:-1]).any():
        # Different values that begin alike.
        return np.unique(values, return_inverse=True)
    new = np.append(True, there[1:] != there[:-1])[:len(there)]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return there[new], place


def starts_of(parts: int) -> np.ndarray:
    """The smallest hash of each part."""
    return np.array([(k << 64) // parts for k in range(parts)], np.uint64)


def squeezed(values: np.ndarray) -> bytes:
    """Values with their first bytes together, then their second ones and so on: bytes that hardly differ take no room."""
    single = values.view(np.uint8).reshape(len(values), values.itemsize)
    planes = np.empty(single.shape[::-1], np.uint8)
    # One byte at a time is several times faster than transposing all at once.
    for k, plane in enumerate(planes):
        plane[:] = single[:, k]
    return zstandard.ZstdCompressor(level=1).compress(planes)


def restored(data: bytes, dtype: type) -> np.ndarray:
    """The values that ``squeezed`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    single = np.empty(planes.shape[::-1], np.uint8)
    for k, plane in enumerate(planes):
        single[:, k] = plane
    return single.view(dtype).reshape(-1)


class Counter:
    """Adds up counts of hashes and hands them out in packed parts, as rows that ``pack`` makes.

    It holds about ``held`` distinct hashes; fewer take less memory and give more rows.
    """

    def __init__(self, parts: int, pack: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch] | None = None, held: int = HELD) -> None:
        self.starts, self.keys, self.counts, self.size, self.held = starts_of(parts), [], [], 0, held
        self.pack = pack or packed

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, count = np.unique(keys, return_counts=True)
        self.keys.append(key)
        self.counts.append(count)
        self.size += len(key)
        if self.size > self.held:
            keys, counts = add_up(self.keys, self.counts)
            self.keys, self.counts, self.size = [keys], [counts], len(keys)
            if self.size > self.held / 2:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            key, count = add_up(self.keys, self.counts)
            at = np.append(np.searchsorted(key, self.starts), len(key))
            for part, (a, b) in enumerate(zip(at, at[1:])):
                if b > a:
                    yield self.pack(part, key[a:b], count[a:b].astype(np.uint32))
        self.keys, self.counts, self.size = [], [], 0


PACKED = "part int, keys binary, counts binary"


def packed(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return row_of(part, keys.tobytes(), counts.tobytes())


def packed_small(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys as distances from one to the next, which ``small_keys`` adds up again, and squeezed counts."""
    return row_of(part, squeezed(np.diff(keys, prepend=keys.dtype.type(0))), squeezed(counts))


def small_keys(data: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(restored(data, dtype), dtype=dtype)


def row_of(part: int, keys: bytes, counts: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([keys], pa.binary()), pa.array([counts], pa.binary())], ["part", "keys", "counts"])


def by_part(rows: DataFrame, finish: Callable[[int, list[bytes], list[bytes]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``finish`` with everything that belongs to a part, one part after the other."""
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, counts = None, [], []
        for batch in batches:
            for p, k, c in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if p != part and keys:
                    yield from finish(part, keys, counts)
                    keys, counts = [], []
                part = p
                keys.append(k)
                counts.append(c)
        if keys:
            yield from finish(part, keys, counts)

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, schema)


class Lookup:
    """Positions of hashes in the sorted parts, and values beside them."""

    def __init__(self, folder: ArrayFolder, name: str, sizes: list[int]) -> None:
        self.folder, self.name, self.sizes = folder, name, sizes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each of the sorted ``keys`` over all parts, -1 where there is none."""
        found = np.full(len(keys), -1, np.int64)
        cuts, begin = np.append(np.searchsorted(keys, starts_of(len(self.sizes))), len(keys)), 0
        for part, size in enumerate(self.sizes):
            a, b = cuts[part], cuts[part + 1]
            if size and b > a:
                at = self.places_in(part, keys[a:b])
                found[a:b] = np.where(at >= 0, at + begin, -1)
            begin += size
        return found

    def places_in(self, part: int, keys: np.ndarray) -> np.ndarray:
        """The position of each key within a part that isn't empty, -1 where there is none."""
        known = self.folder.read(f"{self.name}-keys-{part}", np.uint64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, at, -1)

    def take(self, value: str, dtype: type, at: np.ndarray, width: int = 1) -> np.ndarray:
        """The values at the given positions in order; zero where the position is -1."""
        out = np.zeros((len(at), width), dtype)
        # Places of sorted keys are in order already, which a stable sort notices.
        order = np.flatnonzero(at >= 0)
        order = order[np.argsort(at[order], kind="stable")]
        ends = np.append(0, np.cumsum(self.sizes))
        cuts = np.searchsorted(at[order], ends)
        for part, size in enumerate(self.sizes):
            own = order[cuts[part]:cuts[part + 1]]
            if size and len(own):
                known = self.folder.read(f"{self.name}-{value}-{part}", dtype)
                # Without texts, the start token stands in no pair and has no facts.
                if len(known):
                    out[own] = known.reshape(size, width)[at[own] - ends[part]]
        return out[:, 0] if width == 1 else out
