"""Hashes of words and word runs for whole batches of texts at a time, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that are hashed at once; bounds memory for very long texts.
PIECE = 1 << 18

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value for each byte; capitals A to Z have that of their small letter.
VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * STEP)
VALUE[65:91] = VALUE[97:123]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """1, STEP, its square and so on, and the factors that undo them."""
    return tuple(np.append(np.uint64(1), np.full(size - 1, factor, np.uint64)).cumprod(dtype=np.uint64) for factor in (int(STEP), pow(int(STEP), -1, 1 << 64)))


# A piece ends with a whole word, so most are a little longer than PIECE.
POWERS = powers(PIECE + (1 << 12))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end and where each begins, with the end as last entry; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(space: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE bytes that cut no word."""
    at, end = 0, len(space)
    while at < end:
        to = min(at + PIECE, end)
        while to < end and not (space[to] or offsets[np.searchsorted(offsets, to)] == to):
            to += 1
        yield at, to
        at = to


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, A to Z in lower case, and where each text's words begin.

    Words are runs without white space. The second array has the number of all words as last entry.
    """
    data, offsets = text_bytes(texts)
    # White space: the blank and the control characters from tab to carriage return.
    space = (data == 32) | (data - np.uint8(9) < 5)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hashes, starts = [], []
    for at, to in pieces(space, offsets):
        blank = space[at:to]
        begins, ends = ~blank, ~blank
        begins[1:] &= blank[:-1] | first[at + 1:to]
        ends[:-1] &= blank[1:] | first[at + 1:to]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        if len(begin):
            # A word's hash is the sum of its bytes' values times the powers of their places in the word. It is the
            # difference of two sums over the piece, shifted back to the word's begin.
            power, undo = POWERS if to - at <= len(POWERS[0]) else powers(to - at)
            sums = np.zeros(to - at + 1, np.uint64)
            np.cumsum(VALUE.take(data[at:to], mode="wrap") * power[:to - at], out=sums[1:])
            hashes.append(mix((sums[end + 1] - sums[begin]) * undo[begin]))
            starts.append(begin + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def run_hashes(words: np.ndarray, offsets: np.ndarray, size: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words within a text, and where each text's runs begin.

    A text with fewer words has no run, or with ``whole`` its whole sequence as one.
    """
    counts = np.diff(offsets)
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        total = mix(total * STEP + words[j:len(words) - size + 1 + j]) if len(total) else total
    number = np.maximum(counts - size + 1, 0)
    inside = np.repeat(offsets[:-1], number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    runs = total[inside]
    short = np.flatnonzero((counts > 0) & (counts < size)) if whole else []
    if len(short):
        own = []
        for i in short:
            h = np.full(1, counts[i], np.uint64)
            for w in words[offsets[i]:offsets[i + 1]]:
                h = mix(h * STEP + w)
            own.append(h[0])
        begin = np.cumsum(number) - number
        runs = np.insert(runs, begin[short], own)
        number = number.copy()
        number[short] = 1
    return runs, np.concatenate([[0], np.cumsum(number)])
