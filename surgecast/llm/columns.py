"""Column expressions over text that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# White space that separates words: the blank and the control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"

# Everything in ASCII that is neither a digit nor a letter.
MARKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` or its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case. Null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separators: str) -> Column:
    """The pieces between runs of ``separators`` (a character class); none for null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), "")


def slide(values: Column, size: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` folded over every run of ``size`` neighbours; none where there are fewer values.

    The run is built by doubling: two overlapping halves cover it, so the cost grows with the logarithm of
    ``size``. ``join`` must therefore not mind an element that is seen twice.
    """
    def widen(have: Column, width: int) -> Column:
        if width == size:
            return F.slice(have, 1, F.greatest(F.size(have) - size + 1, F.lit(0)))
        step = min(width, size - width)
        return let(F.transform(have, lambda v, i: join(v, F.get(have, i + step))), lambda more: widen(more, width + step))

    return let(values, lambda bound: widen(bound, 1))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order; none where there are fewer words."""
    return slide(F.transform(words, lambda w: F.xxhash64(w)), size, F.xxhash64)
