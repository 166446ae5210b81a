"""Fingerprints of documents that tell which passages two versions don't share.

A text's passages are its paragraphs, long ones cut at ends of sentences. A fingerprint is an invertible Bloom lookup
sketch: each passage's digest is counted and XORed into three cells. Subtracting one fingerprint from another cancels
what both texts have, and peeling reads the remaining digests off the cells that hold a single one. Where too many
passages differ for this, both texts are sketched again with four times as many cells, and so on until it succeeds.
Everything is column expressions over one row, so comparing needs no shuffle.

Null, empty and blank texts have no passages, and their fingerprint is empty. A passage that repeats counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.llm.columns import let

# A paragraph, or of a long one the next 80 characters and the rest of their sentence.
PASSAGE = r"[^\n]{80}[^.!?\n]*[.!?]*|[^\n]+"

# Rows of a sketch; every digest goes to one cell in each. A fingerprint has so many cells in a row.
ROWS = 3
WIDTH = 16

# Rounds of peeling; what is left then doesn't come apart.
ROUNDS = 40

CELLS = "array<struct<cell: int, count: int, digests: bigint>>"
DIFFERENCE = "struct<here: array<bigint>, there: array<bigint>>"


def checked(digest: Column) -> Column:
    """A 40-bit digest followed by 24 bits that depend on it, which tell a single digest from a mixture of several."""
    return F.shiftleft(digest, 24).bitwiseOR(F.xxhash64(digest).bitwiseAND(F.lit(0xFFFFFF)))


def passage_digests(text: Column) -> Column:
    """The distinct digests of a text's passages; none for null, empty and blank texts."""
    passages = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)), lambda p: F.trim(p))
    return F.array_distinct(F.transform(F.array_remove(passages, ""), lambda p: checked(F.shiftrightunsigned(F.xxhash64(p), 24))))


def entry(cell: Column, count: Column, digests: Column) -> Column:
    return F.struct(cell.alias("cell"), count.alias("count"), digests.alias("digests"))


def entries(digest: Column, count: Column, width: Column) -> Column:
    """What a digest adds to its cell in each row."""
    return let(F.xxhash64(digest, width), lambda h: F.array(*[entry(
        (F.pmod(F.shiftrightunsigned(h, 20 * r).bitwiseAND(F.lit(0xFFFFF)), width) + width * r).cast("int"), count, digest) for r in range(ROWS)]))


def merged(parts: Column) -> Column:
    """Cells in order, with the counts and digests of equal cells added up and empty ones left out."""
    def add_up(all_: Column, start: Column, end: Column) -> Column:
        first = F.get(all_, start)
        return F.when(end == start + 1, first).otherwise(F.aggregate(
            F.slice(all_, start + 2, end - start - 1), first,
            lambda x, y: entry(x["cell"], x["count"] + y["count"], x["digests"].bitwiseXOR(y["digests"]))))

    def runs(all_: Column) -> Column:
        # Where each cell's entries begin, and the end of all as last.
        begins = F.array_compact(F.transform(all_, lambda x, i: F.when((i == 0) | (F.get(all_, i - 1)["cell"] != x["cell"]), i)))
        return let(begins, lambda at: F.filter(
            F.transform(at, lambda start, k: add_up(all_, start, F.coalesce(F.get(at, k + 1), F.size(all_)))),
            lambda c: (c["count"] != 0) | (c["digests"] != 0)))

    return let(F.sort_array(parts), runs)


def sketch(digests: Column, width: Column) -> Column:
    """For each cell that isn't empty, the number of its digests and their XOR."""
    return merged(F.flatten(F.transform(digests, lambda d: entries(d, F.lit(1), width))))


def subtracted(one: Column, other: Column, width: Column) -> Column:
    """The digests that only one of two sketches of the same width has; null if there are too many for this width."""
    def peel(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1) & (checked(F.shiftrightunsigned(c["digests"], 24)) == c["digests"]))
        single = F.array_distinct(F.transform(alone, lambda c: F.struct(c["count"], c["digests"])))
        fewer = lambda found: F.when(F.size(found) == 0, F.struct(state["cells"], state["found"], F.lit(True).alias("over"))).otherwise(F.struct(
            merged(F.concat(state["cells"], F.flatten(F.transform(found, lambda f: entries(f["digests"], -f["count"], width))))).alias("cells"),
            F.concat(state["found"], found).alias("found"), F.lit(False).alias("over")))
        return F.when(state["over"], state).otherwise(let(single, fewer))

    left = merged(F.concat(one, F.transform(other, lambda c: entry(c["cell"], -c["count"], c["digests"]))))
    start = F.struct(left.alias("cells"), F.array().cast("array<struct<count: int, digests: bigint>>").alias("found"), F.lit(False).alias("over"))
    side = lambda s, sign: F.transform(F.filter(s["found"], lambda f: f["count"] == sign), lambda f: f["digests"])
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel), lambda s: F.when(
        F.size(s["cells"]) == 0, F.struct(side(s, 1).alias("here"), side(s, -1).alias("there"))))


def differing(one: Column, other: Column, one_digests: Column, other_digests: Column) -> Column:
    """The passage digests that only the first (``here``) or only the second text (``there``) has.

    ``one`` and ``other`` are the texts' sketches of WIDTH. Where these fail, wider ones are made from the digests, each
    with four times as many cells. The widest have room for over ten times the digests, so null is next to impossible.
    """
    steps = F.greatest(F.ceil(F.log2((F.size(one_digests) + F.size(other_digests) + 1) / F.lit(WIDTH)) / 2), F.lit(0)).cast("int") + 4
    wider = F.transform(F.sequence(F.lit(1), steps), lambda i: (F.pow(F.lit(4), i) * WIDTH).cast("int"))
    again = F.aggregate(wider, F.lit(None).cast(DIFFERENCE), lambda found, width: F.coalesce(
        found, subtracted(sketch(one_digests, width), sketch(other_digests, width), width)))
    return F.coalesce(subtracted(one, other, F.lit(WIDTH)), again)


def likeness(difference: Column, digests: Column) -> Column:
    """Share of the passages of both texts that they have in common; 1 for two texts without any."""
    return let(difference, lambda d: let(F.size(digests) - F.size(d["here"]), lambda both: F.when(
        F.size(digests) + F.size(d["there"]) == 0, F.lit(1.0)).otherwise(both / (F.size(digests) + F.size(d["there"])))))


def written(cells: Column) -> Column:
    """A sketch as text: number, count and digests of each cell that isn't empty, in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.lower(F.concat_ws(".", F.hex(c["cell"]), F.hex(c["count"]), F.hex(c["digests"])))), "-")


def with_next(docs: DataFrame, key: str, columns: list[str], parts: int) -> DataFrame:
    """``key`` and ``columns`` of each row and, as next_..., those of the row with the next larger key.

    The last row is followed by the first. Keys are whole numbers; a null key counts as the smallest, and rows that
    repeat a key follow in the order of ``columns``. The keys' order is cut into ranges at keys of the table. A row
    at a cut also goes to the range before it, so no range needs another one and no task sees the whole order.
    """
    own = F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63))
    cuts = docs.agg(F.min(own).alias("first"), F.percentile_approx(own, [i / parts for i in range(1, parts)] or [0.5], 10 * parts).alias("cuts")).first()
    first, cuts = cuts["first"], sorted({*(cuts["cuts"] or [])} - {cuts["first"]})
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    range_ = F.size(F.filter(bounds, lambda b: b <= F.col("_at")))
    # A visitor closes the range before its own; the very first rows close the last range.
    visits = F.when(F.col("_at") == F.lit(first), F.lit(len(cuts))).when(F.array_contains(bounds, F.col("_at")), range_ - 1)
    places = F.array_compact(F.array(F.struct(range_.alias("_range"), F.lit(False).alias("_visitor")), F.when(visits.isNotNull(), F.struct(visits.alias("_range"), F.lit(True).alias("_visitor")))))
    placed = docs.select(key, *columns, own.alias("_at")).select("*", F.explode(places).alias("_place")).select("*", "_place._range", "_place._visitor")
    order = Window.partitionBy("_range").orderBy("_visitor", "_at", *columns)
    return placed.select(key, *columns, "_visitor", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(~F.col("_visitor")).drop("_visitor")
