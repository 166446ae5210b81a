"""Find benchmark passages in documents by winnowing.

A text's fingerprints are the minimum hashes of all sliding windows over its word runs. Two texts that share a span as
long as a window have that window's minimum in common, so joining fingerprints misses no shared span. What the join
finds is then extended to the exact words that the shared spans cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.llm.columns import MARKS, ascii_lower, let, slide, split_words, window_hashes
from surgecast.llm.storage import stored

# Words in one hashed run. Shorter runs select more candidates that then fail, longer ones more fingerprints.
RUN = 6


def item_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; every character outside ASCII counts as a letter."""
    return split_words(ascii_lower(text), MARKS)


def fingerprints(words: Column, spans: list[int]) -> Column:
    """Distinct hashes such that texts sharing a span of any of the given lengths share one of them."""
    runs: dict[int, int] = {}
    for span in spans:
        run = min(span, RUN)
        # A narrower window selects all that a wider one does.
        runs[run] = min(span - run + 1, runs.get(run, span))
    picked = [slide(window_hashes(words, run), wide, F.least) for run, wide in runs.items()]
    return F.array_distinct(F.concat(*picked)) if picked else F.array().cast("array<bigint>")


def shared_words(docs: DataFrame, items: DataFrame, span: int = 13, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Count, per document, the words that lie in a span of ``span`` words taken from a benchmark item.

    Returns ``key``, n_words, n_hit and items (the sorted keys, as text, of the items whose spans occur). An item with
    fewer words than a span is one span as a whole. Null, empty and wordless texts have no words, hit nothing and are
    hit by nothing. Rows that repeat a key count as one document, repeated items count once, and other columns are not
    read. An empty benchmark leaves all documents without hits.
    """
    known = items.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"), item_words(F.col(item_text)).alias("words"))
    known = known.where(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(span)))
    # No more values than a span has words.
    spans = sorted(r.span for r in known.select("span").distinct().collect())
    by_span = lambda make: F.coalesce(*[F.when(F.col("span") == s, make(s)) for s in spans], F.array().cast("array<bigint>"))
    windows = known.select("item", "span", by_span(lambda s: let(F.col("words"), lambda w: window_hashes(w, s))).alias("windows"),
                           by_span(lambda s: let(F.col("words"), lambda w: fingerprints(w, spans))).alias("prints")).distinct()
    prints = windows.select("item", F.explode("prints").alias("print")).distinct()

    seen = docs.select(F.col(key).alias("id"), let(item_words(F.col(text)), lambda w: F.struct(F.size(w).cast("long").alias("n"), fingerprints(w, spans).alias("prints"))).alias("d"))
    rows = seen.select("id", "d.n", F.posexplode_outer("d.prints").alias("at", "print")).join(prints, "print", "left")
    # One row without a match keeps each document. Two later steps read the result, which is small.
    kept = rows.where("item is not null or coalesce(at, 0) = 0")
    found = stored(kept.groupBy("id").agg(F.max("n").alias("n_words"), F.collect_set("item").alias("candidates")), "candidates")

    pairs = found.where(F.size("candidates") > 0).select("id", F.explode("candidates").alias("item")).join(windows, "item")
    wanted = pairs.groupBy("id").agg(F.collect_set(F.struct("item", "span", "windows")).alias("wanted"))
    exact = docs.select(F.col(key).alias("id"), F.col(text).alias("body")).join(wanted, "id")

    def within(words: Column, size: int) -> Column:
        """Covered word positions and occurring items among those with spans of ``size`` words."""
        own = F.filter("wanted", lambda x: x["span"] == size)
        spans_of = F.array_distinct(F.flatten(F.transform(own, lambda x: x["windows"])))
        starts = lambda here: let(spans_of, lambda known: F.filter(
            F.transform(here, lambda h, i: F.when(F.array_contains(known, h), i)), lambda i: i.isNotNull()))
        return let(window_hashes(words, size), lambda here: F.struct(
            F.flatten(F.transform(starts(here), lambda i: F.sequence(i, i + size - 1))).alias("covered"),
            F.transform(F.filter(own, lambda x: F.arrays_overlap(x["windows"], here)), lambda x: x["item"]).alias("items")))

    def extend(words: Column) -> Column:
        return let(F.array(*[within(words, s) for s in spans]), merge)

    def merge(each: Column) -> Column:
        return F.struct(F.size(F.array_distinct(F.flatten(F.transform(each, lambda e: e["covered"])))).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten(F.transform(each, lambda e: e["items"])))).alias("items"))

    none = F.array().cast("array<string>")
    if not spans:
        return found.select(F.col("id").alias(key), "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    hits = exact.select("id", let(item_words(F.col("body")), extend).alias("h")).groupBy("id").agg(F.max("h").alias("h"))
    return found.join(hits, "id", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("h.items", none).alias("items"))


def contaminated() -> Column:
    """Whether a twentieth or more of a document's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
