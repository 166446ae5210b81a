"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.llm.columns import BLANKS, let, slide, split_words
from surgecast.llm.storage import stored

# Traits of a text and the least spread that their thresholds assume, so that a group in which a trait hardly varies
# doesn't reject ordinary texts. Repeated passages are left to the base rules: good texts have them up to that limit.
TRAITS = {"symbol_share": 0.02, "dup_line_share": 0.1, "word_length": 1.0}

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Evenly spaced quantiles that stand for a group where all groups weigh the same.
POINTS = 100


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice in the text."""
    def covered(grams: Column) -> Column:
        ranked = F.array_sort(F.transform(grams, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
        starts = let(ranked, lambda r: F.array_sort(F.transform(
            F.filter(r, lambda s, j: F.coalesce(s["v"] == F.get(r, j - 1)["v"], F.lit(False)) | F.coalesce(s["v"] == F.get(r, j + 1)["v"], F.lit(False))),
            lambda s: s["i"])))
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda v, i: F.coalesce(F.least(F.get(at, i + 1) - v, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b))

    grams = slide(F.transform(words, lambda w: F.xxhash64(w)), WINDOW, F.xxhash64)
    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)))


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use, all over the whole text; zeros for null or empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    numbers = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"))
    return let(split_words(text, BLANKS), numbers)


def thresholds(traits: DataFrame, groups: Sequence[str], reach: float, least_rows: int) -> DataFrame:
    """Per group, the highest value of each trait that still passes: the upper quartile plus ``reach`` times the spread.

    The quartiles come from one mergeable sketch per group. No limit is above that of all groups that share the first
    column (the language), in which every group weighs the same however many rows it has; so a source that is largely
    junk doesn't set its own limit. Groups of fewer than ``least_rows`` rows use the limit of their language.
    """
    broad = groups[0]
    sketches = [F.kll_sketch_agg_double(t).alias(t) for t in TRAITS]
    own = traits.groupBy(*groups).agg(*sketches, F.count("*").alias("n"))
    at = lambda sketch, share: F.kll_sketch_get_quantile_double(sketch, share)
    shares = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = own.select(F.col(broad).alias("broad"), F.inline(F.arrays_zip(*[at(F.col(t), shares).alias(t) for t in TRAITS])))
    alike = points.groupBy("broad").agg(*[s.alias(f"all_{t}") for s, t in zip(sketches, TRAITS, strict=True)])

    def limit(trait: str, least: float) -> Column:
        low, high = at(F.col(trait), F.lit(0.25)), at(F.col(trait), F.lit(0.75))
        return high + reach * F.greatest(high - low, F.lit(least))

    both = own.join(alike, F.col(broad).eqNullSafe(F.col("broad")))
    # Nulls don't count in the least value.
    most = [F.least(F.when(F.col("n") >= least_rows, limit(t, least)), limit(f"all_{t}", least)).alias(f"most_{t}") for t, least in TRAITS.items()]
    return both.select(*[F.col(g).alias(f"of_{g}") for g in groups], *most)


def quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", groups: Sequence[str] = ("lang", "source"),
                  reach: float = 4.0, least_rows: int = 200) -> DataFrame:
    """Judge every document by fixed base rules and by thresholds that fit its language and source.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and kept. A text fails
    the base rules with fewer than ten words or with more than a fifth of its words in repeated passages. The adaptive
    rules reject texts far beyond the usual share of symbols or repeated lines, or the usual word length, of their
    group, in which copies of a text count once. Null and empty texts have no words and fail. A null language or source is a group of its
    own. Repeated rows are judged alike, an empty table gives no rows, and other columns are not read.
    """
    counted = docs.select(F.col(key), *[F.col(g).alias(f"group_{i}") for i, g in enumerate(groups)],
                          F.xxhash64(F.col(text)).alias("text_hash"), text_counts(F.col(text)).alias("c"))
    names = [f"group_{i}" for i in range(len(groups))]
    over = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")
    flat = counted.select(key, *names, "text_hash", "c.n_words", "c.word_chars", "c.n_symbols", "c.lines.n_dup_lines", "c.lines.n_lines", "c.n_repeat_words")
    rated = stored(flat.withColumns({
        "symbol_share": over(F.col("n_symbols"), F.col("word_chars")), "dup_line_share": over(F.col("n_dup_lines"), F.col("n_lines")),
        "word_length": over(F.col("word_chars"), F.col("n_words")),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    }), "quality")
    usual = thresholds(rated.where("not base_failed").dropDuplicates([*names, "text_hash"]), names, reach, least_rows)
    same = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in names]
    judged = rated.join(usual, same, "left")
    # A group in which every text fails the base rules has no thresholds and needs none.
    beyond = [F.coalesce(F.col(t) > F.col(f"most_{t}"), F.lit(False)) for t in TRAITS]
    kept = ~F.col("base_failed")
    for far in beyond:
        kept = kept & ~far
    return judged.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
