"""URL rules held in a cascade of Bloom filters.

The first filter encodes the listed keys. Its false positives among all keys that the corpus can ask for go into the
second, whose false positives among the listed keys go into the third, and so on until none are left. A key is listed if
the first filter that lacks it is an even one. For every key of the corpus the answer is exact, and asking needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.llm.columns import ascii_lower
from surgecast.llm.hashing import mix
from surgecast.llm.storage import Shipped, stored

MOST_LEVELS = 60


def positions(keys: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """The bits of each key in one filter, a row for each hash function."""
    step = mix(keys ^ np.uint64(2 * level + 1)) | np.uint64(1)
    return np.stack([(mix(keys + np.uint64(level)) + np.uint64(i) * step) % np.uint64(bits) for i in range(hashes)])


class Cascade:
    """Exact membership of the listed keys for every key in ``universe``.

    Both tables have one column of 64-bit key hashes. Filters are built in Spark from the keys and are as large as the
    list, not the corpus: the first one's rate of false positives falls as the universe grows.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        spark = listed.sparkSession
        inside = stored(listed.distinct(), "listed")
        outside = universe.join(inside, universe.columns, "left_anti")
        yes, others = inside.count(), universe.count()
        self.shape: list[tuple[int, int]] = []
        self.filters: list[np.ndarray] = []
        self.model = None
        members, rest, number = inside, outside, yes
        while number:
            level = len(self.shape)
            if level == MOST_LEVELS:
                raise ValueError("two different keys have the same hash")
            rate = min(0.5, yes / max(others, 1)) if level == 0 else 0.5
            self.add(members, number, rate)
            self.model = Shipped(spark, **{f"f{i}": bits for i, bits in enumerate(self.filters)})
            name = rest.columns[0]
            wrong = stored(rest.where(F.get(self.holds(F.array(F.col(name)), last=True), F.lit(0))), "cascade")
            members, rest, number = wrong, members, wrong.count()

    def add(self, keys: DataFrame, number: int, rate: float) -> None:
        hashes = max(1, round(-math.log2(rate)))
        bits = max(64, math.ceil(number * hashes * 1.45 / 64) * 64)
        level = len(self.shape)

        def run(batches):
            for batch in batches:
                found = positions(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), level, hashes, bits)
                # Spark numbers the bits of its bitmaps from 1.
                yield pa.RecordBatch.from_pydict({"at": np.unique(found).astype(np.int64) + 1})

        at = keys.mapInArrow(run, "at long")
        # Whole blocks of bits, as many as the filter has, come to the driver.
        blocks = at.groupBy(F.bitmap_bucket_number("at").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
        whole = np.zeros(math.ceil(bits / 8 / 4096) * 4096, np.uint8)
        for row in blocks:
            start = (row.block - 1) * 4096
            whole[start:start + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
        self.shape.append((hashes, bits))
        self.filters.append(whole)

    def holds(self, keys: Column, last: bool = False) -> Column:
        """For an array of key hashes, which of them are listed; with ``last``, which the last filter has."""
        model, shape = self.model, list(self.shape)

        @F.arrow_udf("array<boolean>")
        def look(column: pa.Array) -> pa.Array:
            filters = model.arrays()
            flat = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            listed, live = np.zeros(len(flat), bool), np.arange(len(flat))
            for level in range(len(shape) - 1 if last else 0, len(shape)):
                at = positions(flat[live], level, *shape[level]).astype(np.int64)
                has = (filters[f"f{level}"][at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)
                listed[live[~has]] = level % 2 == 1 and not last
                live = live[has]
            listed[live] = last or len(shape) % 2 == 1
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(listed))

        return look(keys)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits, else ``default``.

    ``rules`` are (host, path, verdict). A rule fits its host and all subdomains if the URL's path starts with the
    rule's. Returns ``key``, host, path, rule (host and path, or null) and verdict. Null and malformed URLs have no host
    and fit no rule. Repeated rows are judged alike, an empty table gives no rows, other columns are not read.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    lengths = sorted({len(p) for _, p, _ in rules}, reverse=True)
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]), lambda p: p.isNotNull())
    # Longest host first, then longest path.
    keys = F.when(F.col("host") != "", F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))).otherwise(F.array().cast("array<string>"))
    asked = parts.withColumn("keys", keys)
    hashed = F.transform("keys", lambda k: F.xxhash64(k))
    universe = stored(asked.select(F.explode(hashed).alias("h")).distinct(), "universe")
    verdicts = sorted({v for _, _, v in rules})
    held = []
    for verdict in verdicts:
        own = spark.createDataFrame([(h.lower() + p,) for h, p, v in rules if v == verdict], "k string").select(F.xxhash64("k").alias("h"))
        held.append(Cascade(own, universe).holds(F.col("hashes")))
    found = asked.withColumn("hashes", hashed).select(key, "host", "path", "keys", F.array(*held).cast("array<array<boolean>>").alias("held"))
    hits = F.flatten(F.transform("keys", lambda k, i: F.filter(
        F.transform(F.array(*[F.lit(v) for v in verdicts]).cast("array<string>"), lambda v, n: F.when(F.get(F.get("held", n), i), F.struct(k.alias("rule"), v.alias("verdict")))), lambda x: x.isNotNull())))
    return found.withColumn("hit", F.get(hits, F.lit(0))).select(key, "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
