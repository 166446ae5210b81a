"""Documents packed into lake files that roll by size.

Where one packed file ends decides where the next begins, so a date's files depend on all documents before them. The
order is therefore cut by landing hour. One pass notes, for every document with which a file could begin in an hour, how
many files follow and how full the last one is. These few numbers are chained from hour to hour, and a second pass then
packs all hours at once. Only sizes take part in it, never documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import utf8_bytes
from surgecast.sources.landing import one_line, snapshot_rows

# A packed file takes no further document once it holds this many bytes.
ROLL_BYTES = 512 * 1024

PART = ["feed", "date", "hour"]


def next_starts(sizes: np.ndarray, roll: int) -> tuple[np.ndarray, np.ndarray]:
    """For a file that begins with each document, the document that begins the next one; and the running sizes."""
    ends = np.append(0, np.cumsum(sizes))
    return np.searchsorted(ends, ends[:-1] + roll), ends


def first_start(ends: np.ndarray, held: int, roll: int) -> int:
    """The first document that doesn't fit into an open file with ``held`` bytes; the number of documents if all fit."""
    return int(np.searchsorted(ends[:-1], roll - held))


def hour_outcomes(sizes: np.ndarray, roll: int) -> tuple[np.ndarray, list[int], list[int]]:
    """What follows in an hour from its first new file, by the document that begins it.

    Returns the bytes before that document, the number of new files and the bytes in the last of them. A file that is
    open at the hour's start is full after ``roll`` bytes, so only the first documents can come into question.
    """
    after, ends = next_starts(sizes, roll)
    files, held = [0] * len(sizes), [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        more = after[i] < len(sizes)
        files[i] = 1 + (files[after[i]] if more else 0)
        held[i] = held[after[i]] if more else int(ends[-1] - ends[i])
    possible = min(int(np.searchsorted(ends[:-1], roll)) + 1, len(sizes))
    return ends[:possible], files[:possible], held[:possible]


def packed_documents(landed: DataFrame, work: str, roll: int = ROLL_BYTES) -> DataFrame:
    """Usable deliveries with the packed file they belong to: feed, date, file_no, hour, pos, size, landed_at, document.

    Each feed and date is packed on its own in the order of landed_at, file_name and content. A document joins the current
    file while that holds less than ``roll`` bytes, else it begins the next one. ``size`` is that of the content as landed.
    ``work`` is a new folder for intermediate tables. An hour's documents of one feed and date fit into a task; a date's
    needn't.
    """
    spark = landed.sparkSession
    rows = snapshot_rows(landed, "content").drop("document").withColumn("size", utf8_bytes("content")).withColumn("hour", F.substring(F.col("landed_at").cast("string"), 1, 13))
    place = F.row_number().over(Window.partitionBy(*PART).orderBy("landed_at", "file_name", "content")).alias("pos")
    (rows.select(*PART, place, "size", "landed_at", "content").withColumn("content", one_line("content")).withColumnRenamed("content", "document")
     .write.option("compression", "zstd").parquet(f"{work}/ordered"))
    ordered = spark.read.parquet(f"{work}/ordered")
    hours = ordered.groupBy(*PART).agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "size"))), lambda d: d["size"]).alias("sizes"))

    def outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hours_ in batches:
            found = [hour_outcomes(s, roll) for s in hours_["sizes"]]
            yield hours_[PART].assign(total=[int(s.sum()) for s in hours_["sizes"]], before=[f[0] for f in found], files=[f[1] for f in found], held=[f[2] for f in found])

    def chain(hours_: pd.DataFrame) -> pd.DataFrame:
        held, number, opened = roll, 0, []
        for h in hours_.sort_values("hour").itertuples():
            opened.append((*(getattr(h, c) for c in PART), held, number))
            start = int(np.searchsorted(h.before, roll - held))
            if start < len(h.before):
                held, number = int(h.held[start]), number + int(h.files[start])
            else:
                held += h.total
        return pd.DataFrame(opened, columns=[*PART, "held", "number"])

    keys = "feed string, date string, hour string"
    told = hours.mapInPandas(outcomes, f"{keys}, total bigint, before array<bigint>, files array<bigint>, held array<bigint>")
    opened = told.groupBy("feed", "date").applyInPandas(chain, f"{keys}, held bigint, number bigint")

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hours_ in batches:
            starts = []
            for sizes, held in zip(hours_["sizes"], hours_["held"], strict=True):
                after, ends = next_starts(sizes, roll)
                own, at = [], first_start(ends, held, roll)
                while at < len(sizes):
                    own.append(at + 1)
                    at = int(after[at])
                starts.append(own)
            yield hours_[[*PART, "number"]].assign(starts=starts)

    starts = hours.join(opened, PART).mapInPandas(begin, f"{keys}, number bigint, starts array<int>")
    starts.write.parquet(f"{work}/starts")
    file_no = F.col("number") + F.size(F.filter("starts", lambda s: s <= F.col("pos")))
    return ordered.join(spark.read.schema(starts.schema).parquet(f"{work}/starts"), PART).select("feed", "date", file_no.cast("int").alias("file_no"), "hour", "pos", "size", "landed_at", "document")


def pack_landed_documents(landed: DataFrame, work: str, roll: int = ROLL_BYTES) -> DataFrame:
    """Write the packed files below ``work/packed``, one document per line, and describe each of them.

    Columns: feed, date, file_no, documents, bytes, first_landed, last_landed.
    """
    keys = ["feed", "date", "file_no"]
    placed = packed_documents(landed, work, roll)
    (placed.repartition(*keys).sortWithinPartitions(*keys, "hour", "pos").select(*keys, "document")
     .write.partitionBy(*keys).text(f"{work}/packed"))
    return placed.groupBy(*keys).agg(F.count("*").alias("documents"), F.sum("size").alias("bytes"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
