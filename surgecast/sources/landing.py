"""Landed files: inventory, validation, delivery checks and landing into the lake.

All three feeds share one shape, so the checks run over the union of the
three landed-file tables with a ``feed`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import base_name, extension, is_json_name, is_valid_json, utf8_bytes
from surgecast.settings import FEED_TABLES
from surgecast.sources.landed import LANDED_COLUMNS, main_array_size, read_landed

FEEDS = tuple(FEED_TABLES)

# Landing times keep their microseconds in the lake's JSON lines.
LAKE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Files that the deliveries of one feed, date and run are spread over at most.
FILES_PER_DATE = 4


def all_landed(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """Union of the landed-file tables with a ``feed`` column."""
    parts = [read_landed(spark, data_dir, feed).select(F.lit(feed).alias("feed"), *LANDED_COLUMNS) for feed in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_file_inventory(landed: DataFrame) -> DataFrame:
    """Every landed file with name parts, glob match, JSON validity and size.

    Columns: feed, file_name, base_name, extension, matches_glob, valid_json, bytes, landed_at.
    """
    return landed.select(
        "feed", "file_name", base_name("file_name").alias("base_name"), extension("file_name").alias("extension"),
        F.coalesce(base_name("file_name").endswith(".json"), F.lit(False)).alias("matches_glob"),
        is_valid_json("content").alias("valid_json"),
        utf8_bytes("content").alias("bytes"), "landed_at",
    )


def _main_array_size_any(feed_col: Column, content: str = "content") -> Column:
    expr = F.lit(None).cast("int")
    for feed in FEEDS:
        expr = F.when(feed_col == F.lit(feed), main_array_size(feed, content)).otherwise(expr)
    return expr


def base_verdict(feed_col: str = "feed") -> Column:
    """Verdict of a landed row before repeats are considered: not_json_name, unreadable, empty or ok."""
    size = _main_array_size_any(F.col(feed_col))
    return (F.when(~F.coalesce(is_json_name("file_name"), F.lit(False)), F.lit("not_json_name"))
            .when(~is_valid_json("content"), F.lit("unreadable"))
            .when(F.coalesce(size, F.lit(0)) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def validate_landed_files(landed: DataFrame) -> DataFrame:
    """Classify every landed row: not_json_name, unreadable, empty, repeat or ok.

    A row is a repeat when an earlier delivery (by landed_at) of the same
    table has the same file name and content; among identical rows all but
    one are repeats.  Rows are grouped by (feed, file name, content digest,
    landed_at) with a count, which keeps even a huge group of identical
    copies to one aggregate row; the rows are then re-expanded by count.
    Columns: feed, file_name, landed_at, verdict.
    """
    rows = landed.select("feed", "file_name", "landed_at", F.sha2(F.col("content"), 256).alias("digest"),
                         base_verdict().alias("base"))
    groups = rows.groupBy("feed", "file_name", "digest", "landed_at", "base").agg(F.count(F.lit(1)).alias("n"))
    first = groups.groupBy("feed", "file_name", "digest").agg(F.min("landed_at").alias("first_landed"))
    g = groups.join(first, ["feed", "file_name", "digest"])
    earliest = F.coalesce(g["landed_at"] == g["first_landed"], F.lit(False)) | \
        (g["landed_at"].isNull() & g["first_landed"].isNull())
    ok_copies = F.when(earliest, F.lit(1)).otherwise(F.lit(0))
    expanded = g.select(
        "feed", "file_name", "landed_at", "base", "n",
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("i"),
        ok_copies.alias("ok_copies"),
    )
    verdict = F.when(F.col("base") != F.lit("ok"), F.col("base")) \
        .when(F.col("i") <= F.col("ok_copies"), F.lit("ok")).otherwise(F.lit("repeat"))
    return expanded.select("feed", "file_name", "landed_at", verdict.alias("verdict"))


def duplicate_landed_files(landed: DataFrame) -> DataFrame:
    """(feed, file_name) pairs delivered two or more times, JSON or not.

    Columns: feed, file_name, deliveries, contents, identical_rows, first_landed, last_landed.
    Content is compared through a SHA-256 digest so the shuffle carries 32
    bytes per row instead of the document.
    """
    rows = landed.select("feed", "file_name", "landed_at", F.sha2(F.col("content"), 256).alias("digest"))
    per_file = rows.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.count_distinct("digest").cast("long").alias("contents"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("deliveries") >= 2)
    pairs = rows.select("feed", "file_name", "landed_at", "digest").distinct() \
        .groupBy("feed", "file_name").agg(F.count(F.lit(1)).cast("long").alias("pairs"))
    joined = per_file.join(pairs, ["feed", "file_name"])
    return joined.select("feed", "file_name", "deliveries", "contents",
                         (F.col("deliveries") - F.col("pairs")).alias("identical_rows"),
                         "first_landed", "last_landed")


def late_landed_files(landed: DataFrame, max_delay_minutes: int = 60) -> DataFrame:
    """Rows that landed more than ``max_delay_minutes`` after their poll.

    Columns: feed, file_name, polled_at, landed_at, delay_minutes (whole minutes, rounded down).
    """
    delay_s = F.timestamp_diff("SECOND", F.col("polled_at"), F.col("landed_at"))
    micro = F.timestamp_diff("MICROSECOND", F.col("polled_at"), F.col("landed_at"))
    return landed.where(F.col("polled_at").isNotNull() & (micro > F.lit(max_delay_minutes * 60 * 1_000_000))).select(
        "feed", "file_name", "polled_at", "landed_at",
        F.floor(delay_s / F.lit(60)).cast("long").alias("delay_minutes"))


def one_line(content: str = "content") -> Column:
    """The document on one line: line breaks and the indentation after them removed.

    Valid JSON has no raw line break inside a string, so only white space
    between tokens is removed and the parsed value is unchanged.
    """
    return F.trim(F.regexp_replace(F.col(content), r"[\r\n]+[ \t]*", ""))


def snapshot_rows(landed: DataFrame, *more: str) -> DataFrame:
    """Usable deliveries as lake rows: feed, file_name, snapshot_id, date, landed_at, document and ``more`` columns."""
    usable = landed.where(is_json_name("file_name")).where(is_valid_json("content"))
    sid = F.regexp_replace(base_name("file_name"), r"\.json$", "")
    date = F.concat_ws("-", F.substring(sid, 1, 4), F.substring(sid, 5, 2), F.substring(sid, 7, 2))
    return usable.select("feed", "file_name", sid.alias("snapshot_id"), date.alias("date"), "landed_at",
                         one_line("content").alias("document"), *more)


def quarantine_rows(landed: DataFrame) -> DataFrame:
    """Deliveries that cannot be landed, with a reason: not_json_name or unreadable."""
    reason = F.when(~F.coalesce(is_json_name("file_name"), F.lit(False)), F.lit("not_json_name")) \
        .when(~is_valid_json("content"), F.lit("unreadable"))
    return landed.select("feed", "file_name", "landed_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def run_name(landed: DataFrame) -> str:
    """A name for these deliveries: the span of their landing times, their number and a digest of their names and contents."""
    digest = F.sum(F.xxhash64("file_name", "landed_at", "content").cast("decimal(38,0)"))
    about = landed.agg(*[x.cast("string") for x in (F.min("landed_at"), F.max("landed_at"), F.count("*"), digest)]).first()
    return "_".join(re.sub("[^0-9]", "", x or "") for x in about)


def land_snapshots(landed: DataFrame, lake_path: str, quarantine_path: str, run: str | None = None) -> DataFrame:
    """Write usable deliveries under ``feed=/date=`` folders, one document per line, and quarantine the rest.

    Every run adds to what earlier runs have landed: its files lie in a folder
    named for it below each date.  A run that is repeated under its name after
    a stop replaces its own files only, so each delivery is there exactly once.
    The name defaults to :func:`run_name`, which tells different deliveries
    apart.  Returns the landed rows.
    """
    run = run or run_name(landed)
    rows = snapshot_rows(landed)
    replace_own = {"partitionOverwriteMode": "dynamic", "timestampNTZFormat": LAKE_TIME_FORMAT}
    parts = F.pmod(F.xxhash64("file_name", "landed_at"), F.lit(FILES_PER_DATE))
    (rows.withColumn("run", F.concat(F.lit("r"), F.lit(run))).repartition("feed", "date", parts)
     .write.mode("overwrite").options(**replace_own).partitionBy("feed", "date", "run").json(lake_path))
    (quarantine_rows(landed).withColumn("run", F.concat(F.lit("r"), F.lit(run)))
     .write.mode("overwrite").options(**replace_own).partitionBy("run").parquet(quarantine_path))
    return rows


def read_lake(spark: SparkSession, lake_path: str, run: str | None = None) -> DataFrame:
    """Read the landed lake back, or what one run has added: feed, date, file_name, snapshot_id, landed_at, document."""
    schema = "file_name string, snapshot_id string, landed_at timestamp_ntz, document string, feed string, date string, run string"
    lake = spark.read.schema(schema).option("timestampNTZFormat", LAKE_TIME_FORMAT).json(lake_path)
    lake = lake.where(F.col("run") == f"r{run}") if run else lake
    return lake.select("feed", "file_name", "snapshot_id", "date", "landed_at", "document")
