"""Poll schedules, collector requests, missing polls and fetching.

The collector polls each feed on a fixed grid: taxis every minute, rain every
5 minutes, flights every 6 hours.  These functions rebuild that grid for the
dates the landed data covers, turn it into requests, find the ticks that
have no usable snapshot, and fetch bodies through a caller-supplied function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import clock_text, is_json_name, is_valid_json
from surgecast.settings import FEED_FOLDERS, POLL_SECONDS
from surgecast.sources.landed import main_array_size
from surgecast.sources.landing import land_snapshots, read_lake

# Feed name -> pattern of the poll time in a snapshot file name.
FILE_TIME_FORMATS = {"taxi": "yyyyMMdd_HHmmss", "rain": "yyyyMMdd_HHmm", "flight": "yyyyMMdd_HHmmss"}


def _per_feed(feed_col: F.Column, values: dict) -> F.Column:
    expr = F.lit(None)
    for feed, value in values.items():
        expr = F.when(feed_col == F.lit(feed), F.lit(value)).otherwise(expr)
    return expr


def poll_schedule(landed: DataFrame) -> DataFrame:
    """Every poll tick of every covered date of each feed: ``feed, tick, expected_file``.

    Covered dates are the calendar dates of non-null ``polled_at`` in the
    feed's table.  Ticks run from 00:00:00 to the last tick before the next
    date.  The grid is generated per (feed, date) with ``sequence``, so it is
    built in parallel and grows only with the number of covered dates.
    """
    dates = landed.where(F.col("polled_at").isNotNull()).select(
        "feed", F.to_date("polled_at").alias("d")).distinct()
    step = _per_feed(F.col("feed"), POLL_SECONDS).cast("int")
    start = F.col("d").cast("timestamp_ntz")
    end = start + F.make_dt_interval(days=F.lit(1)) - F.make_dt_interval(secs=F.lit(1))
    ticks = dates.select(
        "feed",
        F.explode(F.sequence(start, end, F.make_dt_interval(secs=step))).alias("tick"),
    )
    return ticks.select("feed", "tick", expected_file("feed", "tick").alias("expected_file"))


def expected_file(feed="feed", tick="tick") -> F.Column:
    """Landing-folder file name the collector writes for a tick."""
    f = F.col(feed) if isinstance(feed, str) else feed
    t = F.col(tick) if isinstance(tick, str) else tick
    stamp = F.lit(None).cast("string")
    for name, pattern in FILE_TIME_FORMATS.items():
        digits = F.regexp_replace(clock_text(t), "[^0-9]", "")
        named = F.concat(F.left(digits, F.lit(8)), F.lit("_"), F.substring(digits, 9, len(pattern) - len("yyyyMMdd_")))
        stamp = F.when(f == F.lit(name), named).otherwise(stamp)
    return F.concat(_per_feed(f, FEED_FOLDERS).cast("string"), stamp, F.lit(".json"))


def poll_requests(schedule: DataFrame) -> DataFrame:
    """The request the collector sends per tick: ``feed, tick, request``.

    Taxi and rain: ``date_time=yyyy-MM-ddTHH:mm:ss``.  Flights: the
    unpadded ``year/month/day/hour`` path with a six-hour local-time window.
    """
    t = F.col("tick")
    flight = F.concat_ws("/", F.year(t).cast("string"), F.month(t).cast("string"),
                         F.dayofmonth(t).cast("string"), F.hour(t).cast("string"))
    request = F.when(F.col("feed") == F.lit("flight"), F.concat(flight, F.lit("?utc=false&numHours=6"))) \
        .otherwise(F.concat(F.lit("date_time="), clock_text(t)))
    return schedule.select("feed", "tick", request.alias("request"))


def usable_deliveries(landed: DataFrame) -> DataFrame:
    """The deliveries that are a usable snapshot with a non-empty main array."""
    ok = landed.where(F.col("polled_at").isNotNull() & is_json_name("file_name")).where(is_valid_json("content"))
    size = F.lit(None).cast("int")
    for feed in FEED_FOLDERS:
        size = F.when(F.col("feed") == F.lit(feed), main_array_size(feed)).otherwise(size)
    return ok.where(F.coalesce(size, F.lit(0)) > 0)


def usable_polls(landed: DataFrame) -> DataFrame:
    """(feed, tick) of every usable delivery."""
    return usable_deliveries(landed).select("feed", F.col("polled_at").alias("tick")).distinct()


def missing_polls(landed: DataFrame) -> DataFrame:
    """Scheduled ticks without a usable landed snapshot: ``feed, tick, expected_file``."""
    return poll_schedule(landed).join(usable_polls(landed), ["feed", "tick"], "left_anti")


FetchFn = Callable[[str, str], tuple[int, str]]


def fetch_snapshots(requests: DataFrame, fetch: FetchFn | DataFrame, partitions: int | None = None,
                    fail_on_error: bool = True) -> DataFrame:
    """Fetch each request with ``fetch(feed, request) -> (status, body)`` on the executors.

    Returns ``feed, tick, request, status, body``.  Any status other than 200
    fails the job, as the collector did.  ``partitions`` caps how many
    fetches run at once, to respect the services' rate limits.  With
    ``fail_on_error=False`` failed fetches come back with a null body.  Spark may
    retry a task, so ``fetch`` must be idempotent; land the bodies before any
    second action on the result.

    Where the answers are already in a table ``feed, request, status, body``, that table takes the place of ``fetch``
    and is joined; a request without a row there has failed and has a null status.
    """
    if isinstance(fetch, DataFrame):
        return _checked(requests.join(fetch, ["feed", "request"], "left"), fail_on_error)
    src = requests.repartition(partitions) if partitions else requests

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [fetch(f, r) for f, r in zip(pdf["feed"], pdf["request"])]
            out = pdf[["feed", "tick", "request"]].copy()
            out["status"] = [int(s) for s, _ in results]
            out["body"] = [b for _, b in results]
            yield out

    fetched = src.mapInPandas(run, "feed string, tick timestamp_ntz, request string, status int, body string")
    return _checked(fetched, fail_on_error)


def _checked(fetched: DataFrame, fail_on_error: bool) -> DataFrame:
    """Fetched answers with the bodies of successful ones only; a failed one fails the job or has a null body."""
    failure = F.raise_error(F.concat(F.lit("fetch failed with status "), F.coalesce(F.col("status").cast("string"), F.lit("none")),
                                     F.lit(" for "), F.col("feed"), F.lit(" "), F.col("request")))
    checked = F.when(F.col("status") == F.lit(200), F.col("body")).otherwise(
        failure if fail_on_error else F.lit(None).cast("string"))
    return fetched.select("feed", "tick", "request", "status", checked.alias("body"))


def fetched_as_landed(fetched: DataFrame, landed_at: F.Column | None = None) -> DataFrame:
    """Turn fetched bodies into landed-file rows (feed, file_name, polled_at, landed_at, content)."""
    when = landed_at if landed_at is not None else F.localtimestamp()
    return fetched.select("feed", expected_file("feed", "tick").alias("file_name"),
                          F.col("tick").alias("polled_at"), when.alias("landed_at"), F.col("body").alias("content"))


def fetch_and_land(requests: DataFrame, fetch: FetchFn | DataFrame, work: str, partitions: int | None = None) -> DataFrame:
    """Fetch the requests and land their bodies in ``work/lake``, each feed and date as a job of its own.

    A job fails with any request that isn't answered with status 200: its date lands nothing, so that it can be fetched
    again as a whole, while the other dates land.  Bodies that aren't JSON go to ``work/quarantine``.  Nothing is
    fetched twice, as the answers are stored first.  Returns feed, date, requests, failed and landed, the number of
    documents in the lake.
    """
    spark = requests.sparkSession
    answers = fetch_snapshots(requests, fetch, partitions, fail_on_error=False)
    answers.withColumn("date", F.to_date("tick").cast("string")).write.parquet(f"{work}/answers")
    answers = spark.read.parquet(f"{work}/answers")
    failed = F.count_if(~F.col("status").eqNullSafe(200)).alias("failed")
    dates = answers.groupBy("feed", "date").agg(F.count("*").alias("requests"), failed)
    complete = answers.join(dates.where("failed = 0").select("feed", "date"), ["feed", "date"], "left_semi")
    land_snapshots(fetched_as_landed(complete), f"{work}/lake", f"{work}/quarantine", "fetched")
    landed = read_lake(spark, f"{work}/lake").groupBy("feed", "date").agg(F.count("*").alias("landed"))
    return dates.join(landed, ["feed", "date"], "left").select("feed", "date", "requests", "failed", F.coalesce("landed", F.lit(0)).cast("long").alias("landed"))


def backfill_missing_polls(landed: DataFrame, fetch: FetchFn | DataFrame, max_rounds: int = 3,
                           partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Fetch missing ticks again, round after round, until none is missing or the rounds run out.

    Each round fetches only the ticks still missing (a failed fetch or an
    unusable body leaves its tick missing for the next round), adds the bodies to the landed
    rows and checkpoints the result, which cuts the lineage
    so later rounds do not refetch.  Returns all landed rows after the last
    round (original and fetched).
    """
    current = landed
    for _ in range(max_rounds):
        todo = missing_polls(current)
        fetched = fetch_snapshots(poll_requests(todo), fetch, partitions, fail_on_error=False)
        new_rows = usable_deliveries(fetched_as_landed(fetched.where(F.col("body").isNotNull()))).select(*current.columns)
        current = current.unionByName(new_rows)
        if checkpoint:
            current = current.checkpoint(eager=True)
        if missing_polls(current).isEmpty():
            break
    return current
