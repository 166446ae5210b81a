"""Repair of the feeds: stale and missing polls are fetched again, and the hours they belong to are priced anew.

The surcharge needs only sums over deliveries, so a repair is a correction of the stored sums: what stale deliveries had
added is taken off and what the fetched ones hold is added. No other delivery is priced again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.operators.taxi import stale_taxi_snapshots
from surgecast.plans.hourly_state import STATE_SCHEMA, TOTALS, add_up, hourly_contributions, surcharge_from_totals
from surgecast.plans.incremental import commit_version, read_current
from surgecast.sources import landing, polling
from surgecast.sources.landed import LANDED_COLUMNS, taxi_head
from surgecast.sources.schemas import TAXI_HEAD_DOC


def without_stale(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The deliveries of all feeds without stale taxi documents, and these documents.

    A taxi document is stale when its own timestamp was served for more than one poll.
    """
    taxi = landed.where("feed = 'taxi'")
    stale = stale_taxi_snapshots(taxi.drop("feed")).select(F.col("feed_timestamp").alias("stamp")).withColumn("stale", F.lit(True))
    doc = F.explode(F.array(F.from_json("content", TAXI_HEAD_DOC))).alias("doc")
    stamped = taxi.select("*", doc).select(*taxi.columns, taxi_head()["properties"]["timestamp"].alias("stamp"))
    marked = stamped.join(stale, "stamp", "left")
    return landed.where("feed <> 'taxi'").unionByName(marked.where("stale is null").select(*landed.columns)), marked.where("stale").select(*landed.columns)


def fetch_again(landed: DataFrame, usable: DataFrame, fetch: polling.FetchFn | DataFrame, lake: str, quarantine: str) -> DataFrame:
    """Fetch every scheduled poll that ``usable`` has no snapshot of, and land the answers beside earlier ones.

    Failed requests and unreadable answers add nothing. Returns the landed rows, as read back from the lake.
    """
    spark = landed.sparkSession
    missing = polling.poll_schedule(landed).join(polling.usable_polls(usable), ["feed", "tick"], "left_anti")
    answers = polling.fetch_snapshots(polling.poll_requests(missing), fetch, fail_on_error=False)
    run = "refetch"
    landing.land_snapshots(polling.fetched_as_landed(answers.where("body is not null")), lake, quarantine, run)
    fresh = landing.read_lake(spark, lake, run)
    return fresh.select("feed", "file_name", F.lit(None).cast("timestamp_ntz").alias("polled_at"), "landed_at", F.col("document").alias("content"))


def surcharge_after_refetch(landed: DataFrame, seats: DataFrame, fetch: polling.FetchFn | DataFrame, work: str) -> DataFrame:
    """Each hour's taxis, passengers and surcharge before and after the repair; null where the hour has no price.

    ``landed`` has the deliveries of all feeds with a column ``feed``, ``fetch`` answers requests as in
    ``polling.fetch_snapshots``. ``work`` is a new folder for the lake, to which the fetched documents are added, and for
    the hourly sums, whose last version is that after the repair.
    """
    spark, store = landed.sparkSession, f"{work}/sums"
    lake, quarantine = f"{work}/lake", f"{work}/quarantine"
    landing.land_snapshots(landed, lake, quarantine)

    def sums(rows: DataFrame) -> DataFrame:
        feeds = [rows.where(F.col("feed") == feed).select(*LANDED_COLUMNS) for feed in ("taxi", "flight", "rain")]
        return add_up(hourly_contributions(*feeds, seats), "date_hour", "landed_on")

    commit_version(spark, store, sums(landed), None)
    before = read_current(spark, store, STATE_SCHEMA)
    usable, stale = without_stale(landed)
    fetched = fetch_again(landed, usable, fetch, lake, quarantine)
    taken_off = sums(stale).select("date_hour", "landed_on", *[(-F.col(c)).alias(c) for c in TOTALS])
    repaired = before.unionByName(taken_off).unionByName(sums(fetched))
    commit_version(spark, store, add_up(repaired, "date_hour", "landed_on"), None)
    after = read_current(spark, store, STATE_SCHEMA)

    def priced(state: DataFrame, suffix: str) -> DataFrame:
        prices = surcharge_from_totals(add_up(state, "date_hour"))
        return prices.select("date_hour", *[F.col(c).alias(f"{c}_{suffix}") for c in ("nb_taxi", "nb_passenger", "surcharge")])

    return priced(before, "before").join(priced(after, "after"), "date_hour", "full")
