"""Stored tables kept current run after run: date-range recompute, incremental merge, flight upsert.

Stored tables live in a folder the caller names (on a cluster, a sub-folder
of the shared checkpoint folder).  Every write goes to a new version folder
and a small table of commits, which only grows, records which version is
current and how far the input has been processed, so a run that stops half way
leaves the previous version in force and a rerun neither skips nor double
counts input.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import date_of_hour
from surgecast.operators.flights import arrival_time, flight_statuses
from surgecast.plans.hourly_state import STATE_SCHEMA, add_up, hourly_contributions, surcharge_from_totals
from surgecast.plans.pricing import SURCHARGE_COLUMNS

# ---------------------------------------------------------------------------
# Versioned stored tables


def ntz_literal(value) -> F.Column:
    """A wall-clock ``timestamp_ntz`` literal from a naive datetime, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# ``seen`` holds digests of the deliveries that had landed at the very moment of ``progress``.
_COMMIT_SCHEMA = "number bigint, version string, progress timestamp_ntz, seen array<bigint>"


def _commits(store: str) -> str:
    return f"{store}/commits"


def read_marker(spark: SparkSession, store: str) -> dict | None:
    """The last commit of a stored table, or None before the first run; any failure to read it is raised."""
    try:
        last = spark.read.schema(_COMMIT_SCHEMA).parquet(_commits(store)).orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last.asDict() if last else None


def commit_version(spark: SparkSession, store: str, df: DataFrame, progress, seen: list[int] | None = None) -> str:
    """Write ``df`` as a new version and then add the commit that makes it current; nothing is overwritten."""
    last = read_marker(spark, store)
    version = uuid.uuid4().hex
    path = f"{store}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    commit = spark.createDataFrame([(last["number"] + 1 if last else 0, version, progress, seen)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(_commits(store))
    return path


def read_current(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The current version of a stored table (empty with ``schema`` before the first run)."""
    marker = read_marker(spark, store)
    if marker is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{store}/v={marker['version']}")


def delivery_digest() -> F.Column:
    return F.xxhash64("file_name", "landed_at", "content")


def not_processed(landed: DataFrame, marker: dict | None, cutoff) -> DataFrame:
    """The rows up to ``cutoff`` that the stored progress doesn't cover.

    Files can share their landing time with the last ones of a run and arrive only after it. They are told by their
    digests; a copy of a file that was there, landed at that same moment, counts as that file.
    """
    rows = landed.where(F.col("landed_at") <= ntz_literal(cutoff))
    if marker is None or marker["progress"] is None:
        return rows
    since, seen = ntz_literal(marker["progress"]), F.lit(marker["seen"] or []).cast("array<bigint>")
    return rows.where(F.col("landed_at") >= since).where((F.col("landed_at") > since) | ~F.array_contains(seen, delivery_digest()))


def landed_at_end(frames: list[DataFrame], marker: dict | None, cutoff) -> list[int]:
    """Digests of the deliveries that landed exactly at ``cutoff``, with those that an earlier run saw there."""
    before = marker["seen"] or [] if marker and marker["progress"] == cutoff else []
    found = [r[0] for df in frames for r in df.where(F.col("landed_at") == ntz_literal(cutoff)).select(delivery_digest()).distinct().collect()]
    return sorted({*before, *found})


# ---------------------------------------------------------------------------
# Hourly surcharge for a range of dates


def replace_dates(spark: SparkSession, store: str, fresh: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Replace the chosen dates of the stored surcharge table with ``fresh`` rows; other dates stay."""
    current = read_current(spark, store, _SURCHARGE_SCHEMA)
    d = date_of_hour("date_hour")
    kept = current.where(~((d >= F.lit(from_date)) & (d <= F.lit(to_date))))
    merged = kept.unionByName(fresh.select(*SURCHARGE_COLUMNS))
    commit_version(spark, store, merged, None)
    return read_current(spark, store, _SURCHARGE_SCHEMA)


_SURCHARGE_SCHEMA = "date_hour string, nb_taxi bigint, nb_passenger bigint, rain_effect bigint, surcharge bigint"


# ---------------------------------------------------------------------------
# Incremental merge of newly landed files


def add_new_files(spark: SparkSession, store: str, taxi: DataFrame, flights: DataFrame, rain: DataFrame,
                  seats: DataFrame, cutoff) -> DataFrame:
    """Add the rows landed after the stored progress and up to ``cutoff`` to the stored hourly state.

    Only these rows are read: everything earlier is in the state already, but for files that share the last moment of a
    run and arrived after it, which are added too. The state has one row per hour and landing
    date, so rewriting it costs little. Running the same cutoff again changes nothing. Returns the state.
    """
    marker = read_marker(spark, store)
    feeds = [taxi, flights, rain]
    if marker is None or marker["progress"] <= cutoff:
        new = [not_processed(df, marker, cutoff) for df in feeds]
        if marker is None or marker["progress"] < cutoff or not all(df.isEmpty() for df in new):
            state = read_current(spark, store, STATE_SCHEMA).unionByName(add_up(hourly_contributions(*new, seats), "date_hour", "landed_on"))
            commit_version(spark, store, add_up(state, "date_hour", "landed_on"), cutoff, landed_at_end(feeds, marker, cutoff))
    return read_current(spark, store, STATE_SCHEMA)


def merge_new_files(spark: SparkSession, store: str, taxi: DataFrame, flights: DataFrame, rain: DataFrame,
                    seats: DataFrame, cutoff) -> DataFrame:
    """One incremental run: bring the stored hourly surcharge up to ``cutoff``.

    Newly landed rows are added to the stored state, from which the surcharge table follows. Each has its own
    progress, so a run that stops between the two is finished by the next one. Rerunning the same cutoff is a no-op.
    """
    state = add_new_files(spark, f"{store}/state", taxi, flights, rain, seats, cutoff)
    done, priced = read_marker(spark, f"{store}/state"), read_marker(spark, f"{store}/hourly")
    if priced is None or (priced["progress"], priced["seen"]) != (done["progress"], done["seen"]):
        commit_version(spark, f"{store}/hourly", surcharge_from_totals(add_up(state, "date_hour")), done["progress"], done["seen"])
    return read_current(spark, f"{store}/hourly", _SURCHARGE_SCHEMA)


def surcharge_incremental_merge(spark: SparkSession, store: str, taxi: DataFrame, flights: DataFrame,
                                rain: DataFrame, seats: DataFrame, cutoffs: list) -> DataFrame:
    """Run :func:`merge_new_files` for each cutoff in order and return the stored table."""
    result = None
    for cutoff in sorted(cutoffs):
        result = merge_new_files(spark, store, taxi, flights, rain, seats, cutoff)
    return result if result is not None else read_current(spark, f"{store}/hourly", _SURCHARGE_SCHEMA)


# ---------------------------------------------------------------------------
# One current status per flight

FLIGHT_KEY = ["carrier_code", "flight_number", "published_arrival"]
_FLIGHT_SCHEMA = ("carrier_code string, flight_number string, published_arrival string, status string, "
                  "arrival_time string, polled_at timestamp_ntz, landed_at timestamp_ntz, pos int, sightings bigint")


def flight_observations(flights: DataFrame) -> DataFrame:
    """Each status element with its flight key, ordering fields and status."""
    f = F.col("f")
    return flight_statuses(flights).select(
        f["carrierFsCode"].alias("carrier_code"), f["flightNumber"].alias("flight_number"),
        f["operationalTimes"]["publishedArrival"]["dateLocal"].alias("published_arrival"),
        f["status"].alias("status"), arrival_time(f).alias("arrival_time"),
        "polled_at", "landed_at", F.col("pos").cast("int").alias("pos"),
    )


def _latest_per_key(obs: DataFrame) -> DataFrame:
    """One row per flight key: the latest observation (polled_at, then landed_at, then position) and the count.

    ``max_by`` over a struct of the ordering fields is a plain aggregate, so
    it is combined per task before the shuffle even for a very common key.
    """
    order = F.struct(F.coalesce(F.col("polled_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
                     F.coalesce(F.col("landed_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
                     F.col("pos"))
    latest = F.max_by(F.struct("status", "arrival_time", "polled_at", "landed_at", "pos"), order)
    agg = obs.groupBy(*[F.col(k) for k in FLIGHT_KEY]).agg(latest.alias("l"),
                                                           F.sum("n").cast("long").alias("sightings"))
    return agg.select(*FLIGHT_KEY, F.col("l")["status"].alias("status"), F.col("l")["arrival_time"].alias("arrival_time"),
                      F.col("l")["polled_at"].alias("polled_at"), F.col("l")["landed_at"].alias("landed_at"),
                      F.col("l")["pos"].alias("pos"), "sightings")


def upsert_flight_batch(spark: SparkSession, store: str, flights_batch: DataFrame, progress) -> DataFrame:
    """Merge one batch of newly landed flight files into the stored flight table.

    The stored rows and the batch's observations are unioned and reduced
    with the same latest-wins rule, so the final table does not depend on
    how rows were split into batches.  The marker records ``progress``
    (the batch's last landed_at); rows that an earlier batch has covered are
    in the table already and are left out.
    """
    marker = read_marker(spark, store)
    new = not_processed(flights_batch, marker, progress)
    if marker is not None and (marker["progress"] > progress or marker["progress"] == progress and new.isEmpty()):
        return read_current(spark, store, _FLIGHT_SCHEMA)
    obs = flight_observations(new).withColumn("n", F.lit(1).cast("long"))
    current = read_current(spark, store, _FLIGHT_SCHEMA).withColumnRenamed("sightings", "n")
    both = current.select(*obs.columns).unionByName(obs)
    commit_version(spark, store, _latest_per_key(both), progress, landed_at_end([flights_batch], marker, progress))
    return read_current(spark, store, _FLIGHT_SCHEMA)


def flight_status_upsert(spark: SparkSession, store: str, flights: DataFrame, batches: list) -> DataFrame:
    """Process landed flight rows in ``landed_at`` batches split at ``batches`` (ascending cutoffs).

    Returns carrier_code, flight_number, published_arrival, status, arrival_time, polled_at, sightings.
    """
    result = None
    for cutoff in sorted(batches):
        result = upsert_flight_batch(spark, store, flights.where(F.col("landed_at") <= ntz_literal(cutoff)), cutoff)
    if result is None:
        result = read_current(spark, store, _FLIGHT_SCHEMA)
    return result.select(*FLIGHT_KEY, "status", "arrival_time", "polled_at", "sightings")


def landed_between(df: DataFrame, since, cutoff) -> DataFrame:
    """The rows that landed after ``since`` (None: from the start) and up to ``cutoff``."""
    df = df.where(F.col("landed_at") <= ntz_literal(cutoff))
    return df if since is None else df.where(F.col("landed_at") > ntz_literal(since))


def landed_cutoffs(spark: SparkSession, landed: list[DataFrame], runs: int = 3) -> list:
    """``runs`` cutoff times that split the rows' landed_at range into roughly equal-count runs.

    The last cutoff is the latest landed_at, so every row is processed.
    """
    stamps = None
    for df in landed:
        s = df.select("landed_at")
        stamps = s if stamps is None else stamps.unionByName(s)
    qs = [i / runs for i in range(1, runs)]
    row = stamps.agg(F.percentile_approx("landed_at", qs, 10_000).alias("q"), F.max("landed_at").alias("m")).first()
    cuts = sorted(set([q for q in (row["q"] or []) if q is not None] + ([row["m"]] if row["m"] is not None else [])))
    return cuts

