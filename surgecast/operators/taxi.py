"""Taxi feed: positions, airport sightings, hourly supply and feed checks.

Every function takes a landed-file table of the taxi feed (see
:mod:`surgecast.sources.landed`) and returns a DataFrame.  Only
``features[0]`` of a document is read; further features are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import count_in_box, hour_key, in_box, local_wall_clock
from surgecast.operators.numbering import number_rows
from surgecast.settings import AIRPORT_BOX, Box
from surgecast.sources.landed import parse_documents, taxi_head
from surgecast.sources.schemas import TAXI_DOC, TAXI_HEAD_DOC


def taxi_documents(landed: DataFrame, with_points: bool = True) -> DataFrame:
    """Usable taxi snapshots with ``head`` = features[0] and ``date_hour`` of its timestamp.

    Columns: file_name, polled_at, landed_at, head, date_hour.  Rows whose
    features array is empty keep a null ``head``.
    """
    docs = parse_documents(landed, "taxi", TAXI_DOC if with_points else TAXI_HEAD_DOC)
    head = taxi_head("doc")
    return docs.select(
        "file_name", "polled_at", "landed_at", head.alias("head"),
        hour_key(head["properties"]["timestamp"]).alias("date_hour"),
    )


def taxi_positions(landed: DataFrame) -> DataFrame:
    """One row per point of features[0]: file_name, date_hour, point_index (0-based), lon, lat.

    An empty features or coordinates array gives no row; either coordinate may be null.
    """
    docs = taxi_documents(landed)
    return docs.select(
        "file_name", "date_hour",
        F.posexplode(F.col("head")["geometry"]["coordinates"]).alias("point_index", "point"),
    ).select(
        "file_name", "date_hour", F.col("point_index").cast("int").alias("point_index"),
        F.get("point", 0).alias("lon"), F.get("point", 1).alias("lat"),
    )


def airport_sightings(positions: DataFrame, box: Box = AIRPORT_BOX) -> DataFrame:
    """Positions strictly inside the box; points on an edge or with a null coordinate are out."""
    return positions.where(in_box("lon", "lat", box))


def sightings_per_snapshot(landed: DataFrame, box: Box = AIRPORT_BOX) -> DataFrame:
    """One row per usable taxi snapshot with at least one feature: its hour and in-box point count.

    Counting inside each document avoids exploding points before the
    hourly aggregate; the count is a plain array filter in the JVM.
    """
    docs = taxi_documents(landed).where(F.col("head").isNotNull())
    return docs.select(
        "file_name", "polled_at", "landed_at", "date_hour",
        F.col("head")["properties"]["timestamp"].alias("feed_timestamp"),
        count_in_box(F.col("head")["geometry"]["coordinates"], box).alias("in_box"),
    )


def hourly_taxi_supply(landed: DataFrame, box: Box = AIRPORT_BOX) -> DataFrame:
    """In-box sightings per hour: ``date_hour, nb_taxi``; hours without a sighting are absent.

    A taxi parked for many snapshots counts once per snapshot, and a file
    delivered twice counts twice.  The aggregate is partial per task before
    the shuffle, so a stale document repeated across many polls collapses to
    one partial row per task.
    """
    per_doc = sightings_per_snapshot(landed, box).where((F.col("in_box") > 0) & F.col("date_hour").isNotNull())
    return per_doc.groupBy("date_hour").agg(F.sum("in_box").cast("long").alias("nb_taxi"))


def taxi_count_series(landed: DataFrame) -> DataFrame:
    """The feed's own timestamp and reported taxi count per snapshot: ``timestamp, count``.

    Snapshots with an empty features array give no row; the count is the
    reported one, not a recount of points.
    """
    docs = taxi_documents(landed, with_points=False).where(F.col("head").isNotNull())
    return docs.select(
        F.col("head")["properties"]["timestamp"].alias("timestamp"),
        F.col("head")["properties"]["taxi_count"].cast("long").alias("count"),
    )


def taxi_count_mismatch(landed: DataFrame) -> DataFrame:
    """Snapshots whose reported taxi count is null or differs from the number of points."""
    docs = taxi_documents(landed).where(F.col("head").isNotNull())
    reported = F.col("head")["properties"]["taxi_count"].cast("long")
    n_points = F.coalesce(F.size(F.col("head")["geometry"]["coordinates"]), F.lit(0)).cast("int")
    return (
        docs.select("file_name", "landed_at", reported.alias("taxi_count"), n_points.alias("n_points"))
        .where(F.col("taxi_count").isNull() | (F.col("taxi_count") != F.col("n_points")))
        .select("file_name", "landed_at", "taxi_count", "n_points",
                (F.col("taxi_count") - F.col("n_points")).alias("difference"))
    )


def stale_taxi_snapshots(landed: DataFrame) -> DataFrame:
    """Feed timestamps served for two or more distinct polls: the stale cached documents.

    Columns: feed_timestamp, date_hour, polls, deliveries, first_poll, last_poll.
    The distinct count is planned by Spark as a two-level aggregate keyed by
    (timestamp, poll) first, so one hot timestamp is spread over many tasks.
    """
    docs = taxi_documents(landed, with_points=False).where(F.col("head").isNotNull())
    ts = F.col("head")["properties"]["timestamp"]
    grouped = docs.select(ts.alias("feed_timestamp"), "polled_at").groupBy("feed_timestamp").agg(
        F.count_distinct("polled_at").alias("polls"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
    )
    return grouped.where(F.col("polls") >= 2).select(
        "feed_timestamp", hour_key("feed_timestamp").alias("date_hour"),
        F.col("polls").cast("long"), F.col("deliveries").cast("long"), "first_poll", "last_poll",
    )


def _epoch_seconds(ts_ntz) -> F.Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz`` (session time zone free)."""
    col = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def parked_taxi_runs(landed: DataFrame, min_polls: int = 5, step_seconds: int = 60,
                     box: Box = AIRPORT_BOX) -> DataFrame:
    """Exact in-box positions present in consecutive polls, as runs of at least ``min_polls``.

    A run of position p is a maximal list of poll times t, t+1 step, ...,
    at each of which p is an in-box sighting of some file polled at that
    time.  Columns: lon, lat, run_start, run_end, polls.

    A run starts where the position was absent one step earlier and ends
    where it is absent one step later.  Both flags come from one aggregate
    keyed by (position, time), to which every presence sends a mark for its
    own tick and its two neighbours, so the shuffle spreads even a position
    present in every poll.  The k-th
    start of a position then pairs with its k-th end; the numbering runs per
    (position, day) with running offsets over days, so even a position seen
    in a large share of all polls never lands whole in one task.
    """
    docs = taxi_documents(landed).where(F.col("polled_at").isNotNull() & F.col("head").isNotNull())
    points = docs.select(
        "polled_at",
        F.explode(F.filter(F.col("head")["geometry"]["coordinates"],
                           lambda p: in_box(F.get(p, 0), F.get(p, 1), box))).alias("p"),
    )
    present = points.select(
        F.get("p", 0).alias("lon"), F.get("p", 1).alias("lat"),
        _epoch_seconds("polled_at").alias("t"), "polled_at",
    )
    # Each presence marks its own tick and tells the ticks one step before and
    # after that they have a neighbour; one aggregate keyed by (position, tick)
    # then says whether a present tick starts and/or ends a run.
    marks = present.select(
        "lon", "lat", "polled_at",
        F.explode(F.array(
            F.struct(F.col("t").alias("t"), F.lit(1).alias("self"), F.lit(0).alias("prev"), F.lit(0).alias("next")),
            F.struct((F.col("t") + F.lit(step_seconds)).alias("t"), F.lit(0).alias("self"), F.lit(1).alias("prev"),
                     F.lit(0).alias("next")),
            F.struct((F.col("t") - F.lit(step_seconds)).alias("t"), F.lit(0).alias("self"), F.lit(0).alias("prev"),
                     F.lit(1).alias("next")),
        )).alias("m"),
    ).select("lon", "lat", F.col("m.t").alias("t"), "m.self", "m.prev", "m.next",
             F.when(F.col("m.self") == 1, F.col("polled_at")).alias("polled_at"))
    ticks = marks.groupBy("lon", "lat", "t").agg(
        F.max("self").alias("self"), F.max("prev").alias("prev"), F.max("next").alias("next"),
        F.max("polled_at").alias("polled_at"),
    ).where(F.col("self") == 1)
    starts = ticks.where(F.col("prev") == 0)
    ends = ticks.where(F.col("next") == 0)

    day = F.floor(F.col("t") / F.lit(86400))
    starts = number_rows(starts, "t", day, "k", ["lon", "lat"]).select(
        "lon", "lat", "k", F.col("t").alias("t_start"), F.col("polled_at").alias("run_start"))
    ends = number_rows(ends, "t", day, "k", ["lon", "lat"]).select(
        "lon", "lat", "k", F.col("t").alias("t_end"), F.col("polled_at").alias("run_end"))
    runs = starts.join(ends, ["lon", "lat", "k"])
    polls = ((F.col("t_end") - F.col("t_start")) / F.lit(step_seconds) + F.lit(1)).cast("long")
    return runs.select("lon", "lat", "run_start", "run_end", polls.alias("polls")).where(F.col("polls") >= min_polls)


def taxi_cell_density(landed: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Sightings city-wide per (hour of day, grid cell): ``hour_of_day, cell_lon, cell_lat, sightings, snapshots``.

    cell = floor(coordinate * cells_per_degree) in double arithmetic.  The
    shuffle brings the deliveries of one file together, one row each, so that
    a file counts once per cell.  Points are then counted straight into the
    hours and cells of the city, which stay few however many files there are.
    """
    docs = taxi_documents(landed).where(F.col("head").isNotNull())
    cells = F.sort_array(F.transform(
        F.filter(F.col("head")["geometry"]["coordinates"], lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()),
        lambda p: F.struct(
            F.floor(F.get(p, 0) * F.lit(float(cells_per_degree))).cast("long").alias("cell_lon"),
            F.floor(F.get(p, 1) * F.lit(float(cells_per_degree))).cast("long").alias("cell_lat"),
        )))
    per_doc = docs.select("file_name", F.substring(F.col("date_hour"), 12, 2).cast("int").alias("hour_of_day"), cells.alias("cells"))
    per_file = per_doc.repartition("file_name").groupBy("file_name", "hour_of_day").agg(F.sort_array(F.flatten(F.collect_list("cells"))).alias("cells"))
    first = F.transform("cells", lambda c, i: F.struct(c["cell_lon"].alias("cell_lon"), c["cell_lat"].alias("cell_lat"),
                                                       ((i == 0) | (F.get("cells", i - 1) != c)).alias("first")))
    return per_file.select("hour_of_day", F.inline(first)).groupBy("hour_of_day", "cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_if("first").alias("snapshots"))


def feed_lag_seconds(landed: DataFrame) -> DataFrame:
    """Seconds between the poll time and the taxi feed's own timestamp, per usable snapshot."""
    docs = taxi_documents(landed, with_points=False).where(
        F.col("head").isNotNull() & F.col("polled_at").isNotNull())
    feed_ts = local_wall_clock(F.col("head")["properties"]["timestamp"])
    return docs.select("file_name", "polled_at",
                       (_epoch_seconds("polled_at") - _epoch_seconds(feed_ts)).cast("double").alias("lag_s"))
