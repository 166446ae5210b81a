"""Stored tables over more than one run, odd texts and time zones with summer time."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from surgecast.functions.columns import is_valid_json, local_wall_clock, timestamp_to_hour_key
from surgecast.operators.forecast import forecast_series
from surgecast.plans import incremental
from surgecast.session import checkpoint_root, fresh_work_dir
from surgecast.sources import landing, polling, writers

LANDED = "feed string, file_name string, polled_at timestamp_ntz, landed_at timestamp_ntz, content string"


def delivery(minute, content='{"features": []}'):
    at = datetime(2023, 3, 6, 8, minute)
    return ("taxi", f"taxi/20230306_08{minute:02d}00.json", at, at, content)


def test_landing_adds_to_earlier_runs(spark):
    work = fresh_work_dir(spark, "lake")
    runs = [[delivery(1), delivery(2, "cut off {")], [delivery(3), delivery(4, "{")]]
    for rows in [*runs, runs[0]]:
        landing.land_snapshots(spark.createDataFrame(rows, LANDED), f"{work}/lake", f"{work}/quarantine")
    assert sorted(r.landed_at.minute for r in landing.read_lake(spark, f"{work}/lake").collect()) == [1, 3]
    assert sorted(r.landed_at.minute for r in spark.read.parquet(f"{work}/quarantine").collect()) == [2, 4]


def test_upsert_counts_each_file_once(spark):
    status = '{"flightStatuses": [{"carrierFsCode": "SQ", "flightNumber": "1", "status": "A", "operationalTimes": {"publishedArrival": {"dateLocal": "2023-03-06T08:00:00.000"}}}]}'
    rows = [("flight", f"flights/20230306_{h:02d}0000.json", datetime(2023, 3, 6, h), datetime(2023, 3, 6, h), status) for h in (1, 2, 3)]
    flights = spark.createDataFrame(rows, LANDED).drop("feed")
    store = fresh_work_dir(spark, "flights")
    incremental.flight_status_upsert(spark, store, flights, [datetime(2023, 3, 6, 2)])
    # A run that stops between its data and its commit leaves a version that nothing points at.
    spark.range(3).write.parquet(f"{store}/v=stopped")
    again = incremental.flight_status_upsert(spark, store, flights, [datetime(2023, 3, 6, 1), datetime(2023, 3, 6, 3)])
    assert [r.sightings for r in again.collect()] == [3]


def test_runs_with_equal_landing_times_keep_each_other(spark):
    work = fresh_work_dir(spark, "lake")
    at = datetime(2023, 3, 6, 9)
    for name in ("a", "b"):
        rows = [("taxi", f"taxi/20230306_{name}.json", at, at, "{}")]
        landing.land_snapshots(spark.createDataFrame(rows, LANDED), f"{work}/lake", f"{work}/quarantine")
    assert landing.read_lake(spark, f"{work}/lake").count() == 2


def test_files_that_arrive_at_the_last_moment_of_a_run(spark):
    """The second run finds a file that landed at the very time up to which the first one had read."""
    at = datetime(2023, 3, 6, 9)
    doc = lambda k: f'{{"flightStatuses": [{{"flightNumber": "{k}", "operationalTimes": {{"publishedArrival": {{"dateLocal": "2023-03-06T08:00:00.000"}}}}}}]}}'
    rows = [(f"flights/{k}.json", at, at, doc(k)) for k in (1, 2)]
    schema = LANDED.removeprefix("feed string, ")
    seats = spark.createDataFrame([], "iata_code string, seats int, name string")
    store, none = fresh_work_dir(spark, "moment"), spark.createDataFrame([], schema)
    for there in (rows[:1], rows, rows):
        flights = spark.createDataFrame(there, schema)
        current = incremental.flight_status_upsert(spark, f"{store}/flights", flights, [at])
        assert sorted((r.flight_number, r.sightings) for r in current.collect()) == [(str(k + 1), 1) for k in range(len(there))]
        state = incremental.add_new_files(spark, f"{store}/hours", none, flights, none, seats, at)
        assert [r.flights for r in state.collect()] == [len(there)]


def test_valid_json(spark):
    texts = {'{"a":1}': True, " [1, 2]\n": True, "null": True, '{"a":1}]': False, '{"a":1}] junk': False, "{'a':1}": False, '{"a":1} {"b":2}': False, '{"a":': False,
             "": False, '1,"w":0': False, '{"a":1},': False, None: False}
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, content string")
    assert {r.content: r.ok for r in frame.select("content", is_valid_json().alias("ok")).collect()} == texts


def test_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = datetime(2023, 3, 12)
        ticks = polling.poll_schedule(spark.createDataFrame([("taxi", "a", day, day, "")], LANDED))
        assert ticks.select("expected_file").distinct().count() == 1440
        assert polling.poll_requests(ticks).select("request").distinct().count() == 1440
        hour = spark.range(1).select(timestamp_to_hour_key(F.lit("2023-03-12 02:30:00").cast("timestamp_ntz")).alias("h"), local_wall_clock(F.lit("soon")).alias("t")).first()
        assert tuple(hour) == ("2023-03-12T02", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_keeps_blanks(spark):
    path = f"{fresh_work_dir(spark, 'csv')}/out"
    writers.write_csv_folder(spark.createDataFrame([(" 32A ",)], "code string"), path)
    assert [r.value for r in spark.read.text(path).collect() if r.value != "code"] == [" 32A "]


def test_failures_are_raised(spark):
    with pytest.raises(ValueError, match="two hours in a row"):
        forecast_series(spark.createDataFrame([("2023-03-06T08", 5)], "date_hour string, n long"), "n")

    class Cluster:
        class conf:
            get = staticmethod(lambda *_: None)

        class sparkContext:
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="all executors share"):
        checkpoint_root(Cluster)
