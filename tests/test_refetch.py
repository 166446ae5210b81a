"""Repaired prices against pricing all deliveries of the repaired feeds; fetched dates that fail land nothing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from surgecast.operators.taxi import stale_taxi_snapshots
from surgecast.plans import refetch
from surgecast.plans.pricing import hourly_surcharge
from surgecast.sources import landing, polling
from surgecast.sources.landed import LANDED_COLUMNS, read_table
from surgecast.sources.seats import seat_table


def answers(spark, data_dir):
    part = lambda k: F.regexp_extract("request", "^([a-z]+)[?/](.*)$", k)
    return read_table(spark, data_dir, "service_responses").select(part(1).alias("feed"), part(2).alias("request"), "status", "body")


def usable_json(text):
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def stamp(content):
    doc = json.loads(content) if usable_json(content) else None
    head = (doc.get("features") or [None])[0] if isinstance(doc, dict) else None
    return head["properties"]["timestamp"] if head else None


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_equals_pricing_the_repaired_feeds(spark, tmp_path, request, name):
    data_dir = request.getfixturevalue(name)
    landed, seats = landing.all_landed(spark, data_dir), seat_table(read_table(spark, data_dir, "aircraft_seats"))
    got = {r.date_hour: tuple(r)[1:] for r in refetch.surcharge_after_refetch(landed, seats, answers(spark, data_dir), str(tmp_path)).collect()}

    stale = {r.feed_timestamp for r in stale_taxi_snapshots(landed.where("feed = 'taxi'")).collect()}
    rows = [r for r in landed.collect() if r.feed != "taxi" or stamp(r.content) is None or stamp(r.content) not in stale]
    left = spark.createDataFrame(rows, landed.schema)
    had = {(r.feed, r.tick) for r in polling.usable_polls(left).collect()}
    known = {(r.feed, r.request): r for r in answers(spark, data_dir).collect()}
    for r in polling.poll_requests(polling.poll_schedule(landed)).collect():
        answer = known.get((r.feed, r.request))
        if (r.feed, r.tick) not in had and answer and answer.status == 200 and usable_json(answer.body):
            rows.append((r.feed, "again.json", r.tick, r.tick, answer.body))
    assert len(rows) > len(had) and (stale or name == "sf0001")
    repaired = spark.createDataFrame([tuple(r) for r in rows], landed.schema)

    def priced(frame):
        feeds = [frame.where(F.col("feed") == f).select(*LANDED_COLUMNS) for f in ("taxi", "flight", "rain")]
        return {r.date_hour: (r.nb_taxi, r.nb_passenger, r.surcharge) for r in hourly_surcharge(*feeds, seats).collect()}

    before, after, none = priced(landed), priced(repaired), (None,) * 3
    assert got == {h: before.get(h, none) + after.get(h, none) for h in before.keys() | after.keys()}
    lake = landing.read_lake(spark, f"{tmp_path}/lake")
    assert lake.count() > landing.snapshot_rows(landed).count()


def test_a_failed_date_lands_nothing(spark, tmp_path):
    """The answers are made up: one request of the second date fails, one of the third has none."""
    ticks = [("taxi", f"2023-03-0{d} 00:0{m}:00") for d in (1, 2, 3) for m in (0, 1)]
    schedule = spark.createDataFrame(ticks, "feed string, tick string").withColumn("tick", F.col("tick").cast("timestamp_ntz"))
    requests = polling.poll_requests(schedule)
    status = [200, 200, 200, 503, 200]
    given = [("taxi", r.request, s, "{}") for r, s in zip(requests.orderBy("tick").collect(), status, strict=False)]
    report = polling.fetch_and_land(requests, spark.createDataFrame(given, "feed string, request string, status int, body string"), str(tmp_path))
    assert sorted(map(tuple, report.collect())) == [("taxi", "2023-03-01", 2, 0, 2), ("taxi", "2023-03-02", 2, 1, 0), ("taxi", "2023-03-03", 2, 1, 0)]
