"""Physical plan shape of the flagship job, and the grid, route and landing jobs."""

from __future__ import annotations

import json
import re

import pytest

from conftest import data_root
from surgecast.operators import taxi
from surgecast.plans import jobs, pricing
from surgecast.sources import landing
from surgecast.sources.landed import read_landed
from surgecast.sources.schemas import LANDED_SCHEMA


def _dir(name: str) -> str:
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"{name} missing")
    return str(path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_parses_once(spark):
    df = pricing.hourly_surcharge(*(read_landed(spark, _dir("sf0.001"), f) for f in ("taxi", "flight", "rain")), jobs.seat_table(spark, _dir("sf0.001")))
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # One JSON parse per feed: the parsed document is never copied into a filter.
    # One parse of the documents per feed; the check for valid text reads a single member named w and isn't one.
    assert len(re.findall(r"from_json\((?!StructField\(w,)", optimized)) == 3
    assert "PushedFilters: [IsNotNull(file_name), StringEndsWith(file_name,.json)]" in \
        df._jdf.queryExecution().executedPlan().toString() or "StringEndsWith" in plan


def test_poll_schedule_ticks_per_date(spark):
    d = _dir("sf0.01")
    sched = jobs.poll_schedule(spark, d)
    counts = {(r["feed"], r["d"]): r["n"] for r in sched.groupBy("feed", sched.tick.cast("date").alias("d"))
              .count().withColumnRenamed("count", "n").collect()}
    assert counts and all(n == {"taxi": 1440, "rain": 288, "flight": 4}[f] for (f, _), n in counts.items())
    req = {r["feed"]: r["request"] for r in jobs.poll_requests(spark, d).orderBy("tick").collect()}
    assert req["taxi"].startswith("date_time=") and req["flight"].endswith("?utc=false&numHours=6")


def test_route_report_counts(spark):
    d = _dir("sf0.01")
    plans = spark.read.parquet(f"{d}/route_plans.parquet").collect()
    report = {r["plan_id"]: r for r in jobs.route_report(spark, d).collect()}
    for p in plans:
        visits = p["data"]["visits"] or {} if p["data"] else {}
        solution = p["solution"] or {}
        stops = [s for lst in solution.values() if lst for s in lst]
        ids = {s["location_id"] for s in stops}
        r = report[p["plan_id"]]
        assert r["visits"] == len(visits)
        assert r["total_deliveries"] == sum(len(v) - 2 for v in solution.values() if v is not None)
        assert r["unassigned_visits"] == sum(1 for k in visits if k not in ids)
        assert r["unknown_stops"] == sum(1 for s in stops if s["location_id"] is None or
                                         (s["location_id"] != "depot" and s["location_id"] not in visits))


def test_land_snapshots_round_trip(spark, tmp_path):
    import json

    d = _dir("sf0.001")
    landed = landing.all_landed(spark, d)
    rows = landing.land_snapshots(landed, str(tmp_path / "lake"), str(tmp_path / "quarantine"))
    back = landing.read_lake(spark, str(tmp_path / "lake"))
    assert back.count() == rows.count()
    originals = {(r["file_name"], r["landed_at"]): json.loads(r["content"]) for r in landed.collect()
                 if r["file_name"].endswith(".json")}
    for r in back.collect():
        assert "\n" not in r["document"]
        assert json.loads(r["document"]) == originals[(r["file_name"], r["landed_at"])]
    # A rerun replaces the same partitions instead of adding rows.
    landing.land_snapshots(landed, str(tmp_path / "lake"), str(tmp_path / "quarantine"))
    assert landing.read_lake(spark, str(tmp_path / "lake")).count() == rows.count()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert all(r["reason"] in ("not_json_name", "unreadable") for r in quarantined)


def test_forecast_learns_from_stored_hours(spark, tmp_path):
    forecast = jobs.hourly_supply_forecast(spark, _dir("sf0.01"), str(tmp_path))
    assert forecast.inputFiles() and all(str(tmp_path) in f for f in forecast.inputFiles())


def test_cell_density_counts_a_file_once_per_cell(spark):
    def landed(name, hour, *points):
        head = {"geometry": {"coordinates": points}, "properties": {"timestamp": f"2023-03-06T{hour}:15:00+08:00", "taxi_count": len(points)}}
        return name, None, None, json.dumps({"features": [head]})

    # Made-up deliveries: "a" landed three times, once with other points and once with another hour.
    rows = [landed("a.json", "08", [103.705, 1.305], [103.706, 1.306], [103.715, 1.305]), landed("a.json", "08", [103.705, 1.305], [103.725, 1.305], [None, 1.3]),
            landed("a.json", "09", [103.705, 1.305]), landed("b.json", "08", [103.705, 1.305]), landed("c.json", "08")]
    df = taxi.taxi_cell_density(spark.createDataFrame(rows, LANDED_SCHEMA))
    assert sorted(map(tuple, df.collect())) == [(8, 10370, 130, 4, 2), (8, 10371, 130, 1, 1), (8, 10372, 130, 1, 1), (9, 10370, 130, 1, 1)]
    # No table of all files and cells is held in memory.
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", _plan(df))
    assert keys and not any("file_name" in k and "cell_lon" in k for k in keys)
