"""Route tables and broken limits against a plain walk over every plan."""

from __future__ import annotations

import pytest

from surgecast.operators import routes

SCHEMA = ("plan_id bigint, plan_date string, data struct<visits: map<string, struct<location: struct<name: string>, start: string, end: string, duration: int, load: int>>, "
          "fleet: map<string, struct<start_location: struct<id: string, name: string>, shift_start: string, shift_end: string, capacity: int>>>, "
          "solution: map<string, array<struct<location_id: string, location_name: string, arrival_time: string, finish_time: string>>>")


def walked(plans):
    """Rows of visits, fleet, stops with details, and broken limits."""
    visits, fleet, stops, broken = [], [], [], []
    for p in plans:
        own = (p.data and p.data.visits) or {}
        drivers = (p.data and p.data.fleet) or {}
        visits += [(p.plan_id, k, v and v.location and v.location.name, *((v.start, v.end, v.duration, v.load) if v else (None,) * 4)) for k, v in own.items()]
        fleet += [(p.plan_id, k, d.start_location and d.start_location.id, d.start_location and d.start_location.name, d.shift_start, d.shift_end, d.capacity) for k, d in drivers.items()]
        for driver, route in (p.solution or {}).items():
            total, d = 0, drivers.get(driver)
            for i, s in enumerate(route or [], 1):
                v = own.get(s.location_id) if i > 1 and s.location_id != "depot" else None
                stops.append((p.plan_id, driver, i, s.location_id, s.location_name, s.arrival_time, s.finish_time, *((v.start, v.end, v.duration, v.load) if v else (None,) * 4)))
                total += (v.load or 0) if v else 0
                limits = [("early", v and v.start, s.arrival_time, -1), ("late", v and v.end, s.arrival_time, 1), ("shift", d and d.shift_end, s.finish_time, 1)]
                for kind, allowed, actual, sign in limits:
                    if allowed is not None and actual is not None and (actual > allowed if sign > 0 else actual < allowed):
                        broken.append((p.plan_id, driver, kind, i, s.location_id, allowed, actual))
            if d and d.capacity is not None and total > d.capacity:
                broken.append((p.plan_id, driver, "overload", None, None, str(d.capacity), str(total)))
    return visits, fleet, stops, broken


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_equal_a_walk_over_the_plans(spark, request, name):
    plans = spark.read.parquet(f"{request.getfixturevalue(name)}/route_plans.parquet")
    jobs = [routes.route_visits, routes.route_fleet, routes.route_stop_details, routes.route_plan_check]
    for job, want in zip(jobs, walked(plans.collect()), strict=True):
        assert sorted(map(tuple, job(plans).collect()), key=str) == sorted(want, key=str) and want
    details = [tuple(r)[:7] for r in routes.route_stop_details(plans).collect()]
    assert sorted(details, key=str) == sorted(map(tuple, routes.route_stops(plans).collect()), key=str)


def test_each_limit(spark):
    visit = lambda start, end, load: (("somewhere",), start, end, 5, load)
    visits = {"1": visit("09:00", "10:00", 4), "2": visit(None, "10:00", None), "3": visit("09:00", None, 7)}
    fleet = {"a": (None, "08:00", "12:00", 10), "b": (None, "08:00", None, None), "c": (None, "08:00", "12:00", 8)}
    stop = lambda place, arrival, finish: (place, None, arrival, finish)
    solution = {"a": [stop("depot", "08:00", "08:00"), stop("1", "08:59", "09:10"), stop("2", "10:01", "10:10"), stop("3", "23:00", "12:01"), stop("depot", None, "12:02")],
                "b": [stop("1", "07:00", "13:00"), stop("1", "09:00", "13:00"), stop("9", "00:10", None)], "c": [stop("1", "09:30", "09:40"), stop("1", "09:30", "09:40"), stop("1", "10:00", "12:00"), stop("1", "09:00", None)],
                "d": None, "e": [stop("depot", "01:00", "23:00")]}
    plans = spark.createDataFrame([(1, "2023-03-06", (visits, fleet), solution), (2, None, None, None)], SCHEMA)
    got = {tuple(r)[1:] for r in routes.route_plan_check(plans).collect()}
    assert got == {("a", "early", 2, "1", "09:00", "08:59"), ("a", "late", 3, "2", "10:00", "10:01"), ("a", "shift", 4, "3", "12:00", "12:01"), ("a", "shift", 5, "depot", "12:00", "12:02"),
                   ("a", "overload", None, None, "10", "11"), ("c", "overload", None, None, "8", "12")}
    assert "Exchange" not in routes.route_plan_check(plans)._jdf.queryExecution().executedPlan().toString()
