"""Distributed operators equal brute-force Python on the same inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from surgecast.operators import places, taxi as tx
from surgecast.operators.numbering import number_rows
from surgecast.plans import incremental, jobs, pricing, reports
from surgecast.plans.pricing import hourly_surcharge
from surgecast.sources.landed import read_landed, read_table
from surgecast.sources.seats import seat_table


def _dir(name: str) -> str:
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"{name} missing")
    return str(path)


def test_number_rows_matches_global_row_number(spark):
    df = spark.createDataFrame([(f"2023-03-{d:02d}T{h:02d}",) for d in (1, 2, 5) for h in range(0, 24, 5)], "date_hour string")
    got = dict((r["date_hour"], r["n"]) for r in number_rows(df, "date_hour", F.substring("date_hour", 1, 10), "n").collect())
    want = dict((r["date_hour"], r["n"]) for r in df.select(
        "date_hour", F.row_number().over(Window.orderBy("date_hour")).alias("n")).collect())
    assert got == want


def test_rolling_supply_matches_clock_hours(spark):
    rows = [("2023-03-05T22", 5), ("2023-03-05T23", 7), ("2023-03-06T00", 1), ("2023-03-06T03", 4), ("2023-03-06T04", 2)]
    df = spark.createDataFrame(rows, "date_hour string, nb_taxi long")
    got = {r["date_hour"]: (r["nb_taxi"], r["trailing_3h"], r["hours_present"]) for r in reports.rolling_taxi_supply(df).collect()}
    values = {dt.datetime.strptime(h, "%Y-%m-%dT%H"): v for h, v in rows}
    want = {}
    for h, v in values.items():
        window = [values.get(h - dt.timedelta(hours=k)) for k in range(3)]
        present = [x for x in window if x is not None]
        want[h.strftime("%Y-%m-%dT%H")] = (v, sum(present), len(present))
    assert got == want


def test_nearest_place_matches_brute_force(spark):
    d = _dir("sf0.01")
    points = tx.airport_sightings(tx.taxi_positions(read_landed(spark, d, "taxi")))
    plc = read_table(spark, d, "places")
    got = {(r["lon"], r["lat"]): (r["place_id"], r["distance"]) for r in places.nearest_place(points, plc, 0.002).collect()}
    cands = [(r["place_id"], r["lon"], r["lat"]) for r in plc.where("lon is not null and lat is not null").collect()]
    pts = {(r["lon"], r["lat"]) for r in points.select("lon", "lat").distinct().collect()}
    assert set(got) == pts
    for (lon, lat) in pts:
        best = None
        for pid, plon, plat in cands:
            dist = math.sqrt((lon - plon) ** 2 + (lat - plat) ** 2)
            if dist <= 0.002 and (best is None or (dist, pid) < best):
                best = (dist, pid)
        want = (None, None) if best is None else (best[1], best[0])
        assert got[(lon, lat)][0] == want[0]
        if want[1] is not None:
            assert abs(got[(lon, lat)][1] - want[1]) < 1e-12


def test_parked_runs_match_brute_force(spark):
    d = _dir("sf0.01")
    landed = read_landed(spark, d, "taxi")
    got = sorted(tuple(r) for r in tx.parked_taxi_runs(landed, min_polls=5).collect())
    present = {}
    for r in tx.airport_sightings(tx.taxi_positions(landed)).join(
            landed.select("file_name", "polled_at"), "file_name").where("polled_at is not null").collect():
        present.setdefault((r["lon"], r["lat"]), set()).add(r["polled_at"])
    want = []
    step = dt.timedelta(minutes=1)
    for p, times in present.items():
        for t in times:
            if t - step in times:
                continue
            end = t
            while end + step in times:
                end += step
            n = int((end - t) / step) + 1
            if n >= 5:
                want.append((p[0], p[1], t, end, n))
    assert got == sorted(want)


def test_incremental_merge_equals_full_recompute(spark, tmp_path):
    d = _dir("sf0.01")
    taxi, flights, rain = (read_landed(spark, d, f) for f in ("taxi", "flight", "rain"))
    seats = seat_table(read_table(spark, d, "aircraft_seats"))
    cutoffs = incremental.landed_cutoffs(spark, [taxi, flights, rain], runs=4)
    store = str(tmp_path / "store")
    merged = incremental.surcharge_incremental_merge(spark, store, taxi, flights, rain, seats, cutoffs)
    full = jobs.hourly_surcharge(spark, d)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in full.collect())
    # Rerunning the last cutoff after a stop changes nothing.
    again = incremental.merge_new_files(spark, store, taxi, flights, rain, seats, cutoffs[-1])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in full.collect())


def test_later_runs_need_only_new_files(spark, tmp_path):
    d = _dir("sf0.01")
    feeds = [read_landed(spark, d, f) for f in ("taxi", "flight", "rain")]
    seats = seat_table(read_table(spark, d, "aircraft_seats"))
    first, last = incremental.landed_cutoffs(spark, feeds, runs=2)
    split = incremental.ntz_literal(first)
    store = str(tmp_path / "store")
    incremental.merge_new_files(spark, store, *[f.where(F.col("landed_at") <= split) for f in feeds], seats, first)
    # The files of the first run are gone by now.
    merged = incremental.merge_new_files(spark, store, *[f.where(F.col("landed_at") > split) for f in feeds], seats, last)
    full = sorted(map(tuple, jobs.hourly_surcharge(spark, d).collect()))
    assert sorted(map(tuple, merged.collect())) == full


def test_restatements_end_in_the_surcharge(spark):
    d = _dir("sf0.01")
    feeds = [read_landed(spark, d, f) for f in ("taxi", "flight", "rain")]
    seats = seat_table(read_table(spark, d, "aircraft_seats"))
    versions = jobs.surcharge_restatements(spark, d).collect()
    values = lambda r: (r["date_hour"], r["nb_taxi"], r["nb_passenger"], r["rain_effect"], r["surcharge"])
    assert sorted(values(r) for r in versions if r["is_latest"]) == sorted(map(tuple, jobs.hourly_surcharge(spark, d).collect()))
    known = {}
    for day in sorted({r["known_on"] for r in versions})[:4]:
        now = pricing.hourly_surcharge(*[f.where(F.to_date("landed_at") <= F.lit(day).cast("date")) for f in feeds], seats)
        now = {r["date_hour"]: tuple(r) for r in now.collect()}
        assert {r["date_hour"]: values(r) for r in versions if r["known_on"] == day} == {h: v for h, v in now.items() if known.get(h) != v}
        known = now


def test_flight_upsert_independent_of_batches(spark, tmp_path):
    d = _dir("sf0.1") if (data_root() / "sf0.1").exists() else _dir("sf0.01")
    flights = read_landed(spark, d, "flight")
    one = incremental.flight_status_upsert(spark, str(tmp_path / "a"), flights,
                                           incremental.landed_cutoffs(spark, [flights], runs=1))
    many = incremental.flight_status_upsert(spark, str(tmp_path / "b"), flights,
                                            incremental.landed_cutoffs(spark, [flights], runs=5))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    total = sum(r["sightings"] for r in one.collect())
    assert total == jobs.flight_arrivals(spark, d).count()


def test_date_range_equals_filtered_full_result(spark):
    d = _dir("sf0.01")
    full = jobs.hourly_surcharge(spark, d).collect()
    dates = sorted({r["date_hour"][:10] for r in full})
    part = hourly_surcharge(*(read_landed(spark, d, f) for f in ("taxi", "flight", "rain")),
                            seat_table(read_table(spark, d, "aircraft_seats")), dates=(dates[-1], dates[-1]))
    assert sorted(map(tuple, part.collect())) == sorted(tuple(r) for r in full if r["date_hour"][:10] == dates[-1])


def test_approximate_statistics_within_bounds(spark):
    d = _dir("sf0.01")
    landed = read_landed(spark, d, "taxi")
    approx_rows = {r["date_hour"]: r["distinct_points"] for r in jobs.approx_hourly_distinct_points(spark, d).collect()}
    exact = {r["date_hour"]: r["n"] for r in tx.airport_sightings(tx.taxi_positions(landed))
             .groupBy("date_hour").agg(F.count_distinct("lon", "lat").alias("n")).collect()}
    assert set(approx_rows) == set(exact)
    for h, n in exact.items():
        assert abs(approx_rows[h] - n) <= 0.05 * n
    per_doc = tx.sightings_per_snapshot(landed).select(F.substring("feed_timestamp", 1, 10).alias("date"), "in_box")
    values = {}
    for r in per_doc.collect():
        values.setdefault(r["date"], []).append(r["in_box"])
    for r in jobs.approx_daily_supply_quantiles(spark, d).collect():
        vs = sorted(values[r["date"]])
        n = len(vs)
        tol = math.ceil(0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            allowed = {vs[k - 1] for k in range(max(1, rank - tol), min(n, rank + tol) + 1)}
            assert got in allowed


def test_nearest_place_compares_few_places(spark):
    # Made-up places: some evenly spread, as many crowded into one spot, two of which share a position.
    rng = random.Random(3)
    spots = [(rng.uniform(0, 5), rng.uniform(0, 3)) for _ in range(3000)] + [(rng.gauss(2.5, 0.01), rng.gauss(1.5, 0.01)) for _ in range(3000)]
    spots[1] = spots[0]
    x, y = map(np.array, zip(*spots, strict=True))
    plc = spark.createDataFrame([(i, f"no. {i}", *p) for i, p in enumerate(spots)], "place_id long, address string, lon double, lat double")
    pts = [(rng.uniform(-1, 6), rng.uniform(-1, 4)) for _ in range(2000)] + spots[:20]
    got = {(r.lon, r.lat): (r.place_id, r.address) for r in places.nearest_place(spark.createDataFrame(pts, "lon double, lat double"), plc, 1.0).collect()}
    for lon, lat in pts:
        distance = np.sqrt((x - lon) ** 2 + (y - lat) ** 2)
        nearest = int(distance.argmin())
        assert got[lon, lat] == ((nearest, f"no. {nearest}") if distance[nearest] <= 1 else (None, None))
    # However many places a cell has, its small cells keep a few each.
    inside = np.zeros(len(x), int)
    place, column, row = places.nearest_by_cell(x[:3000] / 5, y[:3000] / 3, inside[:3000], inside[:3000], inside[:3000] + 6)
    assert len(set(zip(column, row, strict=True))) == 4 ** 6
    assert len(place) < 10 * 4 ** 6
