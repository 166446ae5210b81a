"""Hand-computed results on small made-up feeds, and the edge cases of every feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixtures import T0, golden_feeds, landed, rain_doc, taxi_doc
from surgecast.functions.columns import flight_code_summary, is_valid_json, surcharge
from surgecast.operators import flights as fl
from surgecast.operators import rain as rn
from surgecast.operators import taxi as tx
from surgecast.plans import dashboard, pricing
from surgecast.sources.seats import seat_table, seat_table_conflicts


def test_hourly_surcharge_golden(spark):
    taxi, flights, rain, raw_seats = golden_feeds(spark)
    seats = seat_table(raw_seats)
    rows = sorted(tuple(r) for r in pricing.hourly_surcharge(taxi, flights, rain, seats).collect())
    assert rows == [("2017-03-01T08", 3, 500, 5, 332), ("2017-03-01T09", 2, 200, 0, 100)]


def test_fractional_surcharge_uses_wet_stations(spark):
    taxi, flights, rain, raw_seats = golden_feeds(spark)
    rows = sorted(tuple(r) for r in pricing.hourly_surcharge_fractional(
        taxi, flights, rain, seat_table(raw_seats)).collect())
    assert rows == [("2017-03-01T08", 3, 500, 3, 291.67), ("2017-03-01T09", 2, 200, 0, 100.0)]


def test_flight_extract_golden(spark):
    _, flights, _, _ = golden_feeds(spark)
    rows = sorted(tuple(r) for r in fl.flight_extract(flights).collect())
    assert rows == [
        ("AA", "1", "XXA", "2017-03-01T05:07:00", "2017-03-01T08:10:00", 180, "2", "E2"),
        ("AA", "5", "XXA", "2017-03-01T07:15:00", "2017-03-01T10:15:00", None, None, "E1"),
        ("BB", "2", "XXB", "2017-03-01T07:00:00", "2017-03-01T08:40:00", 95, None, "E2"),
        ("DD", "4", "XXD", "2017-03-01T06:30:00", "2017-03-01T09:20:00", None, None, "ZZZ"),
    ]


def test_seat_table_trims_and_drops_headers(spark):
    # Made-up seat rows with padding, a repeated header, a non-numeric seat text and a duplicate code.
    raw = spark.createDataFrame([("iataCode", "nbPassenger", "name\r"), (" A1 \r", " 12 ", " Jet\r"),
                                 ("A2", "n/a", None), ("A1", "14", "Other\r"), (" iataCode ", "x", "y")],
                                "iataCode string, nbPassenger string, name string")
    rows = sorted(tuple(r) for r in seat_table(raw).collect())
    assert rows == [("A1", 12, "Jet"), ("A1", 14, "Other"), ("A2", None, "NA")]
    conflicts = [tuple(r) for r in seat_table_conflicts(raw).collect()]
    assert conflicts == [("A1", 2, "12|14")]


def test_validity_and_file_names(spark):
    good = taxi_doc("2017-03-01T08:00:00+08:00", [[103.985, 1.35]])
    rows = [
        ("taxi/a.json", T0, T0, good),
        ("taxi/b.json", T0, T0, good[:-5]),                      # truncated
        ("taxi/c.json", T0, T0, good + " trailing"),             # trailing garbage
        ("taxi/d.json", T0, T0, good + good),                    # two documents
        ("taxi/e.csv", None, T0, good),                          # not a JSON name
        ("taxi/f.json", T0, T0, "  \n" + good + "\n  "),         # white space around
    ]
    df = landed(spark, rows)
    valid = dict(df.select("file_name", is_valid_json("content").alias("v")).collect())
    assert valid == {"taxi/a.json": True, "taxi/b.json": False, "taxi/c.json": False, "taxi/d.json": False,
                     "taxi/e.csv": True, "taxi/f.json": True}
    supply = {r["date_hour"]: r["nb_taxi"] for r in tx.hourly_taxi_supply(df).collect()}
    assert supply == {"2017-03-01T08": 2}


def test_taxi_edges_nulls_and_extra_features(spark):
    docs = [
        taxi_doc("2017-03-01T08:00:00+08:00",
                 [[103.98, 1.35], [103.9937, 1.35], [103.985, 1.345411], [103.985, 1.36622],   # four edges
                  [103.985, None], [None, 1.35], [103.981, 1.346]], extra_feature=True),
        '{"type": "FeatureCollection", "features": []}',
        '{"type": "FeatureCollection", "features": [{"properties": {"timestamp": "2017-03-01T08:30:00"}}]}',
    ]
    df = landed(spark, [(f"taxi/{i}.json", T0, T0, d) for i, d in enumerate(docs)])
    positions = tx.taxi_positions(df)
    assert positions.count() == 7
    nulls = positions.where(F.col("lon").isNull() | F.col("lat").isNull()).count()
    assert nulls == 2
    assert [tuple(r) for r in tx.airport_sightings(positions).select("lon", "lat").collect()] == [(103.981, 1.346)]
    assert [tuple(r) for r in tx.hourly_taxi_supply(df).collect()] == [("2017-03-01T08", 1)]
    counts = sorted((r["timestamp"], r["count"]) for r in tx.taxi_count_series(df).collect())
    assert counts == [("2017-03-01T08:00:00+08:00", 7), ("2017-03-01T08:30:00", None)]


def test_rain_flags(spark):
    doc = rain_doc("2017-03-01T08:00:00+08:00",
                   [("S33", None), ("S79", -0.2), (" S29", 0.2), ("s84", 0.2), ("S84", 0), ("S29", 0.0)])
    df = landed(spark, [("rainfall/1.json", T0, T0, doc), ("rainfall/2.json", T0, T0, '{"items": [{"timestamp": "2017-03-01T09:00:00", "readings": []}]}')])
    flags = sorted((r["station_id"], r["wet"]) for r in rn.selected_rain_flags(rn.rain_readings(df)).collect())
    assert flags == [("S29", 0), ("S33", 0), ("S79", 1), ("S84", 0)]
    assert [tuple(r) for r in rn.hourly_rain_effect(df).collect()] == [("2017-03-01T08", 1)]
    assert [tuple(r) for r in rn.hourly_wet_stations(df).collect()] == [("2017-03-01T08", 1)]
    faults = sorted(tuple(r) for r in rn.rain_sensor_faults(rn.rain_readings(df)).collect())
    assert faults == [("S29", "2017-03-01", 0, 0, 1), ("S33", "2017-03-01", 1, 0, 0),
                      ("S79", "2017-03-01", 0, 1, 0), ("S84", "2017-03-01", 0, 0, 1)]


def test_surcharge_formula_edges(spark):
    df = spark.createDataFrame([(3, 500, 3), (3, 500, 4), (1, 100, 48), (10, 5, 0), (2, None, 4)],
                               "t long, p long, r long")
    got = [r[0] for r in df.select(surcharge("t", "p", "r")).collect()]
    assert got == [166, 332, 1300, 0, None]


def test_flight_code_summary(spark):
    df = spark.createDataFrame([("A1|B2|C3|D4",), ("A1|B2|C3|D4|E5",), ("",)], "flight_codes string")
    got = [r[0] for r in df.select(flight_code_summary("flight_codes")).collect()]
    assert got == ["A1,B2,C3,D4", "A1,B2,C3, ....", ""]


def test_dashboard_frames_golden(spark):
    taxi, flights, rain, raw_seats = golden_feeds(spark)
    frames = dashboard.dashboard_frames(taxi, flights, rain, seat_table(raw_seats))
    rows = sorted(tuple(r) for r in frames.select(*dashboard.FRAME_COLUMNS).collect())
    assert rows == [(1, "2017-03-01", 8, 3, 500, "AA1|BB2", 3, 332), (2, "2017-03-01", 9, 2, 200, "CC3|DD4", 0, 100)]
    geo = {r["frame_no"]: r["n_points"] for r in dashboard.taxi_geojson_frames(frames, taxi).collect()}
    assert geo == {1: 2, 2: 2}


def test_time_zone_does_not_move_hours(spark):
    taxi, flights, rain, raw_seats = golden_feeds(spark)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = sorted(r["date_hour"] for r in pricing.hourly_surcharge(taxi, flights, rain, seat_table(raw_seats)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows == ["2017-03-01T08", "2017-03-01T09"]


def test_late_and_duplicate_files(spark):
    from surgecast.sources.landing import duplicate_landed_files, late_landed_files, validate_landed_files

    doc = taxi_doc("2017-03-01T08:00:00+08:00", [[103.985, 1.35]])
    later = T0 + dt.timedelta(hours=3)
    df = landed(spark, [("taxi/a.json", T0, T0, doc), ("taxi/a.json", T0, T0, doc), ("taxi/a.json", T0, later, doc),
                        ("taxi/b.json", T0, T0 + dt.timedelta(minutes=61), '{"features": []}'),
                        ("taxi/c.log", None, T0, "x")]).withColumn("feed", F.lit("taxi"))
    verdicts = sorted((r["file_name"], str(r["landed_at"]), r["verdict"]) for r in validate_landed_files(df).collect())
    assert verdicts == [("taxi/a.json", str(T0), "ok"), ("taxi/a.json", str(T0), "repeat"),
                        ("taxi/a.json", str(later), "repeat"), ("taxi/b.json", str(T0 + dt.timedelta(minutes=61)), "empty"),
                        ("taxi/c.log", str(T0), "not_json_name")]
    dup = [tuple(r)[:5] for r in duplicate_landed_files(df).collect()]
    assert dup == [("taxi", "taxi/a.json", 3, 1, 1)]
    late = sorted((r["file_name"], r["delay_minutes"]) for r in late_landed_files(df).collect())
    assert late == [("taxi/a.json", 180), ("taxi/b.json", 61)]
