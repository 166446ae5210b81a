"""Round trips through the writers, and raw landing folders read into the landed-file shape."""

from __future__ import annotations

import csv
import json
import os

import pytest

from conftest import data_root
from fixtures import GOLDEN_TAXI, golden_feeds
from surgecast.operators import taxi as tx
from surgecast.plans import jobs, pricing
from surgecast.sources.files import scan_landing_folder, scan_surcharge_csv
from surgecast.sources.seats import seat_table
from surgecast.sources.writers import write_result


def test_result_and_csv_copy_round_trip(spark, tmp_path):
    taxi, flights, rain, raw_seats = golden_feeds(spark)
    result = pricing.hourly_surcharge(taxi, flights, rain, seat_table(raw_seats))
    write_result(result, str(tmp_path / "result"), str(tmp_path / "csv"), ["date_hour"])
    parts = [p for p in os.listdir(tmp_path / "csv") if p.endswith(".csv")]
    assert len(parts) == 1
    lines = (tmp_path / "csv" / parts[0]).read_text().splitlines()
    assert lines[0] == "date_hour,nb_taxi,nb_passenger,rain_effect,surcharge"
    assert lines[1:] == ["2017-03-01T08,3,500,5,332", "2017-03-01T09,2,200,0,100"]
    back = scan_surcharge_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "result")).collect())) == \
        sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("name", ["hourly_surcharge", "flight_extract", "taxi_count_extract", "dashboard_frames"])
def test_jobs_write_one_csv(spark, tmp_path, name):
    rows = getattr(jobs, name)(spark, str(data_root() / "sf0.001"), out=str(tmp_path)).collect()
    (part,) = (tmp_path / "csv").glob("*.csv")
    header, *lines = csv.reader(part.open(newline=""))
    assert rows and header == list(rows[0].asDict())
    assert sorted(lines) == sorted(["" if v is None else str(v) for v in r] for r in rows)


def test_jobs_write_their_other_outputs(spark, tmp_path):
    data = str(data_root() / "sf0.001")
    frames = jobs.taxi_geojson_frames(spark, data, out=f"{tmp_path}/points").collect()
    files = {int(p.stem): json.loads(p.read_text()) for p in (tmp_path / "points/frames").glob("*.geojson")}
    assert frames and files == {r["frame_no"]: json.loads(r["geojson"]) for r in frames}
    verdicts = jobs.validate_landed_files(spark, data, out=f"{tmp_path}/files")
    assert spark.read.parquet(f"{tmp_path}/files/quarantine").count() == verdicts.where("verdict <> 'ok'").count() > 0
    jobs.route_report(spark, data, out=f"{tmp_path}/routes")
    for table, job in {"visits": jobs.route_visits, "fleet": jobs.route_fleet, "stop_details": jobs.route_stop_details}.items():
        assert spark.read.parquet(f"{tmp_path}/routes/{table}").count() == job(spark, data).count() > 0
    missing = jobs.flights_without_arrival(spark, data, out=f"{tmp_path}/flights")
    assert spark.read.parquet(f"{tmp_path}/flights/table").count() == missing.count()


def test_scan_landing_folder(spark, tmp_path):
    folder = tmp_path / "taxi"
    folder.mkdir()
    for i, doc in enumerate(GOLDEN_TAXI):
        (folder / f"20170301_08{i:02d}00.json").write_text(doc)
    # A made-up collector log next to the snapshots.
    (folder / "collector.log").write_text("read: 20170301_080000.json\n")
    everything = scan_landing_folder(spark, str(folder), "taxi/")
    assert everything.count() == len(GOLDEN_TAXI) + 1
    rows = {r["file_name"]: r for r in everything.collect()}
    assert rows["taxi/collector.log"]["polled_at"] is None
    assert str(rows["taxi/20170301_080100.json"]["polled_at"]) == "2017-03-01 08:01:00"
    only_json = scan_landing_folder(spark, str(folder), "taxi/", glob="*.json")
    supply = sorted(map(tuple, tx.hourly_taxi_supply(only_json).collect()))
    assert supply == [("2017-03-01T08", 3), ("2017-03-01T09", 2)]
