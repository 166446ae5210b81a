"""Outputs that become current together, and the report on what was written."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import pytest

from surgecast.plans import jobs, publishing


def test_a_stopped_run_leaves_the_old_set(spark, tmp_path):
    store = str(tmp_path)

    def run(number, stop=False):
        def write(folder):
            spark.range(number).write.parquet(f"{folder}/first")
            if stop:
                raise RuntimeError("stopped between two outputs")
            spark.range(2 * number).write.parquet(f"{folder}/second")
            return spark.createDataFrame([("first", None, number, None), ("second", None, 2 * number, 1)], publishing.REPORT)

        return write

    current = lambda: [spark.read.parquet(f"{publishing.current_folder(spark, store)}/{name}").count() for name in ("first", "second")]
    assert publishing.current_folder(spark, store) is None and publishing.current_report(spark, store).count() == 0
    assert publishing.publish(spark, store, run(3)).count() == 2 and current() == [3, 6]
    with pytest.raises(RuntimeError):
        publishing.publish(spark, store, run(5, stop=True))
    assert current() == [3, 6]
    publishing.publish(spark, store, run(5))
    assert current() == [5, 10]


def test_report_counts_the_outputs(spark, sf001, tmp_path):
    got = sorted(map(tuple, jobs.publish_service_outputs(spark, sf001, str(tmp_path)).collect()), key=str)
    want = defaultdict(lambda: [0, None])
    parts = {"surcharge": (jobs.hourly_surcharge(spark, sf001), "date_hour", "surcharge"), "frames": (jobs.dashboard_frames(spark, sf001), "date", "surcharge"),
             "taxi_counts": (jobs.taxi_count_extract(spark, sf001), "timestamp", "count"), "flights": (jobs.flight_extract(spark, sf001), "arrival_time", "duration"),
             "quarantine": (jobs.validate_landed_files(spark, sf001).where("verdict <> 'ok'"), "landed_at", None)}
    for name, (rows, date, total) in parts.items():
        for r in rows.collect():
            own = want[name, None if r[date] is None else str(r[date])[:10]]
            own[0] += 1
            if total and r[total] is not None:
                own[1] = (own[1] or 0) + r[total]
    assert got == sorted(((*k, *v) for k, v in want.items()), key=str)
    folder = Path(publishing.current_folder(spark, str(tmp_path)).removeprefix("file:"))
    points = {r.frame_no: json.loads(r.geojson) for r in jobs.taxi_geojson_frames(spark, sf001).collect()}
    assert {int(p.stem): json.loads(p.read_text()) for p in (folder / "geojson").glob("*.geojson")} == points
    again = jobs.publish_service_outputs(spark, sf001, str(tmp_path))
    assert sorted(map(tuple, again.collect()), key=str) == got
