"""Packed files against packing one document after the other."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from surgecast.sources import landing, packing

LANDED = "feed string, file_name string, polled_at timestamp_ntz, landed_at timestamp_ntz, content string"


def sequential(landed, roll):
    """Number, bytes and landing span of each file's documents, packed in one walk."""
    rows = landing.snapshot_rows(landed, "content").collect()
    files = {}
    for r in sorted(rows, key=lambda r: (r.feed, r.date, r.landed_at, r.file_name.encode(), r.content.encode())):
        own = files.setdefault((r.feed, r.date), [])
        if not own or own[-1][1] >= roll:
            own.append([0, 0, r.landed_at, r.landed_at])
        own[-1][0] += 1
        own[-1][1] += len(r.content.encode())
        own[-1][3] = r.landed_at
    return sorted((*key, i, *f) for key, own in files.items() for i, f in enumerate(own, 1))


def made_up(spark):
    """Deliveries over many hours, with ties, repeats and documents larger than a packed file."""
    rng, start, rows = random.Random(5), datetime(2023, 3, 6), []
    for _ in range(1500):
        at = start + timedelta(minutes=rng.choice([0, 59, 60, rng.randrange(3000)]))
        name = rng.choice(["taxi/20230306_000000.json", "taxi/20230307_000000.json", "taxi/20230306_é.json", "taxi/x.csv"])
        rows.append(("taxi", name, at, at, '"' + "é" * rng.choice([0, 1, 7, 30, 400]) + '"'))
    return spark.createDataFrame(rows + rows[:50], LANDED)


@pytest.mark.parametrize("roll", [1, 100, 5000, 10**9])
def test_equals_packing_in_one_walk(spark, tmp_path, roll):
    landed = made_up(spark)
    got = packing.pack_landed_documents(landed, str(tmp_path), roll)
    want = sequential(landed, roll)
    assert sorted(map(tuple, got.collect())) == want
    files = [p for p in Path(tmp_path, "packed").rglob("part-*")]
    assert len(files) == len(want)
    assert spark.read.text(str(tmp_path / "packed")).groupBy("value").count().exceptAll(
        landing.snapshot_rows(landed).groupBy(F.col("document").alias("value")).count()).isEmpty()


def test_odd_deliveries(spark, odd_dir, tmp_path):
    landed = landing.all_landed(spark, odd_dir)
    got = packing.pack_landed_documents(landed, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(sequential(landed, packing.ROLL_BYTES), key=str)


def test_empty_table(spark, tmp_path):
    assert packing.pack_landed_documents(spark.createDataFrame([], LANDED), str(tmp_path)).count() == 0


def test_documents_are_stored_once_before_packing(spark, tmp_path):
    packing.pack_landed_documents(made_up(spark), str(tmp_path), 5000)
    tables = [p.name for p in tmp_path.iterdir() if p.name != "packed" and "document" in spark.read.parquet(str(p)).columns]
    assert tables == ["ordered"]
