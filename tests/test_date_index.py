"""The date index against plain reading of every document, and pricing from the listed files alone."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

from fixtures import golden_feeds, landed
from surgecast.plans import date_index, incremental, jobs
from surgecast.plans.pricing import hourly_surcharge
from surgecast.sources.landed import read_landed, read_table
from surgecast.sources.seats import seat_table


def hours_of(feed, doc):
    """The hour text of each record of a document."""
    if not isinstance(doc, dict):
        return []
    if feed == "flight":
        times = [(s or {}).get("operationalTimes") or {} for s in doc.get("flightStatuses") or []]
        local = [[(t.get(k) or {}).get("dateLocal") for k in ("actualGateArrival", "actualRunwayArrival", "publishedArrival")] for t in times]
        found = [next((x for x in own if x is not None), None) for own in local]
        return [x.split(":")[0] for x in found if x is not None]
    head = ((doc.get("features") if feed == "taxi" else doc.get("items")) or [None])[0] or {}
    stamp = (head.get("properties") or {}).get("timestamp") if feed == "taxi" else head.get("timestamp")
    records = (head.get("geometry") or {}).get("coordinates") if feed == "taxi" else head.get("readings")
    return [stamp.split(":")[0]] * len(records or []) if stamp is not None else []


def plain_index(feeds):
    entries = defaultdict(lambda: [0, 0, "~", ""])
    for feed, frame in feeds.items():
        for r in frame.collect():
            try:
                doc = json.loads(r.content) if r.file_name.endswith(".json") else None
            except ValueError:
                continue
            by_date = defaultdict(list)
            for hour in hours_of(feed, doc):
                by_date[hour[:10]].append(hour)
            for date, hours in by_date.items():
                e = entries[feed, date, r.file_name, r.landed_at]
                entries[feed, date, r.file_name, r.landed_at] = [e[0] + 1, e[1] + len(hours), min(e[2], *hours), max(e[3], *hours)]
    return sorted((*k, *v) for k, v in entries.items())


def test_index_equals_plain_reading(spark, odd_dir):
    feeds = {feed: read_landed(spark, odd_dir, feed) for feed in ("taxi", "flight", "rain")}
    got = sorted(map(tuple, jobs.landed_date_index(spark, odd_dir).collect()))
    assert got == plain_index(feeds) and got


def test_pricing_a_date_reads_its_own_folders_alone(spark, sf001, tmp_path):
    feeds = [read_landed(spark, sf001, f) for f in ("taxi", "flight", "rain")]
    seats, store = seat_table(read_table(spark, sf001, "aircraft_seats")), str(tmp_path / "store")
    for since, cutoff in zip([None, *(cuts := incremental.landed_cutoffs(spark, feeds, 2))], cuts, strict=False):
        date_index.add_deliveries(store, *[incremental.landed_between(f, since, cutoff) for f in feeds])
    full = sorted(map(tuple, hourly_surcharge(*feeds, seats).collect()))
    dates = sorted({r[0][:10] for r in full})
    for date in dates:
        listed = {(r.feed, r.folder) for r in date_index.read_index(spark, store).where(f"date = '{date}'").collect()}
        own = sorted(map(tuple, date_index.surcharge_for_dates(spark, store, seats, date, date).collect()))
        assert own == [r for r in full if r[0][:10] == date]
    # Deliberately damaged for the test: whatever the last date's index doesn't list can't be read any more.
    others = [p for p in Path(store, "documents").rglob("*.parquet") if not any(f"feed={f}/folder={d}/" in str(p) for f, d in listed)]
    for path in others:
        path.write_bytes(b"no longer a table")
    assert others and sorted(map(tuple, date_index.surcharge_for_dates(spark, store, seats, date, date).collect())) == own


def test_repeated_and_empty_runs(spark, tmp_path):
    taxi, flights, rain, seats = golden_feeds(spark)
    store = str(tmp_path / "store")
    assert date_index.landed_date_index(spark, store).count() == 0
    for _ in range(2):
        date_index.add_deliveries(store, taxi, flights, rain)
    date_index.add_deliveries(store, *[landed(spark, [])] * 3)
    got = sorted(map(tuple, date_index.landed_date_index(spark, store).collect()))
    assert got == plain_index({"taxi": taxi, "flight": flights, "rain": rain})
    assert date_index.surcharge_for_dates(spark, store, seat_table(seats), "1999-01-01", "1999-12-31").count() == 0
