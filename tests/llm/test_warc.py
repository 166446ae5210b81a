"""Archives give back what went in, and damage is noticed."""

from __future__ import annotations

import io

import pytest

from surgecast.llm import warc
from surgecast.session import fresh_work_dir


def test_round_trip(spark):
    pages = {1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: "é\r\n\r\nWARC/1.0\r\n", 6: "x" * 300_000, 7: "<p>one</p>"}
    frame = spark.createDataFrame([(k, f"http://h/{k}\r\nX: y" if k != 3 else None, v, 0) for k, v in pages.items()], "page_id long, url string, html string, path int")
    folder = fresh_work_dir(spark, "archives")
    archives = spark.createDataFrame(warc.write_archives(frame.repartition(3), folder).collect())
    rows = {int(r.record_id): r for r in warc.read_archives(archives, folder).collect()}
    assert set(rows) == set(pages) and all(r.intact for r in rows.values())
    for key, text in pages.items():
        row, data = rows[key], (text or "").encode()
        first = min(k for k, v in pages.items() if (v or "") == (text or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if key == first else ("revisit", str(first)))
        assert (row.payload_bytes, row.payload_digest) == (len(data), warc.digest(data))
        assert row.payload == (data if key == first else None)
    alone = spark.createDataFrame(warc.write_archives(frame, folder, least_bytes=11).collect())
    assert {r.record_type for r in warc.read_archives(alone, folder).collect()} == {"response"}
    assert warc.write_archives(frame.limit(0), folder).count() == 0


def test_one_key_with_several_payloads(spark):
    """Each payload can be found, whichever row of a repeated key holds it; blanks in addresses stay."""
    pages = [(1, "http://h/a  b", "one"), (2, "http://h/c", "one"), (2, "http://h/d", "two"), (3, "http://h/e", "two"), (None, "http://h/f", "one")]
    folder = fresh_work_dir(spark, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    rows = warc.read_archives(spark.createDataFrame(warc.write_archives(frame, folder).collect()), folder).collect()
    got = sorted((r.url, r.record_type, r.refers_to, bytes(r.payload or b"").decode()) for r in rows)
    assert got[:4] == [("http://h/a  b", "response", None, "one"), ("http://h/c", "revisit", "1", ""), ("http://h/d", "response", None, "two"), ("http://h/e", "revisit", "2", "")]
    assert len(got) == 5


def test_damage():
    whole = warc.record("1", "http://h", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(whole * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(whole + whole[:-9])))
    import gzip
    changed = gzip.compress(gzip.decompress(whole).replace(b"payload", b"pAyload"))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(changed))] == [False]
