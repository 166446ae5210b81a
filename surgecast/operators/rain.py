"""Rain feed: readings, station flags, the hourly rain effect and station checks.

Only ``items[0]`` of a rain snapshot is read.  Station ids are matched
exactly: ``' S33'`` or ``'s33'`` are different stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import hour_key, is_selected_station, is_wet
from surgecast.settings import RAIN_STATIONS
from surgecast.sources.landed import parse_documents, rain_head


def rain_documents(landed: DataFrame) -> DataFrame:
    """Usable rain snapshots: file_name, polled_at, landed_at, ``head`` = items[0], timestamp, date_hour."""
    docs = parse_documents(landed, "rain")
    head = rain_head("doc")
    return docs.select(
        "file_name", "polled_at", "landed_at", head.alias("head"),
        head["timestamp"].alias("timestamp"), hour_key(head["timestamp"]).alias("date_hour"),
    )


def rain_readings(landed: DataFrame) -> DataFrame:
    """One row per reading of items[0]: file_name, timestamp, date_hour, station_id, value.

    Integer-written values read as doubles; null stays null; an empty readings
    array gives no row.
    """
    docs = rain_documents(landed)
    return docs.select("file_name", "timestamp", "date_hour",
                       F.inline(F.col("head")["readings"])).select(
        "file_name", "timestamp", "date_hour", "station_id", F.col("value").cast("double"))


def selected_rain_flags(readings: DataFrame, stations=RAIN_STATIONS) -> DataFrame:
    """Readings of the selected stations with ``wet`` (1 when non-null and not 0)."""
    return readings.where(is_selected_station("station_id", stations)).select(
        "file_name", "date_hour", "station_id", "value", is_wet("value").cast("int").alias("wet"))


def rain_per_snapshot(landed: DataFrame, stations=RAIN_STATIONS) -> DataFrame:
    """Per usable snapshot: its hour, kept (selected-station) readings and wet kept readings.

    Counting inside the document keeps the readings array unexploded until
    the hourly aggregate.
    """
    docs = rain_documents(landed)
    readings = F.col("head")["readings"]
    kept = F.filter(readings, lambda r: is_selected_station(r["station_id"], stations))
    return docs.select(
        "file_name", "polled_at", "landed_at", "timestamp", "date_hour",
        F.coalesce(F.size(kept), F.lit(0)).alias("kept"),
        F.coalesce(F.size(F.filter(kept, lambda r: is_wet(r["value"]) == 1)), F.lit(0)).alias("wet"),
        F.transform(kept, lambda r: F.struct(r["station_id"].alias("station_id"),
                                             is_wet(r["value"]).alias("wet"))).alias("kept_flags"),
    )


def hourly_rain_effect(landed: DataFrame, stations=RAIN_STATIONS) -> DataFrame:
    """Wet readings of the selected stations per hour: ``date_hour, rain_effect``.

    An hour appears when it has at least one selected-station reading.
    """
    per_doc = rain_per_snapshot(landed, stations).where(F.col("kept") > 0)
    return per_doc.groupBy("date_hour").agg(F.sum("wet").cast("long").alias("rain_effect"))


def wet_station_bits(stations=RAIN_STATIONS) -> Column:
    """A number with one bit for each station, set where a snapshot's ``kept_flags`` have a wet reading of it."""
    if len(stations) > 63:
        raise ValueError("a number has room for 63 stations")
    wet = lambda station: F.exists("kept_flags", lambda r: (r["station_id"] == station) & (r["wet"] == 1))
    bits = F.lit(0).cast("long")
    for i, station in enumerate(stations):
        bits = bits.bitwiseOR(F.when(wet(station), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def hourly_wet_stations(landed: DataFrame, stations=RAIN_STATIONS) -> DataFrame:
    """Distinct selected stations with a wet reading per hour (0 to the number of stations).

    An hour appears when it has at least one selected-station reading.
    """
    return hourly_rain_summary(landed, stations).select("date_hour", "wet_stations")


def hourly_rain_summary(landed: DataFrame, stations=RAIN_STATIONS) -> DataFrame:
    """Rain effect and wet stations per hour in one pass: ``date_hour, rain_effect, wet_stations``.

    A snapshot's wet stations are the bits of one number, so partial results keep their size however many are merged.
    """
    per_doc = rain_per_snapshot(landed, stations).where(F.col("kept") > 0).select("date_hour", "wet", wet_station_bits(stations).alias("stations"))
    return per_doc.groupBy("date_hour").agg(
        F.sum("wet").cast("long").alias("rain_effect"), F.bit_count(F.bit_or("stations")).cast("long").alias("wet_stations"))


def rain_station_coverage(landed: DataFrame, stations=RAIN_STATIONS) -> DataFrame:
    """Per hour: snapshots, and for each selected station the snapshots it reported in.

    Columns: date_hour, snapshots, one lower-case column per station, complete.
    """
    docs = rain_documents(landed).where(F.col("head").isNotNull())
    ids = F.col("head")["readings"]
    def reported(station: str):
        return F.coalesce(F.exists(ids, lambda r: r["station_id"] == F.lit(station)), F.lit(False))

    flags = [reported(s).cast("long").alias(s.lower()) for s in stations]
    per_doc = docs.select("date_hour", *flags)
    agg = per_doc.groupBy("date_hour").agg(
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        *[F.sum(s.lower()).cast("long").alias(s.lower()) for s in stations])
    complete = F.lit(True)
    for s in stations:
        complete = complete & (F.col(s.lower()) == F.col("snapshots"))
    return agg.select("date_hour", "snapshots", *[s.lower() for s in stations], complete.alias("complete"))


def rain_sensor_faults(readings: DataFrame) -> DataFrame:
    """Faulty readings per (station, date): null values, negative values, malformed station ids.

    ``station`` is the id trimmed and upper-cased; a malformed id is one that
    differs from its cleaned form.  Only (station, date) pairs with a fault appear.
    """
    station = F.upper(F.regexp_replace(F.col("station_id"), r"^\s+|\s+$", ""))
    r = readings.select(
        station.alias("station"), F.substring("timestamp", 1, 10).alias("date"),
        F.col("value").isNull().cast("long").alias("is_null"),
        F.coalesce(F.col("value") < F.lit(0.0), F.lit(False)).cast("long").alias("is_negative"),
        F.coalesce(F.col("station_id") != station, F.lit(False)).cast("long").alias("is_malformed"),
    )
    agg = r.groupBy("station", "date").agg(
        F.sum("is_null").cast("long").alias("null_values"),
        F.sum("is_negative").cast("long").alias("negative_values"),
        F.sum("is_malformed").cast("long").alias("malformed_ids"),
    )
    return agg.where((F.col("null_values") + F.col("negative_values") + F.col("malformed_ids")) > 0)
