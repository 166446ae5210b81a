"""Tables the map dashboard replays: numbered frames, display values and taxi point sets.

A frame is one surcharge hour.  The frame table carries everything the map
shows for that hour, so the dashboard only reads rows by position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import (
    date_of_hour,
    display_taxis,
    flight_code_summary,
    code_parts,
    hour_of_key,
    in_box,
    sunny_stations,
    surcharge,
)
from surgecast.operators.flights import hourly_flight_summary
from surgecast.operators.rain import hourly_rain_summary
from surgecast.operators.taxi import hourly_taxi_supply, taxi_documents
from surgecast.settings import AIRPORT_BOX, RAIN_DIVISOR, RAIN_STATIONS, TAXIS_PER_ICON, Box

FRAME_COLUMNS = ["frame_no", "date", "hour", "nb_taxi", "nb_passenger", "flight_codes", "wet_stations", "surcharge"]


def dashboard_frames(taxi: DataFrame, flights: DataFrame, rain: DataFrame, seats: DataFrame,
                     box: Box = AIRPORT_BOX, stations=RAIN_STATIONS, divisor: int = RAIN_DIVISOR) -> DataFrame:
    """One numbered frame per surcharge hour, in ascending hour order.

    Columns: frame_no, date, hour, nb_taxi, nb_passenger, flight_codes,
    wet_stations, surcharge.  Each feed is read once: the flight pass yields
    passengers and codes together, the rain pass the rain effect and the wet
    stations together.
    """
    taxis = hourly_taxi_supply(taxi, box)
    flight_hours = hourly_flight_summary(flights, seats)
    rain_hours = hourly_rain_summary(rain, stations)
    hours = flight_hours.join(rain_hours, "date_hour").join(taxis, "date_hour").select(
        "date_hour", "nb_taxi", "nb_passenger", "flight_codes", "wet_stations",
        surcharge("nb_taxi", "nb_passenger", "rain_effect", divisor).alias("surcharge"))
    # A date has few hours, so they are kept together while the dates before it are counted.
    dates = hours.groupBy(date_of_hour("date_hour").alias("day")).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("hours"))
    before = F.sum(F.size("hours")).over(Window.orderBy("day")) - F.size("hours")
    numbered = dates.withColumn("before", before).select("before", F.posexplode("hours").alias("pos", "h")).select(
        (F.col("before") + F.col("pos") + 1).cast("int").alias("frame_no"), "h.*")
    return numbered.select(
        "frame_no", date_of_hour("date_hour").alias("date"), hour_of_key("date_hour").alias("hour"),
        "nb_taxi", "nb_passenger", "flight_codes", "wet_stations", "surcharge", "date_hour")


def dashboard_display(frames: DataFrame, per_icon: int = TAXIS_PER_ICON, stations: int = len(RAIN_STATIONS)) -> DataFrame:
    """Values the dashboard shows per frame.

    Columns: frame_no, taxis_shown, flights_shown, codes_shown, rainy, sunny, surcharge.
    """
    return frames.select(
        "frame_no",
        display_taxis("nb_taxi", per_icon).alias("taxis_shown"),
        F.size(code_parts("flight_codes")).cast("int").alias("flights_shown"),
        flight_code_summary("flight_codes").alias("codes_shown"),
        F.col("wet_stations").cast("long").alias("rainy"),
        sunny_stations("wet_stations", stations).alias("sunny"),
        "surcharge",
    )


def replay_window(frames: DataFrame, first: int = 1, last: int = 20) -> DataFrame:
    """Frames ``first`` to ``last`` inclusive, all frame columns unchanged."""
    return frames.where(F.col("frame_no").between(first, last)).select(*FRAME_COLUMNS)


def taxi_geojson_frames(frames: DataFrame, taxi: DataFrame, box: Box = AIRPORT_BOX) -> DataFrame:
    """Per frame, the GeoJSON MultiPoint of distinct in-box taxi positions of its hour.

    Columns: frame_no, n_points, geojson.  Points are de-duplicated per hour
    with a shuffle keyed by (hour, lon, lat) before they are gathered, so a
    stale document repeated many times adds nothing to the gathered set.
    """
    docs = taxi_documents(taxi).where(F.col("head").isNotNull())
    points = docs.select(
        "date_hour",
        F.explode(F.filter(F.col("head")["geometry"]["coordinates"],
                           lambda p: in_box(F.get(p, 0), F.get(p, 1), box))).alias("p"),
    ).select("date_hour", F.get("p", 0).alias("lon"), F.get("p", 1).alias("lat")).distinct()
    per_hour = points.groupBy("date_hour").agg(
        F.sort_array(F.collect_list(F.array("lon", "lat"))).alias("coordinates"))
    joined = frames.select("frame_no", "date_hour").join(per_hour, "date_hour", "left")
    coords = F.coalesce(F.col("coordinates"), F.array().cast("array<array<double>>"))
    geojson = F.to_json(F.struct(
        F.lit("FeatureCollection").alias("type"),
        F.array(F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("MultiPoint").alias("type"), coords.alias("coordinates")).alias("geometry"),
        )).alias("features"),
    ))
    return joined.select("frame_no", F.size(coords).cast("int").alias("n_points"), geojson.alias("geojson"))


def write_geojson_frames(geo: DataFrame, folder: str) -> None:
    """Write one file per frame, ``<frame_no>.geojson``; a repeated task writes the same files again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if ":" in folder else os.path.abspath(folder))
        store.create_dir(root, recursive=True)
        for batch in batches:
            for number, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_output_stream(f"{root}/{number}.geojson") as file:
                    file.write(text.encode())
            yield batch.select(["frame_no"])

    geo.select("frame_no", "geojson").mapInArrow(run, "frame_no int").write.format("noop").mode("overwrite").save()
