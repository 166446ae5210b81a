"""Small hand-made feeds with hand-computed results.

All documents below are made up for the tests; none comes from a real feed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from surgecast.sources.schemas import LANDED_SCHEMA

T0 = dt.datetime(2017, 3, 1, 8, 0)


def landed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Landed-file rows (file_name, polled_at, landed_at, content)."""
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def taxi_doc(ts: str, points: list, count: int | None = None, extra_feature: bool = False, indent: bool = True) -> str:
    features = [{"type": "Feature", "geometry": {"type": "MultiPoint", "coordinates": points},
                 "properties": {"timestamp": ts, "taxi_count": len(points) if count is None else count}}]
    if extra_feature:
        features.append({"type": "Feature", "geometry": {"coordinates": [[103.985, 1.35]]},
                         "properties": {"timestamp": "2017-03-01T23:00:00+08:00", "taxi_count": 1}})
    return json.dumps({"type": "FeatureCollection", "features": features}, indent=2 if indent else None)


def rain_doc(ts: str, readings: list[tuple]) -> str:
    return json.dumps({"metadata": {"reading_type": "5m rainfall"},
                       "items": [{"timestamp": ts, "readings": [{"station_id": s, "value": v} for s, v in readings]}]},
                      indent=2)


GOLDEN_TAXI = [
    taxi_doc("2017-03-01T08:00:00+08:00", [[103.985, 1.35], [103.99, 1.36], [103.98, 1.35], [103.85, 1.3]]),
    taxi_doc("2017-03-01T08:01:00+08:00", [[103.985, 1.35], [103.99, 1.36622]]),
    taxi_doc("2017-03-01T09:00:00+08:00", [[103.985, 1.35], [103.986, 1.351]]),
    taxi_doc("2017-03-01T10:00:00+08:00", [[103.85, 1.3]]),
]

GOLDEN_FLIGHTS = [
    json.dumps({"flightStatuses": [
        {"carrierFsCode": "AA", "flightNumber": "1", "departureAirportFsCode": "XXA", "status": "L",
         "departureDate": {"dateLocal": "2017-03-01T05:00:00.000"},
         "operationalTimes": {"estimatedGateDeparture": {"dateLocal": "2017-03-01T05:07:45.000"},
                              "actualGateArrival": {"dateLocal": "2017-03-01T08:10:30.000"},
                              "actualRunwayArrival": {"dateLocal": "2017-03-01T07:58:00.000"}},
         "flightDurations": {"scheduledBlockMinutes": 180}, "airportResources": {"arrivalTerminal": "2"},
         "flightEquipment": {"scheduledEquipmentIataCode": "E1", "actualEquipmentIataCode": "E2"}},
        {"carrierFsCode": "BB", "flightNumber": "2", "departureAirportFsCode": "XXB", "status": "L",
         "departureDate": {"dateLocal": "2017-03-01T07:00:00.000"},
         "operationalTimes": {"actualRunwayArrival": {"dateLocal": "2017-03-01T08:40:00.000"}},
         "flightDurations": {"scheduledBlockMinutes": 0, "scheduledAirMinutes": 95},
         "flightEquipment": {"scheduledEquipmentIataCode": "E2"}}]}, indent=2),
    json.dumps({"flightStatuses": [
        {"carrierFsCode": "CC", "flightNumber": "3", "departureAirportFsCode": "XXC", "status": "C",
         "operationalTimes": {"publishedArrival": {"dateLocal": "2017-03-01T09:05:00.000"}},
         "flightEquipment": {"scheduledEquipmentIataCode": "E1"}},
        {"carrierFsCode": "DD", "flightNumber": "4", "departureAirportFsCode": "XXD", "status": "L",
         "operationalTimes": {"publishedDeparture": {"dateLocal": "2017-03-01T06:30:00.000"},
                              "actualGateArrival": {"dateLocal": "2017-03-01T09:20:00.000"}},
         "flightEquipment": {"scheduledEquipmentIataCode": "ZZZ"}},
        {"carrierFsCode": "AA", "flightNumber": "5", "departureAirportFsCode": "XXA", "status": "L",
         "departureDate": {"dateLocal": "2017-03-01T07:15:00.000"},
         "operationalTimes": {"actualGateArrival": {"dateLocal": "2017-03-01T10:15:00.000"}},
         "flightEquipment": {"scheduledEquipmentIataCode": "E1"}}]}),
]

GOLDEN_RAIN = [
    rain_doc("2017-03-01T08:00:00+08:00", [("S33", 0.2), ("S79", 0.4), ("S29", 0.2), ("S84", 0), ("S99", 5)]),
    rain_doc("2017-03-01T08:05:00+08:00", [("S33", 0.2), ("S79", 0.2), ("S29", 0)]),
    rain_doc("2017-03-01T09:00:00+08:00", [("S33", 0), ("S99", 1)]),
    rain_doc("2017-03-01T10:00:00+08:00", [("S33", 1)]),
]

# Seat file rows as a CSV reader returns them: padded fields, a repeated header, CR line ends.
GOLDEN_SEATS = [("iataCode", "nbPassenger", "name\r"), (" E1 ", " 200 ", "Small jet\r"),
                ("iataCode", "nbPassenger", "name\r"), ("E2", "300", "Large jet\r")]


def golden_feeds(spark: SparkSession):
    def rows(folder, docs, step):
        return [(f"{folder}{(T0 + i * step):%Y%m%d_%H%M%S}.json", T0 + i * step, T0 + i * step + dt.timedelta(seconds=30), d)
                for i, d in enumerate(docs)]
    taxi = landed(spark, rows("taxi/", GOLDEN_TAXI, dt.timedelta(minutes=1)))
    flights = landed(spark, rows("flights/", GOLDEN_FLIGHTS, dt.timedelta(hours=6)))
    rain = landed(spark, rows("rainfall/", GOLDEN_RAIN, dt.timedelta(minutes=5)))
    seats = spark.createDataFrame(GOLDEN_SEATS, "iataCode string, nbPassenger string, name string")
    return taxi, flights, rain, seats
