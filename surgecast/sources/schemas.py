"""Explicit schemas of the three feed documents.

Only the fields the jobs read are declared; Spark's JSON reader skips the
rest while it tokenizes, so a narrow schema is also a faster parse.  Every
field is nullable and any field may be absent from a document.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed-file table: one row per delivered file.
LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

# GeoJSON taxi snapshot: feature 0 holds the feed timestamp, the reported
# count and every [lon, lat] point.
TAXI_DOC = (
    "features array<struct<"
    "geometry: struct<coordinates: array<array<double>>>, "
    "properties: struct<`timestamp`: string, taxi_count: bigint>>>"
)

# Taxi snapshot without the points, for jobs that read only the properties.
TAXI_HEAD_DOC = "features array<struct<properties: struct<`timestamp`: string, taxi_count: bigint>>>"

# Rain snapshot: item 0 holds the timestamp and one reading per station.
RAIN_DOC = "items array<struct<`timestamp`: string, readings: array<struct<station_id: string, value: double>>>>"

_DATE_LOCAL = "struct<dateLocal: string>"

# One flight status as the flight feed reports it.
FLIGHT_STATUS = (
    "struct<"
    "flightId: bigint, carrierFsCode: string, flightNumber: string, "
    "departureAirportFsCode: string, arrivalAirportFsCode: string, status: string, "
    f"departureDate: {_DATE_LOCAL}, "
    "operationalTimes: struct<"
    f"estimatedGateDeparture: {_DATE_LOCAL}, publishedDeparture: {_DATE_LOCAL}, "
    f"actualGateArrival: {_DATE_LOCAL}, actualRunwayArrival: {_DATE_LOCAL}, "
    f"estimatedGateArrival: {_DATE_LOCAL}, publishedArrival: {_DATE_LOCAL}>, "
    "flightDurations: struct<scheduledBlockMinutes: int, scheduledAirMinutes: int>, "
    "airportResources: struct<arrivalTerminal: string, arrivalGate: string>, "
    "flightEquipment: struct<scheduledEquipmentIataCode: string, actualEquipmentIataCode: string, "
    "tailNumber: string>>"
)

FLIGHT_DOC = f"flightStatuses array<{FLIGHT_STATUS}>"

# Feed name -> document schema.
DOC_SCHEMAS = {"taxi": TAXI_DOC, "rain": RAIN_DOC, "flight": FLIGHT_DOC}

# Minimal schemas that only reach each feed's main array, for checks that
# need to know whether it is present and non-empty.  Element contents are
# skipped by the parser.
MAIN_ARRAY_PROBES = {
    "taxi": "features array<struct<type: string>>",
    "rain": "items array<struct<`timestamp`: string>>",
    "flight": "flightStatuses array<struct<status: string>>",
}
