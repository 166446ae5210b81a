"""Flight feed: statuses, arrivals, seats, the landed-flights extract and flight reports.

A flight snapshot lists arrivals whose published arrival falls in a six-hour
window.  Every status element becomes one row; repeated flights and files
count each time, as the service has always counted them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import hour_key, minute_key
from surgecast.sources.landed import parse_documents

# Arrival time sources in order of preference: gate, runway, published.
ARRIVAL_SOURCES = (("gate", "actualGateArrival"), ("runway", "actualRunwayArrival"),
                   ("published", "publishedArrival"))


def flight_statuses(landed: DataFrame) -> DataFrame:
    """One row per ``flightStatuses`` element of usable flight snapshots.

    Columns: file_name, polled_at, landed_at, pos (0-based position in the
    document) and ``f``, the status struct.
    """
    docs = parse_documents(landed, "flight")
    return docs.select(
        "file_name", "polled_at", "landed_at",
        F.posexplode(F.col("doc")["flightStatuses"]).alias("pos", "f"),
    )


def _date_local(f: Column, *path: str) -> Column:
    c = f
    for p in path:
        c = c[p]
    return c["dateLocal"]


def arrival_time(f: Column) -> Column:
    """First non-null of actual gate, actual runway and published arrival ``dateLocal``."""
    return F.coalesce(*[_date_local(f, "operationalTimes", name) for _, name in ARRIVAL_SOURCES])


def departure_time(f: Column) -> Column:
    """First non-null of estimated gate departure, ``departureDate`` and published departure."""
    return F.coalesce(_date_local(f, "operationalTimes", "estimatedGateDeparture"),
                      _date_local(f, "departureDate"),
                      _date_local(f, "operationalTimes", "publishedDeparture"))


def flight_arrivals(landed: DataFrame) -> DataFrame:
    """One row per flight status with its arrival time and arrival hour.

    Columns: file_name, carrier_code, flight_number, status, plane_type,
    gate_arrival, runway_arrival, published_arrival, arrival_time, date_hour.
    Absent fields stay null.
    """
    f = F.col("f")
    return flight_statuses(landed).select(
        "file_name",
        f["carrierFsCode"].alias("carrier_code"),
        f["flightNumber"].alias("flight_number"),
        f["status"].alias("status"),
        f["flightEquipment"]["scheduledEquipmentIataCode"].alias("plane_type"),
        _date_local(f, "operationalTimes", "actualGateArrival").alias("gate_arrival"),
        _date_local(f, "operationalTimes", "actualRunwayArrival").alias("runway_arrival"),
        _date_local(f, "operationalTimes", "publishedArrival").alias("published_arrival"),
        arrival_time(f).alias("arrival_time"),
        hour_key(arrival_time(f)).alias("date_hour"),
    )


def attach_seats(arrivals: DataFrame, seats: DataFrame) -> DataFrame:
    """Left join of flights with the seat table on plane_type = iata_code (exact, case-sensitive).

    A flight matching two seat rows appears twice; a flight matching none
    keeps null seats.  The seat table is a small dimension, so Spark's
    size-checked automatic broadcast normally applies; beyond the broadcast
    threshold the planner falls back to a shuffle join.
    """
    s = seats.select(F.col("iata_code").alias("_code"), "seats")
    joined = arrivals.join(s, arrivals["plane_type"] == s["_code"], "left")
    return joined.drop("_code")


def flight_passengers(landed: DataFrame, seats: DataFrame) -> DataFrame:
    """Flights with seats: file_name, carrier_code, flight_number, plane_type, date_hour, seats."""
    arrivals = flight_arrivals(landed).select("file_name", "carrier_code", "flight_number", "plane_type", "date_hour")
    return attach_seats(arrivals, seats).select(
        "file_name", "carrier_code", "flight_number", "plane_type", "date_hour", F.col("seats").cast("int"))


def seats_by_code(seats: DataFrame) -> DataFrame:
    """One row per aircraft code with the sum of its rows' seats (null when none is known).

    A flight matching several seat rows counts each of them, exactly as the
    row-level join does, but the join against this table never duplicates
    flights, so other per-flight aggregates can share the same pass.
    """
    return seats.where(F.col("iata_code").isNotNull()).groupBy("iata_code").agg(
        F.sum("seats").cast("long").alias("code_seats"))


def _arrivals_with_code_seats(landed: DataFrame, seats: DataFrame) -> DataFrame:
    arrivals = flight_arrivals(landed).where(F.col("date_hour").isNotNull())
    dim = seats_by_code(seats)
    joined = arrivals.join(dim, arrivals["plane_type"] == dim["iata_code"], "left")
    return joined.drop("iata_code")


def hourly_passengers(landed: DataFrame, seats: DataFrame) -> DataFrame:
    """Seats of arriving aircraft per arrival hour: ``date_hour, nb_passenger``.

    Flights without an arrival time are left out; the sum is null when no
    aircraft of the hour has a known seat count.
    """
    return _arrivals_with_code_seats(landed, seats).groupBy("date_hour").agg(
        F.sum("code_seats").cast("long").alias("nb_passenger"))


def _codes(sep: str) -> Column:
    code = F.concat(F.col("carrier_code"), F.col("flight_number"))
    return F.array_join(F.sort_array(F.collect_list(code)), sep)


def hourly_flight_codes(landed: DataFrame, sep: str = "|") -> DataFrame:
    """Codes (carrier followed by number) of flights arriving per hour, sorted and joined by ``sep``.

    Repeats are kept; an hour whose flights all lack a code gets ''.
    """
    arrivals = flight_arrivals(landed).where(F.col("date_hour").isNotNull())
    return arrivals.groupBy("date_hour").agg(_codes(sep).alias("flight_codes"))


def hourly_flight_summary(landed: DataFrame, seats: DataFrame, sep: str = "|") -> DataFrame:
    """Passengers and flight codes per arrival hour in one pass: ``date_hour, nb_passenger, flight_codes``."""
    return _arrivals_with_code_seats(landed, seats).groupBy("date_hour").agg(
        F.sum("code_seats").cast("long").alias("nb_passenger"), _codes(sep).alias("flight_codes"))


def _blank_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def _zero_to_null(c: Column) -> Column:
    return F.when(c == F.lit(0), F.lit(None)).otherwise(c)


def flight_extract(landed: DataFrame, status: str = "L") -> DataFrame:
    """Landed flights for analysis, one row per status element with the given status.

    Columns: carrier_code, flight_number, departure_airport, departure_time,
    arrival_time, duration, arrival_terminal, airplane.  Times are cut to the
    minute; duration is block minutes, else air minutes (0 counts as
    missing); the aircraft is the actual one, else the scheduled one
    (empty text counts as missing).
    """
    f = F.col("f")
    statuses = flight_statuses(landed).where(f["status"] == F.lit(status))
    return flight_extract_columns(statuses)


def flight_extract_columns(statuses: DataFrame) -> DataFrame:
    """The extract's columns from a DataFrame with a status struct column ``f``."""
    f = F.col("f")
    return statuses.select(
        f["carrierFsCode"].alias("carrier_code"),
        f["flightNumber"].alias("flight_number"),
        f["departureAirportFsCode"].alias("departure_airport"),
        minute_key(departure_time(f)).alias("departure_time"),
        minute_key(arrival_time(f)).alias("arrival_time"),
        F.coalesce(_zero_to_null(f["flightDurations"]["scheduledBlockMinutes"]),
                   _zero_to_null(f["flightDurations"]["scheduledAirMinutes"])).cast("int").alias("duration"),
        _blank_to_null(f["airportResources"]["arrivalTerminal"]).alias("arrival_terminal"),
        F.coalesce(_blank_to_null(f["flightEquipment"]["actualEquipmentIataCode"]),
                   _blank_to_null(f["flightEquipment"]["scheduledEquipmentIataCode"])).alias("airplane"),
    )


def flight_time_fallbacks(landed: DataFrame) -> DataFrame:
    """How often each source supplies arrival and departure times: ``kind, source, flights``."""
    f = F.col("f")
    ot = f["operationalTimes"]

    def first_source(pairs):
        expr = F.lit("none")
        for label, col in reversed(pairs):
            expr = F.when(col.isNotNull(), F.lit(label)).otherwise(expr)
        return expr

    arrival = first_source([(label, ot[name]["dateLocal"]) for label, name in ARRIVAL_SOURCES])
    departure = first_source([("estimated_gate", ot["estimatedGateDeparture"]["dateLocal"]),
                              ("departure_date", f["departureDate"]["dateLocal"]),
                              ("published", ot["publishedDeparture"]["dateLocal"])])
    per_flight = flight_statuses(landed).select(
        F.explode(F.array(
            F.struct(F.lit("arrival").alias("kind"), arrival.alias("source")),
            F.struct(F.lit("departure").alias("kind"), departure.alias("source")),
        )).alias("k"))
    return per_flight.groupBy(F.col("k.kind").alias("kind"), F.col("k.source").alias("source")).agg(
        F.count(F.lit(1)).cast("long").alias("flights"))


def flights_without_arrival(landed: DataFrame) -> DataFrame:
    """Flight statuses with no gate, runway or published arrival time, for quarantine."""
    f = F.col("f")
    return flight_statuses(landed).where(arrival_time(f).isNull()).select(
        "file_name",
        f["carrierFsCode"].alias("carrier_code"),
        f["flightNumber"].alias("flight_number"),
        f["status"].alias("status"),
        f["flightEquipment"]["scheduledEquipmentIataCode"].alias("plane_type"),
    )


def top_departure_airports(landed: DataFrame, k: int = 10, status: str = "L") -> DataFrame:
    """The ``k`` departure airports sending the most flights with ``status``: rank, departure_airport, arrivals.

    Ties are ordered by airport code.  ``orderBy(...).limit(k)`` is planned as
    a per-partition top-k followed by a merge, so no task sorts everything.
    """
    f = F.col("f")
    counts = (flight_statuses(landed).where(f["status"] == F.lit(status))
              .select(f["departureAirportFsCode"].alias("departure_airport"))
              .where(F.col("departure_airport").isNotNull())
              .groupBy("departure_airport").agg(F.count(F.lit(1)).cast("long").alias("arrivals")))
    return ranked_top(counts, [F.col("arrivals").desc(), F.col("departure_airport").asc()], k,
                      ["departure_airport", "arrivals"])


def ranked_top(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank`` column.

    The limit runs first (a distributed top-k); the numbering then runs on at
    most ``k`` rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def unknown_aircraft_codes(landed: DataFrame, seats: DataFrame) -> DataFrame:
    """Scheduled aircraft codes with no seat row: ``plane_type, flights, hours``."""
    arrivals = flight_arrivals(landed).where(
        F.col("plane_type").isNotNull() & (F.col("plane_type") != F.lit("")))
    codes = seats.select(F.col("iata_code").alias("plane_type")).where(F.col("plane_type").isNotNull()).distinct()
    unknown = arrivals.join(codes, "plane_type", "left_anti")
    return unknown.groupBy("plane_type").agg(
        F.count(F.lit(1)).cast("long").alias("flights"),
        F.count_distinct("date_hour").cast("long").alias("hours"),
    )
