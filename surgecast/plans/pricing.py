"""The hourly surcharge and its variants.

    taxi snapshots  -> in-box sightings per hour ----------------+
    flight statuses -> arrival hour -> seats -> sum per hour ---+-> inner join on the hour
    rain snapshots  -> selected stations -> wet count per hour -+
    surcharge = (passengers div taxis) * (1 + rain_effect div 4)

Each feed is aggregated to one row per hour before the join, so the join
inputs are tiny (at most 24 rows per day and feed) whatever the feed volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import date_of_hour, surcharge, surcharge_fractional
from surgecast.operators.flights import hourly_passengers
from surgecast.operators.rain import hourly_rain_effect, hourly_wet_stations
from surgecast.operators.taxi import hourly_taxi_supply
from surgecast.settings import AIRPORT_BOX, RAIN_DIVISOR, RAIN_STATIONS, Box

SURCHARGE_COLUMNS = ["date_hour", "nb_taxi", "nb_passenger", "rain_effect", "surcharge"]


def align_hourly(passengers: DataFrame, rain: DataFrame, taxis: DataFrame) -> DataFrame:
    """Inner join of the three hourly tables on ``date_hour``; an hour missing from any feed disappears."""
    return passengers.join(rain, "date_hour").join(taxis, "date_hour")


def _restrict(df: DataFrame, dates: tuple[str, str] | None) -> DataFrame:
    if dates is None:
        return df
    lo, hi = dates
    d = date_of_hour("date_hour")
    return df.where((d >= F.lit(lo)) & (d <= F.lit(hi)))


def hourly_surcharge(taxi: DataFrame, flights: DataFrame, rain: DataFrame, seats: DataFrame,
                     box: Box = AIRPORT_BOX, stations=RAIN_STATIONS, divisor: int = RAIN_DIVISOR,
                     dates: tuple[str, str] | None = None) -> DataFrame:
    """The service's result: ``date_hour, nb_taxi, nb_passenger, rain_effect, surcharge``.

    ``taxi``, ``flights`` and ``rain`` are landed-file tables; ``seats`` is the
    typed seat table.  ``dates`` (inclusive ``yyyy-MM-dd`` bounds) restricts
    every feed to those dates right after parsing, before any shuffle.  The
    surcharge is null when no aircraft of the hour has a known seat count.
    """
    taxis = _restrict(hourly_taxi_supply(taxi, box), dates)
    passengers = _restrict(hourly_passengers(flights, seats), dates)
    wet = _restrict(hourly_rain_effect(rain, stations), dates)
    joined = align_hourly(passengers, wet, taxis)
    return joined.select(
        "date_hour", "nb_taxi", "nb_passenger", "rain_effect",
        surcharge("nb_taxi", "nb_passenger", "rain_effect", divisor).alias("surcharge"),
    )


def hourly_surcharge_fractional(taxi: DataFrame, flights: DataFrame, rain: DataFrame, seats: DataFrame,
                                box: Box = AIRPORT_BOX, stations=RAIN_STATIONS,
                                divisor: int = RAIN_DIVISOR) -> DataFrame:
    """Variant on the dashboard's 0-to-4 rain scale, in real arithmetic rounded to 2 decimals.

    Columns: date_hour, nb_taxi, nb_passenger, wet_stations, surcharge (double).
    """
    taxis = hourly_taxi_supply(taxi, box)
    passengers = hourly_passengers(flights, seats)
    wet = hourly_wet_stations(rain, stations)
    joined = align_hourly(passengers, wet, taxis)
    return joined.select(
        "date_hour", "nb_taxi", "nb_passenger", "wet_stations",
        surcharge_fractional("nb_taxi", "nb_passenger", "wet_stations", divisor).alias("surcharge"),
    )
