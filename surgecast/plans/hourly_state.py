"""Hourly totals of the three feeds, which newly landed files only add to.

Everything the surcharge needs of an hour is a sum over deliveries. Keeping these sums, split by the date on which the
deliveries landed, is therefore enough to price an hour again when late files arrive, without reading old files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.columns import count_in_box, hour_key, surcharge
from surgecast.operators.flights import arrival_time, flight_statuses, seats_by_code
from surgecast.operators.rain import rain_per_snapshot
from surgecast.operators.taxi import taxi_documents
from surgecast.plans.pricing import SURCHARGE_COLUMNS
from surgecast.settings import AIRPORT_BOX, RAIN_DIVISOR, RAIN_STATIONS, Box

TOTALS = ["nb_taxi", "flights", "nb_passenger", "readings", "rain_effect"]
STATE_SCHEMA = "date_hour string, landed_on string, " + ", ".join(f"{c} bigint" for c in TOTALS)


def hourly_contributions(taxi: DataFrame, flights: DataFrame, rain: DataFrame, seats: DataFrame,
                         box: Box = AIRPORT_BOX, stations=RAIN_STATIONS) -> DataFrame:
    """What each delivery adds to its hour: date_hour, landed_on and the totals' columns.

    Seats are null for flights whose aircraft has no known seat count, so that an hour without any stays null.
    """
    def parts(rows: DataFrame, **own: Column) -> DataFrame:
        missing = {"nb_passenger": F.lit(None)}
        return rows.select("date_hour", F.to_date("landed_at").cast("string").alias("landed_on"),
                           *[own.get(c, missing.get(c, F.lit(0))).cast("long").alias(c) for c in TOTALS])

    heads = taxi_documents(taxi).where(F.col("head").isNotNull())
    statuses = flight_statuses(flights).withColumn("date_hour", hour_key(arrival_time(F.col("f"))))
    known = seats_by_code(seats)
    arrivals = statuses.join(known, F.col("f")["flightEquipment"]["scheduledEquipmentIataCode"] == known["iata_code"], "left")
    every = parts(heads, nb_taxi=count_in_box(F.col("head")["geometry"]["coordinates"], box)) \
        .unionByName(parts(arrivals, flights=F.lit(1), nb_passenger=F.col("code_seats"))) \
        .unionByName(parts(rain_per_snapshot(rain, stations), readings=F.col("kept"), rain_effect=F.col("wet")))
    return every.where(F.col("date_hour").isNotNull())


def add_up(rows: DataFrame, *keys: str) -> DataFrame:
    """The totals per key; keys to which no delivery adds anything are left out."""
    totals = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTALS])
    return totals.where(F.col("nb_taxi") + F.col("flights") + F.col("readings") > 0)


def in_all_feeds() -> Column:
    """Whether an hour has sightings, flights and rain readings, and so a price."""
    return (F.col("nb_taxi") > 0) & (F.col("flights") > 0) & (F.col("readings") > 0)


def surcharge_from_totals(totals: DataFrame, divisor: int = RAIN_DIVISOR) -> DataFrame:
    """The hourly surcharge from one row of totals per hour."""
    return totals.where(in_all_feeds()).withColumn(
        "surcharge", surcharge("nb_taxi", "nb_passenger", "rain_effect", divisor)).select(*SURCHARGE_COLUMNS)


def surcharge_restatements(state: DataFrame, divisor: int = RAIN_DIVISOR) -> DataFrame:
    """Every version of each hour's surcharge, by the landing date at whose end it became known.

    Columns: date_hour, version, known_on, nb_taxi, nb_passenger, rain_effect, surcharge, is_latest. ``state`` has one
    row per hour and landing date. A date on which deliveries changed no value of the hour gives no version.
    """
    by_date = Window.partitionBy("date_hour").orderBy("landed_on")
    known = state.select("date_hour", "landed_on", *[F.sum(c).over(by_date).alias(c) for c in TOTALS]).where(in_all_feeds())
    same = F.lag("landed_on").over(by_date).isNotNull()
    for c in ("nb_taxi", "nb_passenger", "rain_effect"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_date))
    changed = known.withColumn("same", same).where("not same")
    return changed.select(
        "date_hour", F.row_number().over(by_date).alias("version"), F.col("landed_on").alias("known_on"), "nb_taxi", "nb_passenger", "rain_effect",
        surcharge("nb_taxi", "nb_passenger", "rain_effect", divisor).alias("surcharge"), F.lead("landed_on").over(by_date).isNull().alias("is_latest"))
