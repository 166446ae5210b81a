"""Reports over the hourly surcharge and the hourly feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import (
    count_in_box,
    date_of_hour,
    hour_key_to_timestamp,
    is_selected_station,
    timestamp_to_hour_key,
)
from surgecast.operators.flights import flight_arrivals, ranked_top
from surgecast.operators.rain import rain_documents
from surgecast.operators.taxi import taxi_documents
from surgecast.settings import AIRPORT_BOX, RAIN_STATIONS, Box


def surcharge_preview(hourly: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest hours of the surcharge table (a distributed top-n, not a full sort)."""
    return hourly.orderBy("date_hour").limit(n)


def surcharge_peak_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Hours with the highest non-null surcharge, ties by hour: rank, date_hour, surcharge, nb_taxi, nb_passenger."""
    priced = hourly.where(F.col("surcharge").isNotNull())
    return ranked_top(priced, [F.col("surcharge").desc(), F.col("date_hour").asc()], k,
                      ["date_hour", "surcharge", "nb_taxi", "nb_passenger"])


def daily_surcharge_summary(hourly: DataFrame) -> DataFrame:
    """Per date: hours, priced hours, sightings, passengers and the surcharge range and mean."""
    return hourly.groupBy(date_of_hour("date_hour").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.count("surcharge").cast("long").alias("priced_hours"),
        F.sum("nb_taxi").cast("long").alias("sightings"),
        F.sum("nb_passenger").cast("long").alias("passengers"),
        F.min("surcharge").cast("long").alias("min_surcharge"),
        F.max("surcharge").cast("long").alias("max_surcharge"),
        F.avg("surcharge").cast("double").alias("avg_surcharge"),
    )


def rolling_taxi_supply(hourly_supply: DataFrame, hours: int = 3) -> DataFrame:
    """Trailing sum of nb_taxi over the clock hours [h - hours + 1, h] for each input hour.

    Columns: date_hour, nb_taxi, trailing_3h (for the default width), hours_present.
    Each hour contributes to itself and the next ``hours - 1`` clock hours;
    summing the contributions per target hour is one shuffle aggregate, with
    no window over the whole series.  Only hours present in the input are kept.
    """
    ts = hour_key_to_timestamp("date_hour")
    spread = hourly_supply.select(
        "nb_taxi",
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k"),
        ts.alias("ts"),
    ).select(
        timestamp_to_hour_key(F.col("ts") + F.make_dt_interval(hours=F.col("k"))).alias("date_hour"),
        "nb_taxi", "k",
    )
    agg = spread.groupBy("date_hour").agg(
        F.sum("nb_taxi").cast("long").alias("trailing"),
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        F.max(F.when(F.col("k") == 0, F.col("nb_taxi"))).cast("long").alias("nb_taxi"),
        F.max((F.col("k") == 0).cast("int")).alias("_self"),
    )
    return agg.where(F.col("_self") == 1).select(
        "date_hour", "nb_taxi", F.col("trailing").alias(f"trailing_{hours}h"), "hours_present")


def hourly_feed_coverage(taxi: DataFrame, flights: DataFrame, rain: DataFrame,
                         box: Box = AIRPORT_BOX, stations=RAIN_STATIONS) -> DataFrame:
    """For every hour any feed mentions: what each feed delivered and whether the hour is priced.

    Columns: date_hour, taxi_files, in_box, flights, rain_files, station_readings, in_result.
    """
    t = (taxi_documents(taxi).where(F.col("head").isNotNull() & F.col("date_hour").isNotNull())
         .select("date_hour", count_in_box(F.col("head")["geometry"]["coordinates"], box).alias("n"))
         .groupBy("date_hour").agg(F.count(F.lit(1)).cast("long").alias("taxi_files"),
                                   F.sum("n").cast("long").alias("in_box")))
    f = (flight_arrivals(flights).where(F.col("date_hour").isNotNull())
         .groupBy("date_hour").agg(F.count(F.lit(1)).cast("long").alias("flights")))
    kept = F.filter(F.col("head")["readings"], lambda r: is_selected_station(r["station_id"], stations))
    r = (rain_documents(rain).where(F.col("head").isNotNull() & F.col("date_hour").isNotNull())
         .select("date_hour", F.coalesce(F.size(kept), F.lit(0)).alias("n"))
         .groupBy("date_hour").agg(F.count(F.lit(1)).cast("long").alias("rain_files"),
                                   F.sum("n").cast("long").alias("station_readings")))
    joined = t.join(f, "date_hour", "full_outer").join(r, "date_hour", "full_outer")
    zero = F.lit(0).cast("long")
    cols = {c: F.coalesce(F.col(c), zero) for c in ["taxi_files", "in_box", "flights", "rain_files", "station_readings"]}
    return joined.select(
        "date_hour", *[v.alias(k) for k, v in cols.items()],
        ((cols["in_box"] > 0) & (cols["flights"] > 0) & (cols["station_readings"] > 0)).alias("in_result"),
    )
