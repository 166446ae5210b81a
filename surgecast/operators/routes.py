"""Delivery route plans: visits, fleet, ordered stops, stop details and the plan report.

A plan row holds the planning input (visits keyed by postal code, drivers
keyed by name) and the solution (an ordered stop list per driver).  Maps are
exploded with Spark's generators, so every plan is processed independently
and in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPOT = "depot"


def route_visits(plans: DataFrame) -> DataFrame:
    """One row per visit: plan_id, visit_id, address, start, end, duration, load."""
    v = plans.select("plan_id", F.explode(F.col("data")["visits"]).alias("visit_id", "v"))
    return v.select("plan_id", "visit_id", F.col("v")["location"]["name"].alias("address"),
                    F.col("v")["start"].alias("start"), F.col("v")["end"].alias("end"),
                    F.col("v")["duration"].cast("int").alias("duration"), F.col("v")["load"].cast("int").alias("load"))


def route_fleet(plans: DataFrame) -> DataFrame:
    """One row per driver: plan_id, driver, start location id and name, shift start and end, capacity."""
    d = plans.select("plan_id", F.explode(F.col("data")["fleet"]).alias("driver", "d"))
    return d.select("plan_id", "driver",
                    F.col("d")["start_location"]["id"].alias("start_location_id"),
                    F.col("d")["start_location"]["name"].alias("start_location_name"),
                    F.col("d")["shift_start"].alias("shift_start"), F.col("d")["shift_end"].alias("shift_end"),
                    F.col("d")["capacity"].cast("int").alias("capacity"))


def route_stops(plans: DataFrame) -> DataFrame:
    """One row per driver and stop in route order: plan_id, driver, stop_no (1-based) and stop fields."""
    drivers = plans.select("plan_id", F.explode(F.col("solution")).alias("driver", "stops"))
    stops = drivers.select("plan_id", "driver", F.posexplode(F.col("stops")).alias("pos", "s"))
    return stops.select("plan_id", "driver", (F.col("pos") + 1).cast("int").alias("stop_no"),
                        F.col("s")["location_id"].alias("location_id"),
                        F.col("s")["location_name"].alias("location_name"),
                        F.col("s")["arrival_time"].alias("arrival_time"),
                        F.col("s")["finish_time"].alias("finish_time"))


def _stops_with_visits(plans: DataFrame) -> F.Column:
    """The solution with each stop's number and visit; no visit for stop 1, the depot and unknown ids.

    Visits are looked up in the plan's own map, so no plan's stops ever leave its row.
    """
    def detailed(stop: F.Column, i: F.Column) -> F.Column:
        visit = F.try_element_at(plans["data"]["visits"], stop["location_id"])
        return F.struct((i + 1).alias("stop_no"), stop.alias("stop"), F.when((i > 0) & (stop["location_id"] != DEPOT), visit).alias("visit"))

    return F.transform_values(plans["solution"], lambda _, stops: F.transform(stops, detailed))


def route_stop_details(plans: DataFrame) -> DataFrame:
    """Stops with the visit's window, duration and load (blank for stop 1, the depot and unknown visits)."""
    drivers = plans.select("plan_id", F.explode(_stops_with_visits(plans)).alias("driver", "stops"))
    stops = drivers.select("plan_id", "driver", F.inline("stops"))
    return stops.select("plan_id", "driver", "stop_no", "stop.location_id", "stop.location_name", "stop.arrival_time", "stop.finish_time",
                        F.col("visit")["start"].alias("earliest"), F.col("visit")["end"].alias("latest"),
                        F.col("visit")["duration"].cast("int").alias("duration"), F.col("visit")["load"].cast("int").alias("load"))


def route_plan_check(plans: DataFrame) -> DataFrame:
    """One row per limit that a plan breaks: plan_id, driver, kind, stop_no, location_id, allowed, actual.

    ``early`` and ``late`` stops miss their visit's window, ``shift`` stops end after the driver's shift, depots too. For
    ``overload`` the loads of all the driver's stops exceed the capacity; it has no stop. Times compare as HH:mm text, and
    a missing value breaks nothing. Everything is checked inside the plan's row, without a shuffle.
    """
    drivers = plans.select("plan_id", F.col("data")["fleet"].alias("fleet"), F.explode(_stops_with_visits(plans)).alias("driver", "stops"))
    own = drivers.select("plan_id", "driver", F.coalesce("stops", F.array()).alias("stops"), F.try_element_at("fleet", "driver").alias("own"))

    def breach(kind: str, broken: F.Column, allowed: F.Column, actual: F.Column, stop: F.Column | None = None) -> F.Column:
        number, place = (stop["stop_no"], stop["stop"]["location_id"]) if stop is not None else (F.lit(None).cast("int"), F.lit(None).cast("string"))
        return F.when(broken, F.struct(F.lit(kind).alias("kind"), number.alias("stop_no"), place.alias("location_id"),
                                       allowed.cast("string").alias("allowed"), actual.cast("string").alias("actual")))

    def of_stop(s: F.Column) -> F.Column:
        arrival, finish, visit, end = s["stop"]["arrival_time"], s["stop"]["finish_time"], s["visit"], F.col("own")["shift_end"]
        return F.array(breach("early", arrival < visit["start"], visit["start"], arrival, s), breach("late", arrival > visit["end"], visit["end"], arrival, s),
                       breach("shift", finish > end, end, finish, s))

    load = F.aggregate("stops", F.lit(0).cast("long"), lambda total, s: total + F.coalesce(s["visit"]["load"], F.lit(0)))
    capacity = F.col("own")["capacity"]
    broken = F.concat(F.flatten(F.transform("stops", of_stop)), F.array(breach("overload", load > capacity, capacity, load)))
    return own.select("plan_id", "driver", F.inline(F.array_compact(broken)))


def _total_deliveries() -> F.Column:
    per_driver = F.transform(F.map_values(F.col("solution")),
                             lambda stops: F.when(stops.isNull(), F.lit(0)).otherwise(F.size(stops) - F.lit(2)))
    total = F.aggregate(per_driver, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))
    return F.coalesce(total, F.lit(0).cast("long"))


def route_delivery_totals(plans: DataFrame) -> DataFrame:
    """Per plan, the sum over drivers of (stops − 2); a null list adds nothing, no floor at zero."""
    return plans.select("plan_id", _total_deliveries().alias("total_deliveries"))


def route_report(plans: DataFrame) -> DataFrame:
    """Per plan: visits, drivers, routed drivers, deliveries, unassigned visits and unknown stops.

    Every count is computed inside the plan row with array and map
    functions, so the report needs no shuffle at all.
    """
    visit_keys = F.coalesce(F.map_keys(F.col("data")["visits"]), F.array().cast("array<string>"))
    stop_ids = F.coalesce(
        F.flatten(F.transform(F.map_values(F.col("solution")),
                              lambda stops: F.coalesce(F.transform(stops, lambda s: s["location_id"]),
                                                       F.array().cast("array<string>")))),
        F.array().cast("array<string>"))
    # Visit keys are unique, so the set difference counts unassigned visits.
    unassigned = F.size(F.array_except(visit_keys, stop_ids))
    all_stops = F.coalesce(F.flatten(F.transform(
        F.map_values(F.col("solution")),
        lambda stops: F.coalesce(stops, F.array().cast(
            "array<struct<location_id:string,location_name:string,arrival_time:string,finish_time:string>>")))),
        F.array().cast("array<struct<location_id:string,location_name:string,arrival_time:string,finish_time:string>>"))
    unknown = F.size(F.filter(all_stops, lambda s: s["location_id"].isNull() | (
        (s["location_id"] != F.lit(DEPOT)) & ~F.array_contains(visit_keys, s["location_id"]))))
    return plans.select(
        "plan_id", "plan_date",
        F.coalesce(F.size(F.col("data")["visits"]), F.lit(0)).cast("long").alias("visits"),
        F.coalesce(F.size(F.col("data")["fleet"]), F.lit(0)).cast("long").alias("drivers"),
        F.coalesce(F.size(F.col("solution")), F.lit(0)).cast("long").alias("routed_drivers"),
        _total_deliveries().alias("total_deliveries"),
        unassigned.cast("long").alias("unassigned_visits"),
        unknown.cast("long").alias("unknown_stops"),
    )


def write_route_report(plans: DataFrame, path: str) -> DataFrame:
    """Write the visit, fleet and stop-detail tables of every plan under ``path`` and return the report."""
    route_visits(plans).write.parquet(f"{path}/visits")
    route_fleet(plans).write.parquet(f"{path}/fleet")
    route_stop_details(plans).write.parquet(f"{path}/stop_details")
    return route_report(plans)
