"""Approximate per-group statistics with bounded error, as one aggregate each.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) both merge partial sketches across tasks, so a hot group
costs one small sketch per task instead of a sort of all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgecast.functions.columns import in_box
from surgecast.operators.rain import rain_documents
from surgecast.operators.taxi import _epoch_seconds, sightings_per_snapshot, taxi_documents
from surgecast.functions.columns import local_wall_clock
from surgecast.settings import AIRPORT_BOX, Box

# Relative standard deviation of the distinct-count sketch: 1 %, so the 5 %
# error allowed per hour is five standard deviations away.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_hourly_distinct_points(landed: DataFrame, box: Box = AIRPORT_BOX, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct in-box (lon, lat) pairs per hour: ``date_hour, distinct_points``."""
    docs = taxi_documents(landed).where(F.col("head").isNotNull())
    pts = docs.select("date_hour", F.explode(F.filter(F.col("head")["geometry"]["coordinates"],
                                                      lambda p: in_box(F.get(p, 0), F.get(p, 1), box))).alias("p"))
    return pts.groupBy("date_hour").agg(
        F.approx_count_distinct(F.struct(F.get("p", 0), F.get("p", 1)), rsd).cast("double").alias("distinct_points"))


def approx_daily_supply_quantiles(landed: DataFrame, box: Box = AIRPORT_BOX,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per feed date: snapshots, and the median and 90th percentile of in-box sightings per snapshot."""
    per_doc = sightings_per_snapshot(landed, box)
    q = F.percentile_approx("in_box", [0.5, 0.9], accuracy)
    agg = per_doc.groupBy(F.substring("feed_timestamp", 1, 10).alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("snapshots"), q.alias("q"))
    return agg.select("date", "snapshots", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))


def feed_lags(taxi: DataFrame, rain: DataFrame) -> DataFrame:
    """Seconds between poll time and each usable snapshot's own timestamp: ``feed, polled_at, lag_s``."""
    t = taxi_documents(taxi, with_points=False).where(F.col("head").isNotNull() & F.col("polled_at").isNotNull()) \
        .select(F.lit("taxi").alias("feed"), "polled_at", F.col("head")["properties"]["timestamp"].alias("ts"))
    r = rain_documents(rain).where(F.col("head").isNotNull() & F.col("polled_at").isNotNull()) \
        .select(F.lit("rain").alias("feed"), "polled_at", F.col("timestamp").alias("ts"))
    both = t.unionByName(r)
    lag = (_epoch_seconds("polled_at") - _epoch_seconds(local_wall_clock("ts"))).cast("double")
    return both.select("feed", "polled_at", lag.alias("lag_s"))


def approx_feed_lag_quantiles(taxi: DataFrame, rain: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (feed, poll date): files and the 50th and 95th percentile of the feed's lag in seconds."""
    lags = feed_lags(taxi, rain)
    q = F.percentile_approx("lag_s", [0.5, 0.95], accuracy)
    agg = lags.groupBy("feed", F.to_date("polled_at").cast("string").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("files"), q.alias("q"))
    return agg.select("feed", "date", "files", F.col("q")[0].cast("double").alias("p50_lag_s"),
                      F.col("q")[1].cast("double").alias("p95_lag_s"))
