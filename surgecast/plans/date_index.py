"""Landed documents kept by the date of their own records, with an index of all dates that each file holds.

A file's name and poll time don't tell which dates its records belong to: a snapshot polled just after midnight can still
carry the day before, and a cached one any earlier day. The store therefore keeps each document in a folder for the
first date among its records, and the index lists every date of every file. Pricing a date again opens only the folders
that the index names for it. Files without records hold no date and are left out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import date_of_hour, hour_key
from surgecast.operators.flights import arrival_time
from surgecast.plans.pricing import hourly_surcharge
from surgecast.sources.landed import parse_documents, rain_head, taxi_head
from surgecast.sources.landing import FILES_PER_DATE, run_name

LANDED = "file_name string, polled_at timestamp_ntz, landed_at timestamp_ntz, content string"
DATES = "array<struct<date: string, records: bigint, first_hour: string, last_hour: string>>"
INDEX = "feed string, date string, file_name string, landed_at timestamp_ntz, deliveries bigint, records bigint, first_hour string, last_hour string, folder string"


def record_hours(feed: str) -> Column:
    """The hour of each record of a parsed document ``doc``; null for a record without one."""
    if feed == "flight":
        return F.transform(F.col("doc")["flightStatuses"], lambda f: hour_key(arrival_time(f)))
    head = taxi_head() if feed == "taxi" else rain_head()
    records = head["geometry"]["coordinates"] if feed == "taxi" else head["readings"]
    stamp = head["properties"]["timestamp"] if feed == "taxi" else head["timestamp"]
    return F.array_repeat(hour_key(stamp), F.greatest(F.coalesce(F.size(records), F.lit(0)), F.lit(0)))


def held_dates(landed: DataFrame, feed: str) -> DataFrame:
    """Usable deliveries of a feed that hold a record with an hour, and for each date the number and span of its records."""
    docs = parse_documents(landed, feed, keep=("file_name", "polled_at", "landed_at", "content"))
    hours = docs.select(F.lit(feed).alias("feed"), "file_name", "polled_at", "landed_at", "content", F.array_compact(record_hours(feed)).alias("hours"))

    def of_date(date: Column) -> Column:
        own = F.filter("hours", lambda h: date_of_hour(h) == date)
        return F.struct(date.alias("date"), F.size(own).cast("long").alias("records"), F.array_min(own).alias("first_hour"), F.array_max(own).alias("last_hour"))

    dates = F.transform(F.array_sort(F.array_distinct(F.transform("hours", lambda h: date_of_hour(h)))), of_date)
    return hours.where(F.size("hours") > 0).withColumn("dates", dates.cast(DATES)).drop("hours")


def add_deliveries(store: str, taxi: DataFrame, flights: DataFrame, rain: DataFrame, run: str | None = None) -> None:
    """Add newly landed rows to the store and its index; what is there already isn't read.

    ``run`` names the run's own files. It defaults to a digest of the deliveries, so a run that is repeated after a stop
    replaces what it had written.
    """
    spark = taxi.sparkSession
    feeds = {"taxi": taxi, "flight": flights, "rain": rain}
    run = run or "-".join(run_name(landed) for landed in feeds.values())
    parts = [held_dates(landed, feed) for feed, landed in feeds.items()]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("folder", F.get("dates", F.lit(0))["date"])
    spread = F.pmod(F.xxhash64("file_name", "landed_at"), F.lit(FILES_PER_DATE))
    write = lambda frame, by, name: frame.withColumn("run", F.lit(f"r{run}")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "run").parquet(f"{store}/{name}")
    write(rows.repartition("feed", "folder", spread), ("feed", "folder"), "documents")
    # The dates are stored beside the documents, so the index doesn't parse them again.
    stored = spark.read.schema(f"file_name string, landed_at timestamp_ntz, dates {DATES}, feed string, folder string, run string").parquet(f"{store}/documents")
    dates = stored.where(F.col("run") == f"r{run}").select("feed", "folder", "file_name", "landed_at", F.inline("dates"))
    write(dates.groupBy("feed", "date", "file_name", "landed_at", "folder").agg(
        F.count("*").alias("deliveries"), F.sum("records").alias("records"), F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour")), (), "index")


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """One row per feed, date, file_name, landed_at and folder; empty before the first run."""
    try:
        entries = spark.read.schema(INDEX).parquet(f"{store}/index")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INDEX)
    return entries.groupBy("feed", "date", "file_name", "landed_at", "folder").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("records").alias("records"), F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"))


def landed_date_index(spark: SparkSession, store: str) -> DataFrame:
    """The dates that each landed file holds: feed, date, file_name, landed_at, deliveries, records, first_hour, last_hour.

    ``deliveries`` counts the rows with that name and landing time, ``records`` their records of the date.
    """
    keys = ["feed", "date", "file_name", "landed_at"]
    return read_index(spark, store).groupBy(*keys).agg(
        F.sum("deliveries").alias("deliveries"), F.sum("records").alias("records"), F.min("first_hour").alias("first_hour"), F.max("last_hour").alias("last_hour"))


def deliveries_for(spark: SparkSession, store: str, feed: str, from_date: str, to_date: str) -> DataFrame:
    """The stored deliveries of a feed with records of these dates; only the folders that the index names are read."""
    listed = read_index(spark, store).where((F.col("feed") == feed) & F.col("date").between(from_date, to_date))
    folders = [r[0] for r in listed.select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], LANDED)
    documents = spark.read.schema(f"{LANDED}, feed string, folder string").parquet(f"{store}/documents")
    own = documents.where((F.col("feed") == feed) & F.col("folder").isin(folders))
    return own.join(listed.select("file_name", "landed_at").distinct(), ["file_name", "landed_at"], "left_semi").select("file_name", "polled_at", "landed_at", "content")


def surcharge_for_dates(spark: SparkSession, store: str, seats: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """The hourly surcharge of the dates from ``from_date`` to ``to_date``, from the files that the index lists for them."""
    taxi, flights, rain = (deliveries_for(spark, store, feed, from_date, to_date) for feed in ("taxi", "flight", "rain"))
    return hourly_surcharge(taxi, flights, rain, seats, dates=(from_date, to_date))
