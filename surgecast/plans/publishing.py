"""Several outputs of one run that become current together.

A run writes its outputs into a folder of its own. The report on them is then committed as the next version of a small
stored table, and this one commit makes the whole set current. A run that stops before leaves the earlier set in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.plans.incremental import commit_version, read_current

REPORT = "output string, date string, rows bigint, total bigint"


def by_date(name: str, rows: DataFrame, date: Column, total: str | None) -> DataFrame:
    """Number of rows and sum of a column for each date of an output; a missing date is a group too."""
    added = F.sum(F.col(total).cast("long")) if total else F.lit(None).cast("long")
    return rows.groupBy(date.cast("string").alias("date")).agg(F.count("*").alias("rows"), added.alias("total")).select(F.lit(name).alias("output"), "date", "rows", "total")


def publish(spark: SparkSession, store: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Let ``write`` put a run's outputs into a new folder and make them current by committing the report it returns."""
    folder = f"{store}/runs/{uuid.uuid4().hex}"
    commit_version(spark, store, write(folder).withColumn("folder", F.lit(folder)), None)
    return current_report(spark, store)


def current_report(spark: SparkSession, store: str) -> DataFrame:
    """Output, date, rows and total of what is current; no rows before the first run."""
    return read_current(spark, store, f"{REPORT}, folder string").select("output", "date", "rows", "total")


def current_folder(spark: SparkSession, store: str) -> str | None:
    """The folder with the current outputs; None before the first run or if it had no rows at all."""
    row = read_current(spark, store, f"{REPORT}, folder string").first()
    return row["folder"] if row else None
