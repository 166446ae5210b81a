"""Batch reads of raw landing folders and of the result files.

A landing folder holds one delivered file per poll, named after the poll
time; non-JSON files (logs, CSV extracts) may sit next to them.  These
readers turn such a folder into the landed-file shape every job takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import base_name


def scan_landing_folder(spark: SparkSession, path: str, folder: str, glob: str | None = None,
                        poll_format: str = "yyyyMMdd_HHmmss") -> DataFrame:
    """Every file of a landing folder as one landed-file row (file_name, polled_at, landed_at, content).

    Each file is read whole (``wholetext``), so an indented multi-line
    document stays one row.  ``glob`` (such as ``*.json``) keeps only
    matching names; by default every file is returned so checks can report
    the others.  The poll time comes from the name, the landing time from
    the file's modification time.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # ``wholetext`` must be passed to ``text`` itself: its keyword default would override an option.
    raw = reader.text(path, wholetext=True).select(F.col("value").alias("content"), F.col("_metadata.file_path").alias("path"),
                                   F.col("_metadata.file_modification_time").alias("mtime"))
    name = base_name("path")
    stem = F.regexp_extract(name, r"^(\d{8}_\d{4,6})\.json$", 1)
    return raw.select(
        F.concat(F.lit(folder), name).alias("file_name"),
        F.try_to_timestamp(F.nullif(stem, F.lit("")), F.lit(poll_format)).cast("timestamp_ntz").alias("polled_at"),
        F.col("mtime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def scan_surcharge_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a surcharge CSV by column position (header skipped), as the dashboard does."""
    schema = "date_hour string, nb_taxi bigint, nb_passenger bigint, rain_effect bigint, surcharge bigint"
    return spark.read.schema(schema).option("header", True).csv(path)
