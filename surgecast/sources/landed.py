"""Landed-file tables and document parsing.

A landed-file table has one row per file that the ingest delivered into a
feed's landing folder: ``file_name, polled_at, landed_at, content``.  It is
the common input of every job; it can be read from Parquet (the lake copy)
or built from a folder of raw files with :func:`surgecast.sources.files.scan_landing_folder`.

Usable snapshots are rows whose name ends in ``.json`` and whose content is
exactly one JSON value.  Repeated deliveries are kept: the service counts
every delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.functions.columns import is_json_name, is_valid_json
from surgecast.settings import FEED_TABLES
from surgecast.sources.schemas import DOC_SCHEMAS, LANDED_SCHEMA, MAIN_ARRAY_PROBES

LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def read_landed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The landed-file table of one feed (``taxi``, ``rain`` or ``flight``)."""
    return read_table(spark, data_dir, FEED_TABLES[feed]).select(*LANDED_COLUMNS)


def usable_filter(file_name="file_name", content="content") -> Column:
    """Predicate of a usable snapshot row: a ``.json`` name and valid JSON content."""
    return is_json_name(file_name) & is_valid_json(content)


def usable(landed: DataFrame) -> DataFrame:
    """Keep usable snapshot rows; the name test runs first so non-JSON files are never tokenized."""
    return landed.where(is_json_name("file_name")).where(is_valid_json("content"))


def parse_documents(landed: DataFrame, feed: str, schema: str | None = None,
                    keep: tuple[str, ...] = ("file_name", "polled_at", "landed_at")) -> DataFrame:
    """Usable rows of a feed with the document parsed into column ``doc``.

    ``schema`` defaults to the feed's full document schema; pass a narrower
    one (such as ``TAXI_HEAD_DOC``) when a job needs fewer fields.  The
    parse is Spark's JSON reader, so it stays in the JVM and only the
    declared fields are materialised.
    """
    schema = schema or DOC_SCHEMAS[feed]
    rows = usable(landed)
    # The parsed document passes through a one-element generator.  Catalyst
    # pushes filters through projections by copying the projected expression,
    # which would run the JSON parse once per filter; it never pushes a filter
    # below a generator, so each document is parsed exactly once.
    return rows.select(*keep, F.explode(F.array(F.from_json(F.col("content"), schema))).alias("doc"))


def main_array_size(feed: str, content="content") -> Column:
    """Number of elements of the feed's main array; null when it is absent, null or the text is not JSON."""
    probe = F.from_json(F.col(content) if isinstance(content, str) else content, MAIN_ARRAY_PROBES[feed])
    name = MAIN_ARRAY_PROBES[feed].split(" ", 1)[0]
    return F.size(probe.getField(name))


def taxi_head(doc="doc") -> Column:
    """``features[0]`` of a taxi document (null when the array is empty or absent)."""
    return F.get(F.col(doc).getField("features"), 0)


def rain_head(doc="doc") -> Column:
    """``items[0]`` of a rain document (null when the array is empty or absent)."""
    return F.get(F.col(doc).getField("items"), 0)
