"""The aircraft seat table.

The seat file is a small CSV (aircraft code, passenger seats, name) whose
lines end in a carriage return and whose header line may repeat.  It is read
as plain text columns and typed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header text of the code column; a data row holding it is a repeated header line.
HEADER_CODE = "iataCode"


def strip_space(c) -> Column:
    """Remove surrounding white space, carriage returns and line feeds included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def seat_table(raw: DataFrame) -> DataFrame:
    """Typed seat rows: ``iata_code, seats, name``.

    ``raw`` has the file's three text columns ``iataCode, nbPassenger, name``.
    Fields are trimmed; repeated header lines are dropped; seats is the
    trimmed text as an integer, null when it is not one; a null name becomes
    'NA'.  Repeated codes stay as separate rows.
    """
    code = strip_space("iataCode")
    return raw.where(F.coalesce(code != F.lit(HEADER_CODE), F.lit(True))).select(
        code.alias("iata_code"),
        strip_space("nbPassenger").try_cast("int").alias("seats"),
        F.coalesce(strip_space("name"), F.lit("NA")).alias("name"),
    )


def read_seat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the seat CSV as three untrimmed text columns, header line included as data."""
    schema = "iataCode string, nbPassenger string, name string"
    return (spark.read.schema(schema)
            .option("header", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def seat_table_conflicts(raw: DataFrame) -> DataFrame:
    """Codes with two or more data rows: ``iata_code, rows, seat_values``.

    ``seat_values`` are the distinct trimmed seat texts, nulls left out,
    sorted and joined with '|'.
    """
    code = strip_space("iataCode")
    rows = raw.where(F.coalesce(code != F.lit(HEADER_CODE), F.lit(True))).select(
        code.alias("iata_code"), strip_space("nbPassenger").alias("seat_text"))
    grouped = rows.groupBy("iata_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.array_join(F.sort_array(F.collect_set("seat_text")), "|").alias("seat_values"),
    )
    return grouped.where(F.col("rows") >= 2)
