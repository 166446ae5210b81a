"""Writers for results and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV options that keep values as they are, with their leading and trailing blanks.
EXACT_CSV = {"header": True, "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """One CSV file with a header row, columns in the DataFrame's order, nulls as empty fields.

    Extracts are meant for analysis tools that expect one file, so the rows
    are gathered into a single output task; use :func:`write_csv_folder` for
    outputs too large for one file.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.options(**EXACT_CSV, emptyValue="").csv(path)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """A CSV folder (one part file per task, each with a header row)."""
    df.write.options(**EXACT_CSV).csv(path)


def write_result(df: DataFrame, path: str, csv_path: str | None = None, order_by: list[str] | None = None) -> None:
    """Store a result table as Parquet and, when asked, a CSV copy readable by column position."""
    df.write.parquet(path)
    if csv_path:
        # The stored result, so that the plan runs once.
        write_single_csv(df.sparkSession.read.schema(df.schema).parquet(path), csv_path, order_by)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store rejected rows with their reason or verdict."""
    df.write.parquet(path)
