"""Ordered row numbering without a single global window.

A window ordered over a whole table runs in one task.  Here each row is
numbered inside a coarse bucket (for hour keys: the date), and the bucket's
offset comes from a running sum over per-bucket counts, which has one row
per bucket.  Bucket order must agree with key order (a key prefix does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_col: str, bucket: Column, name: str = "row_no",
                partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order_col`` order.

    ``bucket`` must be monotone in ``order_col`` (for example its prefix).
    With ``partition_by``, numbering restarts for every value of those
    columns; a window then holds at most one bucket of one partition, or one
    row per bucket of one partition, never a whole partition.
    """
    keys = list(partition_by or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = b.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order_col)))
    numbered = local.join(offsets, [*keys, "_bucket"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int")).drop("_bucket", "_offset", "_pos")
