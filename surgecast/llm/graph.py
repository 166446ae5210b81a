"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgecast.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node of the edges (``a``, ``b``) but roots.

    Every round hangs each node's neighbours under the smallest of them, first the larger ones and then the smaller
    ones, until all edges end in a root. Rounds grow with the logarithm of the longest path.
    """
    down = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    # A window needs one shuffle. Joining each node's least neighbour takes several, and tables that pass through the driver.
    least = F.min("b").over(Window.partitionBy("a"))
    now, before = stored(down(edges), "edges"), None
    while True:
        both = now.union(now.select("b", "a"))
        large = both.withColumn("m", F.least("a", least)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.withColumn("m", least).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        now = stored(down(small), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
