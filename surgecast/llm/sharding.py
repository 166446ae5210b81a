"""Shards that follow a Hilbert curve through the documents' metadata.

Documents that are close in several metadata dimensions are close on the curve. Cutting the curve's order into
runs therefore gives files whose minimum and maximum values prune reads in every one of these dimensions, not only
in the first sort column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.llm.storage import stored


def ordered_number(column: Column, kind: T.DataType) -> Column:
    """A number that orders like the column; text counts by its first six bytes."""
    if isinstance(kind, T.StringType):
        return F.conv(F.rpad(F.substring(F.hex(column), 1, 12), 12, "0"), 16, 10).cast("double")
    return column.cast("double")


def hilbert_index(axes: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates have ``bits`` bits each.

    The coordinates are turned, bit by bit from the top, into the frame of the sub-cube that the curve is in; their
    Gray code, read across the axes, is the position.
    """
    n = len(axes)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        first, own, below = F.get(x, F.lit(0)), F.get(x, step["i"]), step["q"] - 1
        swap = (first.bitwiseXOR(own)).bitwiseAND(below)
        flip = own.bitwiseAND(step["q"]) != 0
        return F.transform(x, lambda v, k: F.when(flip, F.when(k == 0, v.bitwiseXOR(below)).otherwise(v))
                           .when((k == 0) != (k == step["i"]), v.bitwiseXOR(swap)).otherwise(v))

    turned = F.aggregate(steps, F.array(*[a.cast("int") for a in axes]), turn)
    # Gray code: each axis takes in the ones before it, then every set bit of the last axis flips the bits below it.
    gray = F.aggregate(turned, F.array().cast("array<int>"),
                       lambda done, v: F.array_append(done, v.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))
    low = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.struct(gray.alias("x"), F.lit(0).alias("t")),
                      lambda s, q: F.struct(s["x"].alias("x"), F.when(F.get(s["x"], F.lit(n - 1)).bitwiseAND(q) != 0, s["t"].bitwiseXOR(q - 1)).otherwise(s["t"]).alias("t")),
                      lambda s: F.transform(s["x"], lambda v: v.bitwiseXOR(s["t"])))
    order = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
    return F.aggregate(F.transform(F.array(low), lambda x: F.transform(order, lambda o: F.get(x, o["i"]).bitwiseAND(F.element_at(F.array(*[F.lit(1 << b) for b in range(bits)]), o["b"] + 1)) != 0))[0],
                       F.lit(0).cast("long"), lambda total, bit: total + total + F.when(bit, F.lit(1)).otherwise(F.lit(0)))


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], shards: int = 16, bits: int = 4,
                   key: str = "doc_id", text: str = "text", spread: int = 256) -> DataFrame:
    """Give every row a shard and a gapless slot in it; the shards' row counts differ by one at most.

    Returns ``key``, size (bytes of the text plus one), text_crc32, curve (the position on the curve), shard, slot.

    Each dimension is quantised at the cuts that mergeable quantile sketches find, so that the cells hold similar
    numbers of rows; null is below all values. Rows of one cell are ordered by a hash of the text, which keeps copies
    together, and then by the key. Ranks come from counts of small parts of a cell (``spread`` by text and by key), so
    no task ever sorts a whole cell, even if most rows are copies of one text. Null and empty texts have size 1.
    Repeated rows get slots of their own. An empty table gives no rows. Other columns are not read.
    """
    kinds = {f.name: f.dataType for f in docs.schema}
    values = [ordered_number(F.col(d), kinds[d]) for d in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    # One row whatever the size of the table.
    cuts = docs.agg(*[F.percentile_approx(v, shares, 10_000).alias(f"cut{i}") for i, v in enumerate(values)]).first()
    axes = [F.coalesce(sum(((v >= F.lit(c)).cast("int") for c in sorted(set(found or []))), F.lit(0)), F.lit(0))
            for v, found in zip(values, cuts, strict=True)]
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        hilbert_index(axes, bits).alias("curve"), F.xxhash64(body).alias("by_text"), F.xxhash64(F.col(key), F.lit(1)).alias("by_key"),
    ).withColumns({"near": F.pmod("by_text", F.lit(spread)), "part": F.pmod("by_key", F.lit(spread))})
    # Counting and placing both read these few numbers of each row, not the texts again.
    rows = stored(rows, "curve")
    parts = ["curve", "near", "part"]
    counts = rows.groupBy(*parts).count()
    before = lambda window: F.sum("count").over(window) - F.col("count")
    within = counts.withColumn("in_cell", before(Window.partitionBy("curve").orderBy("near", "part"))).drop("count")
    # At most one row for each cell of the grid.
    cells = counts.groupBy("curve").agg(F.sum("count").alias("count"))
    cells = cells.select("curve", before(Window.orderBy("curve")).alias("cell_at"), F.sum("count").over(Window.partitionBy()).alias("rows"))
    ranked = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*parts).orderBy("by_text", "by_key", key)) - 1)
    placed = ranked.join(within, parts).join(cells, "curve").withColumn("at", F.col("cell_at") + F.col("in_cell") + F.col("nth"))
    shard = F.expr(f"(at * {shards}) div rows")
    start = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(key, "size", "text_crc32", "curve", F.col("shard").cast("int"), (F.col("at") - start).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents into one folder per shard, in the order of their slots."""
    joined = docs.join(placed.select(key, "shard", "slot"), key)
    joined.repartition("shard").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
