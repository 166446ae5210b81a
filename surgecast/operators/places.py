"""Nearest known address for taxi positions: a grid of cells that know their nearest places.

Places are first brought together by square cells whose side is the search
radius, each place in the 3 x 3 block around its own cell.  A cell with many
places is halved in both directions, again and again.  Each small cell keeps
only places that are the nearest of all to some spot in it, which are a few
however many places and points there are.  A point then looks up its own
small cell and compares its distance to these places, so the result equals a
brute-force nearest search.  Places sharing one position are collapsed first
(the smallest place id wins a tie anyway).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

# Places that lose by less than this part of a cell's side are kept, as coordinates are rounded.
SLACK = 1e-6

# Cells that are halved together, in each direction: addresses of less than a square kilometre at the usual radius.
TILE = 4


def _halvings(places: Column) -> Column:
    """How often to halve a cell for about one place in each small cell, from the number of places in its 3 x 3 block."""
    return F.floor(F.length(F.bin(F.floor(places / 8).cast("long"))) / 2).cast("int")


def nearest_by_cell(x: np.ndarray, y: np.ndarray, column: np.ndarray, row: np.ndarray, halvings: np.ndarray) -> tuple[np.ndarray, ...]:
    """Small cells with the places within 1 that are nearest to some spot in them: place, column, row, in order of the cells.

    Every element is a place at (x, y) that a cell of side 1 at (column, row) may need, and how often that cell is to be
    halved.  A place is left out where another one is nearer to all four corners, and so to every spot between them.
    """
    place, width, done = np.arange(len(x)), int(column.max()) + 1, []
    for level in range(int(halvings.max()) + 1):
        if level:
            place, column, row = np.repeat(place, 4), np.add.outer(2 * column, [0, 1, 0, 1]).ravel(), np.add.outer(2 * row, [0, 0, 1, 1]).ravel()
        side = 0.5 ** level
        right, up = x[place] - column * side, y[place] - row * side
        gap = np.hypot(right - right.clip(0, side), up - up.clip(0, side))
        corners = np.array([np.hypot(right - i, up - j) for i in (0, side) for j in (0, side)])
        cell = row * (width << level) + column
        order = np.lexsort((corners.max(axis=0), cell))
        _, first, own = np.unique(cell[order], return_index=True, return_inverse=True)
        rival = np.empty(len(cell), int)
        rival[order] = order[first][own]
        keep = order[((gap <= 1 + SLACK) & (corners <= corners[:, rival] + SLACK).any(axis=0))[order]]
        place, column, row = place[keep], column[keep], row[keep]
        small = halvings[place] == level
        done.append((place[small], column[small], row[small]))
        place, column, row = place[~small], column[~small], row[~small]
    return tuple(np.concatenate(part) for part in zip(*done, strict=True))


def _small_cells(tile: pa.Table) -> pa.Table:
    """One row per small cell of a tile, with its places."""
    x, y, cx, cy, halvings = (tile[c].to_numpy() for c in ("x", "y", "cx", "cy", "halvings"))
    left, low = cx.min(), cy.min()
    place, column, row = nearest_by_cell(x - left, y - low, cx - left, cy - low, halvings)
    level = halvings[place].astype(int)
    starts = np.flatnonzero(np.diff(level, prepend=-1) | np.diff(row, prepend=-1) | np.diff(column, prepend=-1))
    level, column, row = level[starts], column[starts], row[starts]
    near = tile["near"].combine_chunks().take(pa.array(place))
    return pa.table({
        "halvings": level.astype("int32"), "cx": (left << level) + column, "cy": (low << level) + row,
        "near": pa.ListArray.from_arrays(pa.array(np.append(starts, len(place)), pa.int32()), near),
    })


def nearest_place(points: DataFrame, places: DataFrame, radius: float = 0.002) -> DataFrame:
    """For each distinct (lon, lat): the nearest place within ``radius`` degrees (Euclidean).

    Columns: lon, lat, place_id, address, distance.  Ties go to the smaller
    place_id; all three are null when no place is within the radius.
    """
    def cell(c: str, halvings: Column = F.lit(0)) -> Column:
        return F.floor(F.col(c) / F.lit(float(radius)) * F.pow(F.lit(2.0), halvings)).cast("long")

    pts = points.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    finite = (F.abs("lon") < F.lit(float("inf"))) & (F.abs("lat") < F.lit(float("inf")))
    cands = places.where(finite).groupBy("lon", "lat").agg(F.min_by(F.struct("place_id", "address"), "place_id").alias("p"))
    around = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = cands.select("lon", "lat", "p", F.inline(around)).select(
        "lon", "lat", "p", (cell("lon") + F.col("dx")).alias("cx"), (cell("lat") + F.col("dy")).alias("cy"))
    blocks = spread.select(
        "cx", "cy", _halvings(F.count("*").over(Window.partitionBy("cx", "cy"))).alias("halvings"),
        (F.col("lon") / F.lit(float(radius))).alias("x"), (F.col("lat") / F.lit(float(radius))).alias("y"),
        F.struct("lon", "lat", "p").alias("near"))
    schema = StructType([blocks.schema["halvings"]]).add("cx", LongType()).add("cy", LongType()).add("near", ArrayType(blocks.schema["near"].dataType))
    tile = [F.floor(F.col(c) / TILE) for c in ("cx", "cy")]
    small = blocks.groupBy(*tile).applyInArrow(_small_cells, schema)

    sizes = spread.groupBy("cx", "cy").agg(_halvings(F.count("*")).alias("halvings"))
    located = pts.select("lon", "lat", cell("lon").alias("cx"), cell("lat").alias("cy")).join(sizes, ["cx", "cy"], "left") \
        .select("lon", "lat", F.coalesce("halvings", F.lit(0)).alias("halvings"))
    located = located.select("lon", "lat", "halvings", cell("lon", F.col("halvings")).alias("cx"), cell("lat", F.col("halvings")).alias("cy"))

    def candidate(n: Column) -> Column:
        distance = F.sqrt((F.col("lon") - n["lon"]) ** 2 + (F.col("lat") - n["lat"]) ** 2)
        return F.struct(distance.alias("distance"), n["p"]["place_id"].alias("place_id"), n["p"]["address"].alias("address"))

    found = F.array_min(F.filter(F.transform("near", candidate), lambda c: c["distance"] <= F.lit(radius)))
    return located.join(small, ["halvings", "cx", "cy"], "left").select("lon", "lat", found.alias("b")) \
        .select("lon", "lat", "b.place_id", "b.address", "b.distance")
