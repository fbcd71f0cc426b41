"""Nearest centre of every point, at any distance, without comparing all pairs.

Points fall into square cells, and each occupied cell gets the short list of centres that can be
nearest to some place in it. The lists are found from the largest tiles down: a tile of points keeps
the tiles of centres that can hold the nearest one, then both are split. So only few tiles are left for
each, however far away and however many the centres are. Points only look at their own cell's list, so
they are neither sorted nor grouped, and a position that many points share costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geogrid.operators.sizing import is_small, split_join
from geogrid.tables import materialize

CELL = 512.0
# At the top level a tile is wider than twice any projected coordinate range.
LEVELS = 18
STEP = 2  # levels at a time
MARGIN = 1e-3
# Cells are halved each time that there are four times as many centres.
CENTRES = 1000
# Lists up to this size are broadcast.
LIST_ROWS, LIST_BYTES = 200_000, 30_000_000


def _at(cells: DataFrame, level: int, x: str, y: str) -> DataFrame:
    """The tiles at ``level`` of ``cells`` (ix, iy) as ``x, y``, each with the tile ``up_x, up_y`` that it is split from."""
    tile = lambda c, by: F.shiftright(c, by)
    return cells.select(tile("ix", level).alias(x), tile("iy", level).alias(y)).distinct().withColumns(
        {f"up_{x}": tile(x, STEP), f"up_{y}": tile(y, STEP)})


def _tile_pairs(cells: DataFrame, centre_cells: DataFrame, top: int) -> DataFrame:
    """(ix, iy, jx, jy): for each of ``cells``, the ``centre_cells`` that can hold the nearest centre of a place in it."""
    pairs = None
    for level in range(top, -1, -STEP):
        own, others = _at(cells, level, "ix", "iy"), _at(centre_cells, level, "jx", "jy")
        if pairs is None:
            found = own.crossJoin(others)  # a few
        else:
            above = pairs.withColumnsRenamed({c: f"up_{c}" for c in pairs.columns})
            found = above.join(own, ["up_ix", "up_iy"]).join(others, ["up_jx", "up_jy"])
        dx, dy = (F.abs(F.col(i) - F.col(j)).cast("double") for i, j in (("ix", "jx"), ("iy", "jy")))
        gap = lambda d: F.greatest(d - 1, F.lit(0.0))
        found = found.select("ix", "iy", "jx", "jy", F.hypot(gap(dx), gap(dy)).alias("near"), F.hypot(dx + 1, dy + 1).alias("far"))
        limit = F.min("far").over(Window.partitionBy("ix", "iy")) * (1 + 1e-9)
        pairs = materialize(found.withColumn("limit", limit).where("near <= limit").select("ix", "iy", "jx", "jy"))
    return pairs


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c) / F.lit(size))


def nearest_centres(centres: DataFrame, points: DataFrame, key: tuple[str, ...], cell: float = CELL) -> DataFrame:
    """``points`` (x, y) with the ``key`` of the nearest centre (cx, cy) and its ``distance``.

    Equal distances are decided by the least key. Without centres there are no rows. ``cell`` is the side of
    the cells for few centres.
    """
    # Of centres at one position only the least key can win.
    places = materialize(centres.groupBy("cx", "cy").agg(F.min(F.struct(*key)).alias("key")))
    halved = (places.count() // CENTRES).bit_length() // 2
    cell /= 2**halved
    places = places.withColumns({"jx": _cell("cx", cell), "jy": _cell("cy", cell)})
    points = points.withColumns({"ix": _cell("x", cell), "iy": _cell("y", cell)})

    cells = materialize(points.select("ix", "iy").distinct())
    centre_cells = materialize(places.select(F.col("jx").alias("ix"), F.col("jy").alias("iy")).distinct())
    found = _tile_pairs(cells, centre_cells, LEVELS + halved + halved % STEP).join(places, ["jx", "jy"])

    def gaps(index: str, centre: str) -> tuple[Column, Column]:
        low, high, c = F.col(index) * cell, (F.col(index) + 1) * cell, F.col(centre)
        return F.greatest(low - c, c - high, F.lit(0.0)), F.greatest(F.abs(c - low), F.abs(c - high))

    (near_x, far_x), (near_y, far_y) = gaps("ix", "cx"), gaps("iy", "cy")
    found = found.withColumns({"near": F.hypot(near_x, near_y), "far": F.hypot(far_x, far_y)})
    found = found.withColumn("limit", F.min("far").over(Window.partitionBy("ix", "iy")) + MARGIN)
    lists = materialize(found.where("near <= limit").groupBy("ix", "iy").agg(F.collect_list(F.struct("cx", "cy", "key")).alias("near_by")))

    def measured(c: Column) -> Column:
        dx, dy = F.col("x") - c["cx"], F.col("y") - c["cy"]
        return F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), c["key"].alias("key"))

    small = is_small(lists, LIST_ROWS, LIST_BYTES)
    joined = points.join(F.broadcast(lists), ["ix", "iy"]) if small else split_join(points, lists, ["ix", "iy"])
    best = joined.withColumn("best", F.array_min(F.transform("near_by", measured))).drop("ix", "iy", "near_by")
    return best.select("*", "best.key.*", "best.distance").drop("best")
