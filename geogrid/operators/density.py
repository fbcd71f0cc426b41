"""Density clusters of points: places where at least so many points lie within a radius of each other.

A point is core if enough points, itself included, lie within the radius. Core points at most a radius
apart share a cluster, whatever the length of the chain; other points join the nearest core point in reach.

Points at one position are a single weighted row, so a taxi stand costs no more than any other place.
Positions are summed into cells that are small against the radius, and two cells are compared first:
if all their points are in reach of each other, or none can be, no point is looked at. What is left are
cells whose number of neighbours lies near the limit, and clusters that almost touch. The number of cells
depends on the area that the points cover, not on the number of points, and cells get smaller as
there are more positions, so that fewer of them are compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geogrid.operators.components import components
from geogrid.operators.sizing import split_join
from geogrid.tables import materialize

CELL = ["cx", "cy"]
# Blocks of split x split cells are this share of the largest square whose points are all in reach of each
# other, so that rounding never counts a pair as sure that isn't.
TIGHT = 0.99999


def _reach(split: int) -> int:
    """How many cells away another cell can be and still hold a point in reach."""
    return math.isqrt(int(2 * split * split / TIGHT**2)) + 1


def _tiled(cells: DataFrame, split: int, x: str = "cx", y: str = "cy") -> DataFrame:
    """``cells`` with their tile ``tx, ty``, as wide as the reach."""
    return cells.withColumns({t: F.floor(F.col(c) / _reach(split)) for t, c in (("tx", x), ("ty", y))})


def _around(tiles: DataFrame) -> DataFrame:
    """Repeat each row for its tile and the eight next to it."""
    for t in ("tx", "ty"):
        tiles = tiles.withColumn("_step", F.explode(F.sequence(F.lit(-1), F.lit(1)))).withColumn(t, F.col(t) + F.col("_step")).drop("_step")
    return tiles


def _cell_pairs(cells: DataFrame, others: DataFrame, split: int) -> DataFrame:
    """Pairs of ``cells`` (cx, cy) and ``others`` (ox, oy), equal ones included, with points that may be in reach.

    ``low`` and ``high`` bound the squared distance of their points, in cells. The join is never a broadcast:
    Spark estimates its sides before cells are repeated.
    """
    found = _around(_tiled(cells, split)).hint("merge").join(_tiled(others, split, "ox", "oy"), ["tx", "ty"]).drop("tx", "ty")
    dx, dy = F.abs(F.col("cx") - F.col("ox")), F.abs(F.col("cy") - F.col("oy"))
    gap = lambda d: F.greatest(d - 1, F.lit(0))
    found = found.withColumns({"low": gap(dx) * gap(dx) + gap(dy) * gap(dy), "high": (dx + 1) * (dx + 1) + (dy + 1) * (dy + 1)})
    return found.where(F.col("low") <= 2 * split * split / TIGHT**2 * 1.0001)


def _crowded(cells: DataFrame, split: int, least: int) -> DataFrame:
    """The ``cells`` whose tile has ``least`` points in it and the tiles next to it; no other cell can hold a core point."""
    tiles = materialize(_tiled(cells, split).groupBy("tx", "ty").agg(F.sum("weight").alias("weight")))
    full = _around(tiles).groupBy("tx", "ty").agg(F.sum("weight").alias("weight")).where(F.col("weight") >= least)
    return _tiled(cells, split).join(full.select("tx", "ty"), ["tx", "ty"], "left_semi").select(*CELL)


def _apart(a: str, b: str) -> Column:
    dx, dy = F.col(f"{a}.x") - F.col(f"{b}.x"), F.col(f"{a}.y") - F.col(f"{b}.y")
    return F.sqrt(dx * dx + dy * dy)


def _place_pairs(cells: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows l of ``left`` and r of ``right`` in each pair (cx, cy, ox, oy) of ``cells``."""
    c, l, r = cells.alias("c"), left.alias("l"), right.alias("r")
    here = (F.col("c.cx") == F.col("l.cx")) & (F.col("c.cy") == F.col("l.cy"))
    there = (F.col("c.ox") == F.col("r.cx")) & (F.col("c.oy") == F.col("r.cy"))
    return l.join(c, here).join(r, there)


def _core_places(places: DataFrame, split: int, sure: Column, radius: float, least: int) -> DataFrame:
    """``places`` with whether each is ``core``."""
    cells = materialize(places.groupBy(*CELL).agg(F.sum("weight").alias("weight")))
    others = cells.withColumnsRenamed({"cx": "ox", "cy": "oy"})
    pairs = _cell_pairs(_crowded(cells, split, least), others, split)
    bounds = pairs.groupBy(*CELL).agg(F.coalesce(F.sum(F.when(sure, F.col("weight"))), F.lit(0)).alias("certain"),
                                      F.sum("weight").alias("possible"))
    bounds = materialize(bounds.withColumn("open", (F.col("certain") < least) & (F.col("possible") >= least)))
    unsure = materialize(_cell_pairs(bounds.where("open").select(*CELL), others, split).where(~sure).select(*CELL, "ox", "oy"))
    near = _place_pairs(unsure, places, places).where(_apart("l", "r") <= radius)
    found = near.groupBy("l.id").agg(F.sum("r.weight").alias("more"))
    known = places.join(bounds.select(*CELL, "certain"), CELL, "left").join(found, "id", "left")
    return known.withColumn("core", F.coalesce("certain", F.lit(0)) + F.coalesce("more", F.lit(0)) >= least).drop("certain", "more")


def _core_clusters(core: DataFrame, sure: Column, radius: float, split: int) -> DataFrame:
    """``core`` places with the ``cluster`` of each: the least id in it."""
    block = [F.floor(F.col(c) / split).alias(b) for c, b in zip(CELL, ("bx", "by"))]
    # All core places of a block are in reach of each other, so its least id stands for them.
    nodes = core.groupBy(*block).agg(F.min("id").alias("node"))
    core = materialize(core.withColumns({"bx": block[0], "by": block[1]}).join(nodes, ["bx", "by"]).drop("bx", "by"))
    cells = materialize(core.select(*CELL, "node").distinct())
    others = cells.withColumnsRenamed({"cx": "ox", "cy": "oy", "node": "other"})
    between = materialize(_cell_pairs(cells, others, split).where("node <= other").select(
        *CELL, "ox", "oy", "node", "other", sure.alias("sure")))
    parts = materialize(components(between.where(F.col("sure")).select(F.col("node").alias("a"), F.col("other").alias("b"))))
    part = lambda name, to: parts.select(F.col("node").alias(name), F.col("component").alias(to))
    open_pairs = between.where(~F.col("sure")).join(part("node", "a"), "node").join(part("other", "b"), "other").where("a != b")
    touching = _place_pairs(open_pairs.select(*CELL, "ox", "oy", "a", "b"), core, core).where(_apart("l", "r") <= radius)
    links = touching.select("a", "b").unionByName(parts.select(F.col("component").alias("a"), F.col("component").alias("b")))
    whole = components(links).select(F.col("node").alias("component"), F.col("component").alias("cluster"))
    return core.join(parts, "node").join(whole, "component").drop("node", "component")


def _joined_places(rest: DataFrame, core: DataFrame, split: int, radius: float) -> DataFrame:
    """(id, cluster) of places that aren't core but have a core place in reach: the nearest one's cluster."""
    cells = core.select(F.col("cx").alias("ox"), F.col("cy").alias("oy")).distinct()
    near = materialize(_cell_pairs(rest.select(*CELL).distinct(), cells, split))
    # The nearest core place is no farther than the far side of any cell that holds one.
    bound = near.groupBy(*CELL).agg(F.min("high").alias("nearest"))
    near = near.join(bound, CELL).where("low <= nearest")
    found = _place_pairs(near, rest, core).withColumn("apart", _apart("l", "r")).where(F.col("apart") <= radius)
    return found.groupBy("l.id").agg(F.min(F.struct("apart", "r.cluster")).alias("best")).select("id", "best.cluster")


def density_clusters(points: DataFrame, radius: float, least: int, split: int | None = None) -> DataFrame:
    """``points`` (id, x, y) with ``core`` and ``cluster``, the least id among the cluster's core points, null for noise.

    ``split`` is the number of cells along a block; it changes the work, not the result.
    """
    places = materialize(points.groupBy("x", "y").agg(F.min("id").alias("id"), F.count("*").alias("weight")))
    if split is None:
        split = 4 << max(0, (len(str(places.count())) - 6) // 2)
    side = TIGHT * radius / math.sqrt(2) / split
    places = places.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})
    sure = F.col("high") <= 2 * split * split
    known = materialize(_core_places(places, split, sure, radius, least))
    core = materialize(_core_clusters(known.where("core"), sure, radius, split))
    joined = _joined_places(known.where("not core"), core, split, radius)
    clusters = core.select("id", "cluster").unionByName(joined)
    found = materialize(known.join(clusters, "id", "left").select("x", "y", "core", "cluster"))
    return split_join(points, found, ["x", "y"])
