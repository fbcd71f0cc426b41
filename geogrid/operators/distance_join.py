"""Planar distance joins between a small set of centres and a large set of points.

``distance_join`` lists every (centre, point) pair within ``r``: centres are copied to the
3 x 3 tiles of side ``r`` around them, points get one tile, and an equi-join on the tile is
followed by the exact distance test. Each pair is found exactly once.

``radius_counts`` counts, for every centre and each of several radii, the points within
that radius, without listing pairs. Points are first summed per grid cell, at a coarse and a
fine level; a (centre, cell) pair whose cell lies wholly inside a radius adds the cell total,
one wholly outside adds nothing, a crossed coarse cell is looked at through its fine cells,
and only fine cells that a circle crosses are opened to test their points one by one. The result is exact: a safety margin
sends every cell within a millimetre of a circle to the exact test. Cell totals are combined
map-side, and points probe a broadcast list of crossed cells where they lie, so points are
never shuffled and a taxi stand holding a third of all trips is spread over the scan's tasks;
only beyond the broadcast limit are duplicate positions collapsed for a shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geogrid.functions.frames import keep_where
from geogrid.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, is_small, split_join
from geogrid.tables import materialize

# Cells per largest radius: the coarse grid of radius_counts has cells of r_max / CELLS_PER_RADIUS.
CELLS_PER_RADIUS = 32
# Fine cells per coarse cell side, for coarse cells that a circle crosses.
REFINE = 16
# Refine crossed coarse cells when their points outnumber the added fine cells this many times.
REFINE_GAIN = 4
# Cells closer than this (metres) to a circle are tested point by point.
MARGIN = 1e-3


def _dist(ax, ay, bx, by):
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def buffer_points(centres: DataFrame, radii: list[float]) -> DataFrame:
    """Circles of each of ``radii`` round ``cx, cy``: adds ``step`` (from 1), ``radius`` and the
    circle's bounding box ``min_x, min_y, max_x, max_y``."""
    sizes = F.array(*[F.lit(float(r)) for r in radii]).cast("array<double>")
    circles = centres.select("*", F.posexplode(sizes).alias("step", "radius"))
    return circles.withColumns({
        "step": F.col("step") + 1,
        "min_x": F.col("cx") - F.col("radius"), "min_y": F.col("cy") - F.col("radius"),
        "max_x": F.col("cx") + F.col("radius"), "max_y": F.col("cy") + F.col("radius"),
    })


def distance_join(centres: DataFrame, points: DataFrame, r: float) -> DataFrame:
    """All (centre, point) pairs with planar distance <= ``r``, boundary included.

    ``centres`` needs ``cx, cy``; ``points`` needs ``x, y``; other columns pass through, and
    a ``distance`` column is added. The centre side is broadcast when small.
    """
    if not r > 0:
        same = centres.join(points, (F.col("cx") == F.col("x")) & (F.col("cy") == F.col("y")))
        return same.withColumn("distance", F.lit(0.0)) if r == 0 else same.limit(0)
    side = float(r)
    unit = F.sequence(F.lit(-1), F.lit(1))
    c = (centres.withColumn("_dx", F.explode(unit)).withColumn("_dy", F.explode(unit))
                .withColumns({"tx": F.floor(F.col("cx") / side) + F.col("_dx"),
                              "ty": F.floor(F.col("cy") / side) + F.col("_dy")})
                .drop("_dx", "_dy"))
    p = points.withColumns({"tx": F.floor(F.col("x") / side), "ty": F.floor(F.col("y") / side)})
    tile = ["tx", "ty"]
    pairs = (p.join(F.broadcast(c), tile) if is_small(c) else split_join(p, c, tile)).drop(*tile)
    pairs = pairs.withColumn("distance", _dist(F.col("x"), F.col("y"), F.col("cx"), F.col("cy")))
    return pairs.where(F.col("distance") <= F.lit(side))


def _first_step(radii: list[float], holds) -> F.Column:
    """The first step ``i`` (1-based) whose radius satisfies ``holds(r)``, else ``len + 1``.

    A CASE chain over literal radii: compiled code, no per-row arrays.
    """
    out = F.lit(len(radii) + 1)
    for i in range(len(radii), 0, -1):
        out = F.when(holds(F.lit(radii[i - 1])), F.lit(i)).otherwise(out)
    return out.cast("int")


def _with_bounds(df: DataFrame, ix: str, iy: str, size: float, rs: list[float], prefix: str) -> DataFrame:
    """Add the first steps at which a centre's circle may touch (``{prefix}touch``) and surely
    holds (``{prefix}whole``) the square cell (``ix``, ``iy``) of side ``size``."""
    x0, x1 = F.col(ix) * size, (F.col(ix) + 1) * size
    y0, y1 = F.col(iy) * size, (F.col(iy) + 1) * size
    ddx = F.greatest(x0 - F.col("cx"), F.lit(0.0), F.col("cx") - x1)
    ddy = F.greatest(y0 - F.col("cy"), F.lit(0.0), F.col("cy") - y1)
    fdx = F.greatest(F.abs(F.col("cx") - x0), F.abs(F.col("cx") - x1))
    fdy = F.greatest(F.abs(F.col("cy") - y0), F.abs(F.col("cy") - y1))
    df = df.withColumns({"_dmin": F.sqrt(ddx * ddx + ddy * ddy), "_dmax": F.sqrt(fdx * fdx + fdy * fdy)})
    margin = F.lit(MARGIN)
    return df.withColumns({
        f"{prefix}whole": _first_step(rs, lambda r: F.col("_dmax") <= r - margin),
        f"{prefix}touch": _first_step(rs, lambda r: F.col("_dmin") <= r + margin),
    }).drop("_dmin", "_dmax")


def _spans(df: DataFrame, key: tuple[str, ...], start: str, stop: str, weight: str,
           n_steps: int) -> DataFrame:
    """Step events of weights held from step ``start`` up to (not including) ``stop``."""
    spans = df.where(F.col(start) < F.col(stop)).groupBy(*key, start, stop).agg(
        F.sum(weight).alias("_w"))
    ends = F.array(F.struct(F.col(start).alias("step"), F.col("_w").alias("delta")),
                   F.struct(F.col(stop).alias("step"), (-F.col("_w")).alias("delta")))
    return spans.select(*key, F.inline(ends)).where(F.col("step") <= n_steps)


def radius_counts(centres: DataFrame, points: DataFrame, radii: list[float],
                  key: tuple[str, ...], cells_per_radius: int = CELLS_PER_RADIUS,
                  refine: int = REFINE, refine_gain: float = REFINE_GAIN,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Points within each radius of each centre: ``*key, step, distance, count``.

    ``centres`` has ``key`` columns and ``cx, cy``; ``points`` has ``x, y`` and optionally a
    ``weight`` (default 1 per row). ``radii`` must be ascending; ``radii[i - 1]`` is the
    radius of step ``i``. Every centre gets a row per step, 0 when no point is in range.

    Two cell levels: coarse cells of ``r_max / cells_per_radius`` find the cells in range of
    each centre, and each coarse cell a circle crosses is looked at through its fine cells
    (``refine`` per side). Counts are cumulative in the step: a coarse cell adds its total
    from the first step whose circle holds it whole; a fine cell of a crossed coarse cell adds
    its total from its own whole step until the coarse one; a point of a crossed fine cell
    adds its weight from the first step that holds it until the fine (or coarse) whole step.
    A running sum over each centre's steps gives the counts. Only the point probes grow with
    the number of points, and only for fine cells that a circle crosses. The fine level is
    used when the points of crossed coarse cells outnumber the fine cells it adds
    ``refine_gain`` times; otherwise points of crossed coarse cells are probed directly.
    Lists of at most ``broadcast_rows`` rows are broadcast; longer ones are shuffle-joined.
    """
    steps = [(i + 1, float(r)) for i, r in enumerate(radii)]
    n_steps = len(steps)
    r_max = max((r for _, r in steps), default=0.0)
    h = (r_max / (cells_per_radius * refine)) if r_max > 0 else 1.0  # fine cell side
    g = h * refine  # coarse cell side
    span = cells_per_radius + 2  # coarse tile side, in coarse cells, so 3 x 3 tiles cover r_max
    rs = [r for _, r in steps]

    if "weight" not in points.columns:
        points = points.withColumn("weight", F.lit(1).cast("bigint"))
    pts = points.select("x", "y", F.col("weight").alias("w")).withColumns({
        "fx": F.floor(F.col("x") / h), "fy": F.floor(F.col("y") / h),
    })
    # Fine and coarse cell totals, combined map-side; both are bounded by the covered area.
    fine = pts.groupBy("fx", "fy").agg(F.sum("w").alias("n")).withColumns({
        "gx": F.floor(F.col("fx") / refine), "gy": F.floor(F.col("fy") / refine),
    })
    coarse = fine.groupBy("gx", "gy").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("nf")).withColumns({
        "tx": F.floor(F.col("gx") / span), "ty": F.floor(F.col("gy") / span),
    })

    unit = F.sequence(F.lit(-1), F.lit(1))
    c = centres.select(*key, "cx", "cy").withColumns({
        "_tx": F.floor(F.floor(F.floor(F.col("cx") / h) / refine) / span),
        "_ty": F.floor(F.floor(F.floor(F.col("cy") / h) / refine) / span),
    })
    c = (c.withColumn("_dx", F.explode(unit)).withColumn("_dy", F.explode(unit))
          .withColumns({"tx": F.col("_tx") + F.col("_dx"), "ty": F.col("_ty") + F.col("_dy")})
          .drop("_tx", "_ty", "_dx", "_dy"))
    near = _with_bounds(coarse.join(broadcast_if_small(c, broadcast_rows), ["tx", "ty"], "inner"),
                        "gx", "gy", g, rs, "c_")
    # Materialised: read twice below; its size is centres x coarse cells in range.
    near = materialize(near.select(*key, "cx", "cy", "gx", "gy", "n", "nf", "c_whole", "c_touch"))
    whole = near.where(F.col("c_whole") <= n_steps).select(
        *key, F.col("c_whole").alias("step"), F.col("n").alias("delta"))

    crossed = keep_where(near, F.col("c_touch") < F.col("c_whole"),
                         [*key, "cx", "cy", "gx", "gy", "n", "nf", "c_whole"])
    # Refine only where it pays: when the points of crossed coarse cells clearly outnumber
    # the fine cells the refinement would add (one small aggregate, read back).
    load = crossed.agg(F.sum("n").alias("points"), F.sum("nf").alias("fine")).first()
    refined = bool(load["points"]) and load["points"] > refine_gain * (load["fine"] or 0)
    if refined:
        sub = _with_bounds(crossed.drop("n", "nf").join(materialize(fine), ["gx", "gy"], "inner"),
                           "fx", "fy", h, rs, "f_")
        sub = sub.withColumn("f_end", F.least("f_whole", "c_whole"))
        sub = materialize(sub.select(*key, "cx", "cy", "fx", "fy", "n", "c_whole", "f_whole", "f_touch", "f_end"))
        fine_events = _spans(sub, key, "f_whole", "c_whole", "n", n_steps)
        probe = keep_where(sub, F.col("f_touch") < F.col("f_end"), [*key, "cx", "cy", "fx", "fy", "f_end"])
        cell = ["fx", "fy"]
    else:
        fine_events = None
        probe = crossed.select(*key, "cx", "cy", "gx", "gy", F.col("c_whole").alias("f_end"))
        pts = pts.withColumns({"gx": F.floor(F.col("fx") / refine), "gy": F.floor(F.col("fy") / refine)})
        cell = ["gx", "gy"]
    if is_small(probe, broadcast_rows):
        # Points probe the broadcast list of (centre, crossed cell) where they lie: no
        # shuffle of points, and a hot position is spread over the scan's tasks.
        opened = pts.join(F.broadcast(probe), cell, "inner")
    else:
        # Too many crossed cells to broadcast: collapse duplicate positions first, so the
        # shuffle join carries one weighted row per distinct position.
        pos = pts.groupBy(*cell, "x", "y").agg(F.sum("w").alias("w"))
        opened = split_join(pos, probe, cell)
    opened = opened.withColumn("d", _dist(F.col("x"), F.col("y"), F.col("cx"), F.col("cy")))
    opened = opened.select(*key, "w", "f_end", _first_step(rs, lambda r: F.col("d") <= r).alias("s_in"))
    point_events = _spans(opened, key, "s_in", "f_end", "w", n_steps)

    events = whole.unionByName(point_events)
    if fine_events is not None:
        events = events.unionByName(fine_events)
    deltas = events.groupBy(*key, "step").agg(F.sum("delta").alias("delta"))
    step_rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(r).alias("distance"))
                          for i, r in steps])
    grid = centres.select(*key).withColumn("s", F.explode(step_rows)).select(
        *key, F.col("s.step").alias("step"), F.col("s.distance").alias("distance"))
    running = Window.partitionBy(*key).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(deltas, [*key, "step"], "left").withColumn(
        "count", F.sum(F.coalesce("delta", F.lit(0))).over(running))
    return out.select(*key, "step", "distance", F.col("count").cast("bigint").alias("count"))


def radius_steps(width: float | None, height: float | None, steps: int = 10,
                 fraction: float = 0.01) -> list[float]:
    """The co-location radii: ``i * (fraction * max(width, height)) / steps`` for i = 1..steps."""
    if width is None or height is None or (isinstance(width, float) and math.isnan(width)):
        return []
    m = max(width, height)
    return [i * (fraction * m) / steps for i in range(1, steps + 1)]
