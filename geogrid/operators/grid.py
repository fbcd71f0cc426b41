"""The space-time cube behind the hot-cell analysis, and its Getis-Ord Gi* scores.

Trips are binned into cells of ``step`` degrees by ``floor(lon / step)`` and
``floor(lat / step)`` in double arithmetic (so latitude 40.51 falls in cell 4050, not 4051),
with the day of month (or of year) as the third axis. Only the cells of a fixed grid take part.

Every operator after ``cell_counts`` works on occupied cells only, whose number is bounded by
the grid (81 x 41 x 31 = 102,951 by default), not by the number of trips. The one wide step is
the first aggregation, which Spark combines map-side, so a cell holding a third of all trips
costs no more than any other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A fixed space-time grid: inclusive index ranges on each axis and the cell size."""

    step: float = 0.01
    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31
    time_axis: str = "day_of_month"

    @property
    def n_cells(self) -> int:
        return ((self.max_x - self.min_x + 1) * (self.max_y - self.min_y + 1)
                * (self.max_z - self.min_z + 1))


DAY_OF_MONTH_GRID = Grid()
DAY_OF_YEAR_GRID = Grid(max_z=366, time_axis="day_of_year")
HOUR_GRID = Grid(min_z=0, max_z=23, time_axis="hour")
WEEK_GRID = Grid(min_z=0, max_z=52, time_axis="week")

# Weight of every cell in the Gi* numerator: the size of a full 3 x 3 x 3 block.
BLOCK_WEIGHT = 27


def cell_index(c: Column | str, step: float) -> Column:
    """floor(c / step) as an int, by double division; null if it does not fit an int."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(float(step))).try_cast("int")


def time_index(ts: Column | str, axis: str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    if axis == "day_of_month":
        return F.dayofmonth(ts)
    if axis == "day_of_year":
        return F.dayofyear(ts)
    if axis == "hour":
        return F.hour(ts)
    if axis == "week":
        return F.floor((F.dayofyear(ts) - 1) / 7).cast("int")
    raise ValueError(f"unknown time axis {axis!r}")


def assign_cells(points: DataFrame, step: float = 0.01) -> DataFrame:
    """Add the spatial cell ``x, y`` of each point; no range filter."""
    return points.withColumns({"x": cell_index("lon", step), "y": cell_index("lat", step)})


def assign_day_of_month(trips: DataFrame) -> DataFrame:
    """Add ``z``, the calendar day of month of ``pickup_ts`` (months and years fold together)."""
    return trips.withColumn("z", F.dayofmonth("pickup_ts"))


def assign_day_of_year(trips: DataFrame) -> DataFrame:
    """Add ``z``, the day of year of ``pickup_ts`` (years fold together)."""
    return trips.withColumn("z", F.dayofyear("pickup_ts"))


def clip_to_grid(trips: DataFrame, grid: Grid = DAY_OF_MONTH_GRID) -> DataFrame:
    """Bin trips (``lon, lat, pickup_ts``) into ``x, y, z`` and keep those inside the grid.

    The test is on the cell index, ends included.
    """
    binned = trips.withColumns({
        "x": cell_index("lon", grid.step),
        "y": cell_index("lat", grid.step),
        "z": time_index("pickup_ts", grid.time_axis),
    })
    return binned.where(
        F.col("x").between(grid.min_x, grid.max_x)
        & F.col("y").between(grid.min_y, grid.max_y)
        & F.col("z").between(grid.min_z, grid.max_z)
    )


def cell_flows(ends: DataFrame, grid: Grid = DAY_OF_MONTH_GRID) -> DataFrame:
    """Trips per pair of cells, from ``lon, lat`` to ``to_lon, to_lat``, both inside the grid."""
    cells = ends.select(
        cell_index("lon", grid.step).alias("from_x"), cell_index("lat", grid.step).alias("from_y"),
        cell_index("to_lon", grid.step).alias("to_x"), cell_index("to_lat", grid.step).alias("to_y"))
    inside = (F.col("from_x").between(grid.min_x, grid.max_x) & F.col("from_y").between(grid.min_y, grid.max_y)
              & F.col("to_x").between(grid.min_x, grid.max_x) & F.col("to_y").between(grid.min_y, grid.max_y))
    return cells.where(inside).groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("trips"))


def cell_counts(cells: DataFrame) -> DataFrame:
    """Trips per occupied cell: ``x, y, z, count``; repeated trip rows all count."""
    return cells.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("count"))


def grid_moments(counts: DataFrame, grid: Grid = DAY_OF_MONTH_GRID) -> DataFrame:
    """Mean and population standard deviation of counts over all grid cells, empty included.

    One row: ``n_cells, occupied, total, total_sq, mean, std``; ``total_sq`` is null beyond a bigint. ``avg``/``stddev_pop`` over
    the occupied cells would miss the empty ones, so the two sums are divided by the grid size.
    """
    n = float(grid.n_cells)
    # A busy cell's squared count exceeds a bigint from three billion trips on.
    wide = F.col("count").cast("decimal(19,0)")
    square = (wide * wide).cast("decimal(38,0)")
    sums = counts.agg(
        F.count(F.lit(1)).alias("occupied"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(square), F.lit(0)).alias("total_sq"),
    )
    mean = F.col("total") / F.lit(n)
    var = F.col("total_sq").cast("double") / F.lit(n) - mean * mean
    return sums.select(
        F.lit(grid.n_cells).cast("bigint").alias("n_cells"),
        "occupied", "total", F.col("total_sq").try_cast("bigint").alias("total_sq"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"),
    )


def _block_offsets(df: DataFrame) -> DataFrame:
    """Repeat each row for the 27 offsets ``dx, dy, dz`` in {-1, 0, 1}^3."""
    unit = F.sequence(F.lit(-1), F.lit(1))
    return (df.withColumn("dx", F.explode(unit))
              .withColumn("dy", F.explode(unit))
              .withColumn("dz", F.explode(unit)))


def neighbour_join(counts: DataFrame) -> DataFrame:
    """Every ordered pair of occupied cells at most 1 apart on each axis, self included.

    Columns: ``x, y, z, nx, ny, nz, n_count`` with ``n_count`` the neighbour's count. The
    band join is an equi-join on the 27 scattered offsets, linear in the number of cells.
    """
    probes = _block_offsets(counts.select("x", "y", "z")).select(
        "x", "y", "z",
        (F.col("x") + F.col("dx")).alias("nx"),
        (F.col("y") + F.col("dy")).alias("ny"),
        (F.col("z") + F.col("dz")).alias("nz"),
    )
    others = counts.select(
        F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"),
        F.col("count").alias("n_count"),
    )
    return probes.join(others, ["nx", "ny", "nz"], "inner").select(
        "x", "y", "z", "nx", "ny", "nz", "n_count"
    )


def neighbour_sums(counts: DataFrame) -> DataFrame:
    """Each occupied cell's count, block sum ``s`` and number of occupied ``neighbours``.

    No join: every cell sends its count to the 27 cells whose block contains it, and the
    sums are grouped by receiving cell; receivers that are not occupied are dropped.
    """
    sent = _block_offsets(counts).select(
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("z") + F.col("dz")).alias("z"),
        "count",
        ((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0)).alias("own"),
    )
    sums = sent.groupBy("x", "y", "z").agg(
        F.sum(F.when(F.col("own"), F.col("count"))).alias("own_count"),
        F.sum("count").alias("s"),
        F.count(F.lit(1)).cast("int").alias("neighbours"),
    )
    return sums.where(F.col("own_count").isNotNull()).select(
        "x", "y", "z", F.col("own_count").alias("count"), "s", "neighbours"
    )


def gi_star(counts: DataFrame, grid: Grid = DAY_OF_MONTH_GRID) -> DataFrame:
    """Getis-Ord Gi* of every occupied cell, with weight 27 for every cell.

    score = (s - 27 mean) / (std sqrt((27 N - 27^2) / (N - 1))), N the grid size; null when
    std is 0. The moments enter as one scalar subquery, computed once.
    """
    return neighbour_sums(counts).select("x", "y", "z", "count", "s", _score(F.col("s"), counts, grid).alias("score"))


def _score(s: Column, counts: DataFrame, grid: Grid) -> Column:
    n = float(grid.n_cells)
    w = float(BLOCK_WEIGHT)
    moments = grid_moments(counts, grid).select(F.struct("mean", "std").alias("m")).scalar()
    denom = moments.getField("std") * F.lit(math.sqrt((w * n - w * w) / (n - 1.0)))
    return F.when(moments.getField("std") > 0, (s - F.lit(w) * moments.getField("mean")) / denom)


def emerging_cells(counts: DataFrame, grid: Grid = WEEK_GRID) -> DataFrame:
    """How hot each occupied ``x, y`` is in the last period, and whether its block sums rise or fall.

    Columns: ``x, y, score`` (Gi* of the last period), ``mk_s`` and ``trend`` (Mann-Kendall sum and
    its standard score, corrected for ties). Only periods ``z`` with trips somewhere count; there are
    at most as many as the grid has, and each cell's series is one short array.
    """
    periods = [r[0] for r in counts.select("z").distinct().orderBy("z").collect()]
    n = len(periods)
    used = replace(grid, min_z=1, max_z=max(n, 1))  # as many cells as the periods in use have
    sums = _block_offsets(counts).groupBy(
        (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"), (F.col("z") + F.col("dz")).alias("z"),
    ).agg(F.sum("count").alias("s"))
    by_cell = sums.join(counts.select("x", "y").distinct(), ["x", "y"], "left_semi").groupBy("x", "y").agg(
        F.map_from_entries(F.collect_list(F.struct("z", "s"))).alias("at"))
    zs = F.array(*map(F.lit, periods)).cast("array<int>")
    series = by_cell.select("x", "y", F.transform(zs, lambda z: F.coalesce(F.col("at")[z], F.lit(0))).alias("series"))
    later = "aggregate(slice(series, i + 2, size(series)), 0L, (a, v) -> a + cast(sign(v - series[i]) as bigint))"
    ties = "size(filter(series, v -> v = u))"
    series = series.withColumns({
        "mk_s": F.expr(f"aggregate(sequence(0, size(series) - 1), 0L, (total, i) -> total + {later})"),
        "tied": F.expr(f"aggregate(series, 0L, (total, u) -> total + ({ties} - 1) * (2 * {ties} + 5))"),
    })
    variance = (F.lit(n * (n - 1) * (2 * n + 5)) - F.col("tied")) / 18
    trend = F.when(F.col("mk_s") == 0, F.lit(0.0)).otherwise((F.col("mk_s") - F.sign("mk_s")) / F.sqrt(variance))
    return series.select("x", "y", _score(F.element_at("series", -1), counts, used).alias("score"), "mk_s", trend.alias("trend"))


def top_cells(scores: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` cells of highest score, ties broken by ``x, y, z`` ascending (top-k, no full sort)."""
    return (scores.where(F.col("score").isNotNull())
                  .orderBy(F.desc("score"), "x", "y", "z")
                  .limit(k))
