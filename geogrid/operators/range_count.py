"""Weights of points per rectangle or polygon, without making the pairs of both.

Where shapes overlap much, pairs grow with the product of both tables. Here the points and shapes of a
grid tile meet in one group. Each rectangle looks up its sum in a table of the points' order (a wavelet
matrix), in a number of steps that only grows with the logarithm of the points. Polygons, and rectangles
that share no point, go down a tree of the points instead.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from geogrid.operators.point_tree import first_holders, point_tree, polygon_sums
from geogrid.operators.range_join import DEFAULT_TILE, ZoneTiles, point_tiles, prepare_zones
from geogrid.tables import fresh_path, materialize

TILE = ["level", "tx", "ty"]
BOUNDS = ["min_x", "min_y", "max_x", "max_y"]
# Side of the tiles, in degrees, in which city zones are counted: most zones meet few of them, and each needs one level only.
COUNT_TILE = 0.04
# Points of a tile that one task takes at a time, and sums that are looked up at once.
PART_ROWS = 500_000
LOOKUPS = 1 << 18


def rank_sums(ranks: np.ndarray, weights: np.ndarray) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A function (start, end, below) that sums ``weights[start:end]`` where ``ranks`` are less than ``below``."""
    total = lambda a: np.concatenate([[0], np.cumsum(a)])
    levels = []
    for bit in reversed(range(len(ranks).bit_length())):
        low = (ranks >> bit) & 1 == 0
        levels.append((bit, total(low), total(np.where(low, weights, 0))))
        order = np.concatenate([np.flatnonzero(low), np.flatnonzero(~low)])
        ranks, weights = ranks[order], weights[order]

    def sums(start: np.ndarray, end: np.ndarray, below: np.ndarray) -> np.ndarray:
        found = np.zeros(len(start), dtype=np.int64)
        for bit, before, weight in levels:
            high = (below >> bit) & 1 == 1
            found += np.where(high, weight[end] - weight[start], 0)
            start, end = (np.where(high, i - low + before[-1], low) for i, low in ((start, before[start]), (end, before[end])))
        return found

    return sums


def _count_tile(points: pa.Table, zones: pa.Table, by: list[str]) -> pa.Table:
    """(rectangle, ``by``, count) of the ``zones`` and ``points`` of one tile."""
    lon, lat, weight = (points[c].to_numpy() for c in ("lon", "lat", "weight"))
    groups = np.zeros(len(points), dtype=np.int64)
    for c in by:
        values = points[c].combine_chunks().dictionary_encode(null_encoding="encode")
        groups = groups * len(values.dictionary) + values.indices.to_numpy()
    _, first, groups = np.unique(groups, return_index=True, return_inverse=True)
    codes, xs, ys = np.arange(len(first)), np.sort(lon), np.sort(lat)
    place = groups * (len(xs) + 1) + np.searchsorted(xs, lon)
    order = np.argsort(place, kind="stable")
    place = place[order]
    sums = rank_sums(np.searchsorted(ys, lat)[order], weight[order])
    edge = lambda values, bound, side: np.searchsorted(values, zones[bound].to_numpy(), side)
    x0, x1, y0, y1 = edge(xs, "min_x", "left"), edge(xs, "max_x", "right"), edge(ys, "min_y", "left"), edge(ys, "max_y", "right")
    found, block = [], max(1, LOOKUPS // max(1, len(codes)))
    for at in range(0, len(zones), block):
        zone, code = (a.ravel() for a in np.meshgrid(np.arange(at, min(at + block, len(zones))), codes, indexing="ij"))
        start, end = (np.searchsorted(place, code * (len(xs) + 1) + x[zone]) for x in (x0, x1))
        some = np.flatnonzero(start < end)
        zone, code, start, end = zone[some], code[some], start[some], end[some]
        count = sums(start, end, y1[zone]) - sums(start, end, y0[zone])
        some = np.flatnonzero(count)
        found.append((zone[some], first[code[some]], count[some]))
    zone, point, count = map(np.concatenate, zip(*found))
    groups = points.select(by).take(point)
    return pa.table([zones["rectangle"].take(zone), *groups.columns, count], ["rectangle", *by, "count"])


def per_tile(zt: ZoneTiles, points: DataFrame, by: tuple[str, ...], columns: list[str], schema: StructType,
             found: Callable[[pa.Table, pa.Table], pa.Table], part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of ``schema`` that ``found`` makes of the points and the zones of each tile.

    ``found`` gets points as ``lon, lat, by, weight``, one row for all at one position, and the zones' ``columns``; neither
    is empty. Tiles with very many points are dealt to several tasks.
    """
    path = fresh_path(points.sparkSession, "positions")  # read twice, but the points are parsed once
    points.groupBy("lon", "lat", *by).agg(F.count("*").alias("weight")).write.parquet(path)
    weighted = point_tiles(points.sparkSession.read.parquet(path), zt.levels, zt.tile)
    sizes = materialize(weighted.groupBy(*TILE).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")))
    large = F.broadcast(sizes.where("parts > 1"))
    weighted = weighted.join(large, TILE, "left").withColumn("part", F.pmod(F.xxhash64("lon", "lat", *by), F.coalesce("parts", F.lit(1))).cast("int"))
    zones = zt.table.select(*TILE, *columns).join(sizes, TILE)
    zones = zones.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def of_tile(some: pa.Table, held: pa.Table) -> pa.Table:
        return found(some, held) if len(some) and len(held) else to_arrow_schema(schema).empty_table()

    key = [*TILE, "part"]
    return weighted.drop("parts").groupBy(*key).cogroup(zones.groupBy(*key)).applyInArrow(of_tile, schema)


def range_counts(zt: ZoneTiles, points: DataFrame, by: tuple[str, ...] = (), part_rows: int = PART_ROWS) -> DataFrame:
    """Pairs of prepared zones and ``points`` (lon, lat) that they hold, per rectangle text and ``by``: ``count``."""
    schema = StructType([zt.table.schema["rectangle"], *(points.schema[c] for c in by), StructField("count", LongType())])
    counts = per_tile(zt, points, by, ["rectangle", *BOUNDS], schema, lambda some, held: _count_tile(some, held, list(by)), part_rows)
    return counts.groupBy("rectangle", *by).agg(F.sum("count").alias("count"))


def first_zone_counts(zt: ZoneTiles, points: DataFrame, order: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """``points`` (lon, lat) per prepared zone, each counted only in the first zone, by the columns ``order``, that holds it: ``*order, count``."""
    schema = StructType([*(points.schema[c] for c in ("lon", "lat")), StructField("weight", LongType()), *(zt.table.schema[c] for c in order)])

    def first(some: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by([(c, "ascending") for c in order])
        place, boxes = point_tree(some["lon"].to_numpy(), some["lat"].to_numpy())
        zone = first_holders(boxes, *(held[c].to_numpy() for c in BOUNDS))
        taken = zone < len(held)
        return pa.table([*some.select(["lon", "lat", "weight"]).take(place[taken]).columns, *held.select(order).take(zone[taken]).columns], schema.names)

    taken = per_tile(zt, points, (), [*order, *BOUNDS], schema, first, part_rows)
    if len(zt.levels) > 1:  # a point has a tile, and maybe a zone, at each level
        taken = taken.groupBy("lon", "lat").agg(F.first("weight").alias("weight"), F.min(F.struct(*order)).alias("zone")).select("weight", "zone.*")
    return taken.groupBy(*order).agg(F.sum("weight").alias("count"))


def polygon_counts(polygons: DataFrame, points: DataFrame, key: list[str], tile: float = DEFAULT_TILE, part_rows: int = PART_ROWS) -> DataFrame:
    """``points`` (lon, lat) that each of the ``polygons`` (``key``, edges) covers, if any: ``*key, count``.

    ``tile`` is the side of the tiles, in the units of the coordinates.
    """
    boxes = polygons.select(*key, "edges", F.array_min("edges.ax").alias("min_x"), F.array_max("edges.ax").alias("max_x"),
                            F.array_min("edges.ay").alias("min_y"), F.array_max("edges.ay").alias("max_y"))
    schema = StructType([*(polygons.schema[c] for c in key), StructField("count", LongType())])

    def covered(some: pa.Table, held: pa.Table) -> pa.Table:
        place, tree = point_tree(some["lon"].to_numpy(), some["lat"].to_numpy())
        edges = held["edges"].combine_chunks()
        ends = [edges.flatten().field(c).to_numpy() for c in ("ax", "ay", "bx", "by")]
        count = polygon_sums(tree, some["weight"].to_numpy()[place], ends, edges.value_lengths().to_numpy())
        covering = np.flatnonzero(count)
        return pa.table([*held.select(key).take(covering).columns, count[covering]], schema.names)

    counts = per_tile(prepare_zones(boxes, tile), points, (), [*key, "edges"], schema, covered, part_rows)
    return counts.groupBy(*key).agg(F.sum("count").alias("count"))
