"""Nearest centres: few are looked at, however many there are and however far away."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geogrid.operators.nearest import LEVELS, _tile_pairs, nearest_centres


def test_far_cells_meet_few_centres(spark):
    centre_cells = spark.range(2500).select((F.col("id") % 50).alias("ix"), F.floor(F.col("id") / 50).alias("iy"))
    cells = spark.createDataFrame([(-20000, -9000), (7, 30000), (25, 25)], "ix long, iy long")
    found = {(r.ix, r.iy): r["count"] for r in _tile_pairs(cells, centre_cells, LEVELS).groupBy("ix", "iy").count().collect()}
    assert set(found) == {(-20000, -9000), (7, 30000), (25, 25)} and max(found.values()) <= 250


def test_nearest_of_crowded_and_far_centres(spark):
    centres = [(i, i * 37 % 5000 * 1.5, i * 91 % 4999 * 1.5) for i in range(4500)] + [(9999, 0.0, 0.0), (-1, 3e7, -3e7)]
    points = [(0, -8e6, 5e6), (1, 0.0, 0.0), (2, 3000.2, 2999.9), (3, 3000.2, 2999.9), (4, 2e7, -2e7), (5, 1e9, 0.0)]
    got = nearest_centres(spark.createDataFrame(centres, "key int, cx double, cy double"), spark.createDataFrame(points, "id int, x double, y double"), ("key",))
    want = {i: min((math.sqrt((x - a) ** 2 + (y - b) ** 2), k) for k, a, b in centres) for i, x, y in points}
    assert {r.id: (r.distance, r.key) for r in got.collect()} == want
