"""What holds each point is found as by testing every pair, and no pairs are made for it."""

from __future__ import annotations

import numpy as np
import pytest

from geogrid.operators.point_tree import first_holders, point_tree, polygon_sums
from geogrid.operators.range_count import polygon_counts


@pytest.mark.parametrize("n, zones", [(1, 1), (5, 3), (300, 200), (900, 5000)])
def test_first_holders(n, zones):
    rng = np.random.default_rng(n)
    (x, y), (x0, y0), (w, h) = (rng.integers(low, high, (2, k)) / 10 for low, high, k in ((0, 60, n), (-5, 60, zones), (0, 20, zones)))
    order, boxes = point_tree(x, y)
    holds = (x0 <= x[:, None]) & (x[:, None] <= x0 + w) & (y0 <= y[:, None]) & (y[:, None] <= y0 + h)
    want = np.where(holds.any(axis=1), holds.argmax(axis=1), zones)
    assert first_holders(boxes, x0, y0, x0 + w, y0 + h).tolist() == want[order].tolist()


def covered(edges, x, y):
    ax, ay, bx, by = edges.T
    x, y = x[:, None], y[:, None]
    side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    touches = (side == 0) & (np.minimum(ax, bx) <= x) & (x <= np.maximum(ax, bx)) & (np.minimum(ay, by) <= y) & (y <= np.maximum(ay, by))
    crosses = ((ay > y) != (by > y)) & ((side > 0) == (by > ay))
    return touches.any(axis=1) | (crosses.sum(axis=1) % 2 == 1)


@pytest.fixture(scope="module")
def shapes():
    """Points and polygons of one or two rings that may cross themselves, all on a small lattice."""
    rng = np.random.default_rng(8)
    ring = lambda corners: np.concatenate([corners, np.roll(corners, -1, axis=0)], axis=1)
    polygons = [np.concatenate([ring(rng.integers(-5, 65, (rng.integers(1, 9), 2)) / 4) for _ in range(1 + i % 2)]) for i in range(60)]
    return *(rng.integers(0, 60, (2, 700)) / 4), polygons


def test_polygon_sums(shapes):
    x, y, polygons = shapes
    weights = np.arange(len(x))
    order, boxes = point_tree(x, y)
    found = polygon_sums(boxes, weights[order], tuple(np.concatenate(polygons).T), np.array([len(p) for p in polygons]))
    assert found.tolist() == [weights[covered(p, x, y)].sum() for p in polygons]


@pytest.mark.parametrize("part_rows", [500_000, 20])
def test_polygon_counts(spark, shapes, part_rows):
    x, y, polygons = shapes
    shape_rows = spark.createDataFrame([(i, [tuple(map(float, e)) for e in p]) for i, p in enumerate(polygons)],
                                       "id int, edges array<struct<ax: double, ay: double, bx: double, by: double>>")
    point_rows = spark.createDataFrame([*zip(x.tolist(), y.tolist())], "lon double, lat double")
    found = polygon_counts(shape_rows, point_rows, ["id"], 5.0, part_rows)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().split("FlatMapCoGroupsInArrow")[0]
    assert {r["id"]: r["count"] for r in found.collect()} == {i: n for i, p in enumerate(polygons) if (n := covered(p, x, y).sum())}
