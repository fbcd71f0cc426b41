"""Density clusters against a plain version that compares all points."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geogrid.operators import density
from geogrid.operators.density import density_clusters
from geogrid.plans import colocation, places


def plain_clusters(ids, points, radius, least):
    """(core, cluster) of every point by its id."""
    order = np.argsort(ids)
    ids, points = np.asarray(ids)[order], np.asarray(points, dtype=float).reshape(-1, 2)[order]
    near = lambda i: np.sqrt(((points - points[i]) ** 2).sum(axis=1))
    core = np.array([(near(i) <= radius).sum() >= least for i in range(len(ids))], dtype=bool)
    cluster = np.full(len(ids), -1)
    for i in range(len(ids)):  # by ascending id, so a cluster is found from its least core point
        if core[i] and cluster[i] < 0:
            found, cluster[i] = [i], ids[i]
            while found:
                fresh = np.flatnonzero((near(found.pop()) <= radius) & core & (cluster < 0))
                cluster[fresh] = ids[i]
                found += fresh.tolist()
    out = {}
    for i in range(len(ids)):
        own = int(cluster[i]) if core[i] else None
        if not core[i] and core.any():
            distance, other = min(zip(near(i)[core].tolist(), cluster[core].tolist()))
            own = other if distance <= radius else None
        out[int(ids[i])] = (bool(core[i]), own)
    return out


@pytest.mark.parametrize("split", [None, 1, 6])
def test_clusters_of_made_up_points(spark, split):
    rng = np.random.default_rng(8)
    crowds = [rng.normal(c, s, (n, 2)) for c, s, n in (((0, 0), 4, 150), ((30, 0), 5, 60), ((-400, 90), 1, 30), ((200, 200), 90, 90))]
    chain = [(i * 9.0, -100.0) for i in range(60) for _ in range(3)]  # each only reaches the next ones
    points = np.concatenate([*crowds, chain, [(1e7, -1e7), (0.0, 0.0), (-0.0, 0.0)], np.full((40, 2), 77.0)]).round(1)
    ids = rng.permutation(len(points)) * 3
    rows = spark.createDataFrame([(int(i), float(x), float(y), "x") for i, (x, y) in zip(ids, points)], "id long, x double, y double, weight string")
    got = {r["id"]: (r["core"], r["cluster"]) for r in density_clusters(rows, 10.0, 6, split).collect()}
    assert got == plain_clusters(ids, points, 10.0, 6)
    assert len({c for _, c in got.values()}) > 4


def test_points_without_a_crowd(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "id long, x double, y double")
    assert {(r["core"], r["cluster"]) for r in density_clusters(rows, 10.0, 3).collect()} == {(False, None)}
    assert density_clusters(rows.limit(0), 10.0, 3).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pickup_clusters(spark, data_root, name):
    folder = os.path.join(data_root, name)
    trips = colocation.export_trips(spark, folder).collect()
    want = plain_clusters([t.line_no for t in trips], [(t.x, t.y) for t in trips], 200, max(5, len(trips) / 1000))
    assert {r.line_no: (r.core, r.cluster) for r in places.cluster_pickups(spark, folder).collect()} == want


def test_repeated_cells_are_never_broadcast(spark):
    cells = spark.range(400).select((F.col("id") % 20).alias("cx"), F.floor(F.col("id") / 20).alias("cy")).distinct()
    pairs = density._cell_pairs(cells, cells.withColumnsRenamed({"cx": "ox", "cy": "oy"}), 1)
    got = {tuple(r) for r in pairs.select("cx", "cy", "ox", "oy").collect()}
    near = lambda a, b: max(abs(a) - 1, 0) ** 2 + max(abs(b) - 1, 0) ** 2 <= 2
    assert got == {(a, b, c, d) for a in range(20) for b in range(20) for c in range(20) for d in range(20) if near(a - c, b - d)}
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
