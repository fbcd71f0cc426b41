"""Shapefile decoding, ring grouping, centroids and projections of landmark shapes."""

from __future__ import annotations

import math

import pytest

from geogrid.functions.mercator import mercator_x, mercator_y
from geogrid.operators import geometry as geo
from geogrid.sources import shapefiles as shp
from shapes import record, shapefile

# Clockwise L-shape (an outer ring) and an anticlockwise unit-square hole inside it.
L_SHAPE = [(0, 0), (0, 6), (3, 6), (3, 3), (6, 3), (6, 0), (0, 0)]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]


def _files(spark, files):
    return spark.createDataFrame(list(files.items()), "file_name string, content binary")


def test_complete_files_decode_and_broken_ones_are_rejected(spark):
    good = shapefile([record(5, [L_SHAPE]), record(0), record(5, [L_SHAPE, HOLE])])
    points = shapefile([record(1, points=[(1.5, 2.5)]), record(8, points=[(0, 0), (2, 4)])], 1)
    lines = shapefile([record(3, [[(0, 0), (3, 4)], [(10, 10), (10, 10)]])], 3)
    # Made-up damaged files: one cut short, one with a wrong declared length, one not a shapefile.
    cut = good[:-30]
    lying = shapefile([record(5, [L_SHAPE])], declared_words=999)
    files = _files(spark, {"a.shp": good, "p.shp": points, "l.shp": lines, "cut.shp": cut,
                           "lying.shp": lying, "junk.shp": b"not a shapefile at all" * 10})
    rejects = {r.file_name for r in shp.shapefile_rejects(files).collect()}
    assert rejects == {"cut.shp", "lying.shp", "junk.shp"}
    v = shp.read_geometries(files)
    kinds = {(r.file_name, r.record_no): r.kind for r in v.select("file_name", "record_no", "kind").distinct().collect()}
    assert kinds == {("a.shp", 1): "polygon", ("a.shp", 3): "polygon", ("p.shp", 1): "point",
                     ("p.shp", 2): "multipoint", ("l.shp", 1): "polyline"}
    seqs = sorted((r.part, r.seq) for r in v.where("file_name = 'a.shp' AND record_no = 3").collect())
    assert seqs == [(0, i) for i in range(7)] + [(1, i) for i in range(5)]


def test_centroids_follow_area_holes_and_length(spark):
    files = _files(spark, {
        "a.shp": shapefile([record(5, [L_SHAPE]), record(5, [L_SHAPE, HOLE]),
                            record(5, [[(0, 0), (1, 1), (2, 2), (0, 0)]])]),
        "p.shp": shapefile([record(1, points=[(1.5, 2.5)]), record(8, points=[(0, 0), (2, 4)])], 1),
        "l.shp": shapefile([record(3, [[(0, 0), (3, 4)], [(10, 10), (10, 10)]])], 3),
    })
    got = {(r.file_name, r.record_no): (r.lon, r.lat) for r in geo.centroids(shp.read_geometries(files)).collect()}
    expect = {("a.shp", 1): (2.5, 2.5), ("a.shp", 2): (33 / 13, 33 / 13),
              ("p.shp", 1): (1.5, 2.5), ("p.shp", 2): (1.0, 2.0), ("l.shp", 1): (1.5, 2.0)}
    for k, (x, y) in expect.items():
        assert got[k][0] == pytest.approx(x) and got[k][1] == pytest.approx(y), k
    # Zero-area ring: length-weighted edge midpoints, closing edge included.
    assert got[("a.shp", 3)] == pytest.approx((1.0, 1.0))


def test_rings_are_closed_classified_and_grouped(spark):
    open_ring = L_SHAPE[:-1]
    far_hole = [(20, 20), (21, 20), (21, 21), (20, 21)]
    anticlockwise_outer = list(reversed(L_SHAPE))
    files = _files(spark, {"a.shp": shapefile([record(5, [open_ring, HOLE, far_hole]),
                                               record(5, [anticlockwise_outer])])})
    parts = {r.record_no: r.parts for r in geo.polygon_parts(shp.read_geometries(files)).collect()}
    p1 = parts[1]
    assert len(p1) == 2
    assert [len(ring) for ring in p1[0]] == [7, 5]
    assert (p1[0][0][-1].x, p1[0][0][-1].y) == (0.0, 0.0)
    assert [(v.x, v.y) for v in p1[1][0]] == far_hole + [far_hole[0]]
    assert len(parts[2]) == 1 and len(parts[2][0]) == 1


def test_web_mercator_of_a_known_point(spark):
    df = spark.createDataFrame([(-74.0, 40.7), (0.0, 86.0)], "lon double, lat double")
    got = df.select(mercator_x("lon").alias("x"), mercator_y("lat").alias("y")).collect()
    assert got[0].x == pytest.approx(-8237642.319, abs=1e-3)
    assert got[0].y == pytest.approx(4968191.930, abs=1e-3)
    assert got[1].y is None


def test_polygon_vertices_keep_order(spark):
    files = _files(spark, {"a.shp": shapefile([record(5, [L_SHAPE, HOLE])])})
    parts = geo.polygon_parts(shp.read_geometries(files))
    v = geo.polygon_vertices(parts).orderBy("part", "ring", "seq").collect()
    assert [(r.ring, r.seq, r.lon, r.lat) for r in v][:2] == [(0, 0, 0.0, 0.0), (0, 1, 0.0, 6.0)]
    assert len(v) == 12 and math.isclose(v[-1].lon, 1.0)
