"""Queries without reference SQL, checked against plain-Python versions on the small tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from geogrid.operators import raster
from geogrid.plans import colocation, landmarks, overlay_map


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def inputs(spark, folder):
    trips = [(r.line_no, r.x, r.y) for r in colocation.export_trips(spark, folder).collect()]
    centres = [((r.file_name, r.record_no), r.cx, r.cy) for r in colocation.landmark_centres(spark, folder).collect()]
    return trips, centres


def test_distance_join(spark, folder, inputs):
    trips, centres = inputs
    got = sorted((r.file_name, r.record_no, r.line_no) for r in colocation.distance_join(spark, folder, 2000.0).collect())
    want = sorted((k[0], k[1], t) for k, cx, cy in centres for t, x, y in trips
                  if math.sqrt((x - cx) ** 2 + (y - cy) ** 2) <= 2000.0)
    assert got == want and want


def test_pair_counts_and_report(spark, folder, inputs):
    trips, centres = inputs
    xs, ys = [t[1] for t in trips], [t[2] for t in trips]
    w, h = max(xs) - min(xs), max(ys) - min(ys)
    radii = [i * (0.01 * max(w, h)) / 10 for i in range(1, 11)]
    d = [math.sqrt((x - cx) ** 2 + (y - cy) ** 2) for _, cx, cy in centres for _, x, y in trips]
    want = [sum(1 for v in d if v <= r) for r in radii]
    got = {r.step: r.pairs for r in colocation.pair_counts(spark, folder).collect()}
    assert [got[i] for i in range(1, 11)] == want
    report = {r.step: r for r in colocation.colocation_report(spark, folder).collect()}
    for i, r in enumerate(radii, start=1):
        L = math.sqrt(want[i - 1] * w * h / (len(centres) * len(trips)) / math.pi)
        assert report[i].observed_l == pytest.approx(L)
        assert report[i].status == ("Co-located" if L - r > 0 else "Dispersed")


def test_pixels_heat_and_extent(spark, folder, inputs):
    trips, _ = inputs
    verts = [(r.x, r.y) for r in landmarks.to_web_mercator_polygons(spark, folder).collect() if r.x is not None]
    ext = landmarks.landmark_extent(spark, folder).first()
    assert (ext.min_x, ext.max_y) == (min(v[0] for v in verts), max(v[1] for v in verts))
    W = H = 1000
    width, height = ext.max_x - ext.min_x, ext.max_y - ext.min_y
    want = Counter()
    for _, x, y in trips:
        if ext.min_x <= x <= ext.max_x and ext.min_y <= y <= ext.max_y:
            px = min(math.floor((x - ext.min_x) / width * W), W - 1)
            row = min(math.floor((y - ext.min_y) / height * H), H - 1)
            want[(px, H - 1 - row)] += 1
    got = {(r.px, r.py): r["count"] for r in overlay_map.pixel_counts(spark, folder).collect()}
    assert got == dict(want)
    heat = Counter()
    for (px, py), c in want.items():
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                qx, qy = px + dx, py + dy
                if 0 <= qx < W and 0 <= qy < H:
                    heat[(qx, qy)] += c * raster.KERNEL[dx * dx + dy * dy]
    got_heat = {(r.px, r.py): r.weight for r in overlay_map.heat_surface(spark, folder).collect()}
    assert set(got_heat) == set(heat)
    assert all(got_heat[k] == pytest.approx(v) for k, v in heat.items())


def test_colocation_by_kind_sums_to_the_pooled_counts(spark, folder):
    by_kind = colocation.colocation_by_kind(spark, folder).collect()
    pooled = {r.step: r.pairs for r in colocation.pair_counts(spark, folder).collect()}
    sums = Counter()
    for r in by_kind:
        sums[r.step] += r.pairs
    assert dict(sums) == pooled
    assert {r.kind for r in by_kind} <= {"polygon", "point", "multipoint", "polyline"}
