"""Scan boxes, flow regions, kerbs and exclusive zones against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from geogrid.operators import regions, scan
from geogrid.operators.grid import Grid
from geogrid.plans import colocation, hot_cells, landmarks, places


def plain_scan(events, width, height, k):
    """The best boxes by looking at every one, as (box, pickups)."""
    counts, total = Counter(events), len(events)
    cells, days = Counter(e[:2] for e in events), Counter(e[2] for e in events)
    boxes = []
    for w, h, n in product(range(1, 11), range(1, 11), range(1, 4)):
        for x, y, d in product(range(width - w + 1), range(height - h + 1), range(min(days), max(days) + 1)):
            held = [*product(range(x, x + w), range(y, y + h))]
            seen = sum(counts[c + (t,)] for c in held for t in range(d, d + n))
            expected = sum(cells[c] for c in held) * sum(days[t] for t in range(d, d + n)) / total
            if seen > expected:
                rest = total - seen
                score = seen * math.log(seen / expected) + (rest * math.log(rest / (total - expected)) if rest else 0)
                boxes.append((-round(score, 9), w * h * n, d, x, y, x + w - 1, y + h - 1, d + n - 1, seen))
    ranked = []
    for b in sorted(boxes):
        apart = lambda o: b[7] < o[2] or o[7] < b[2] or b[5] < o[3] or o[5] < b[3] or b[6] < o[4] or o[6] < b[4]
        if len(ranked) < k and all(map(apart, ranked)):
            ranked.append(b)
    return [(b[3], b[5], b[4], b[6], b[2], b[7], b[8]) for b in ranked]


def test_scan_finds_the_best_boxes(spark):
    rng = np.random.default_rng(6)
    events = [(int(x), int(y), int(d)) for x, y, d in zip(rng.integers(0, 6, 400), rng.integers(0, 5, 400), rng.integers(0, 9, 400))]
    events += [(2, 1, 4)] * 12 + [(3, 1, 4)] * 9 + [(5, 4, 7)] * 10 + [(5, 4, 8)] * 6
    start = date(2015, 2, 25)
    rows = [(x, y, start + timedelta(d)) for x, y, d in events]
    table = spark.createDataFrame(rows + [(77, 1, start), (1, None, start), (1, 1, None)], "x int, y int, day date")
    grid = Grid(min_x=0, max_x=5, min_y=0, max_y=4)
    got = [(r.min_x, r.max_x, r.min_y, r.max_y, (r.first_day - start).days, (r.last_day - start).days, r.pickups)
           for r in scan.scan_clusters(table, grid, 5).orderBy("rank").collect()]
    assert got == plain_scan(events, 6, 5, 5)
    assert scan.scan_clusters(table.limit(0), grid).count() == 0


def plain_regions(flows):
    size, out, cells = Counter(), defaultdict(list), set()
    for *ends, trips in flows:
        a, b = tuple(ends[:2]), tuple(ends[2:])
        cells |= {a, b}
        if a != b:
            size[b] += trips
            out[a].append((trips, b))
    great = lambda c: (size[c], -c[0], -c[1])
    up = {a: b for a in out for b in [max(out[a], key=lambda f: (f[0], great(f[1])))[1]] if great(b) > great(a)}

    def centre(c):
        while c in up:
            c = up[c]
        return c

    return {(*c, size[c], *centre(c)) for c in cells}


def test_regions_follow_long_chains(spark):
    flows = [(i, 0, i + 1, 0, 10 + i) for i in range(40)] + [(5, 5, 5, 5, 3), (7, 7, 8, 8, 2), (8, 8, 7, 7, 2)]
    table = spark.createDataFrame(flows, "from_x int, from_y int, to_x int, to_y int, trips long")
    assert {tuple(r) for r in regions.flow_regions(table).collect()} == plain_regions(flows)
    assert regions.flow_regions(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_taxi_regions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    flows = [tuple(r) for r in hot_cells.cell_flows(spark, folder).collect()]
    assert {tuple(r) for r in hot_cells.flow_regions(spark, folder).collect()} == plain_regions(flows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pickups_inside_and_at_the_kerb(spark, data_root, name):
    folder = os.path.join(data_root, name)
    points = np.array([(r.x, r.y) for r in colocation.export_trips(spark, folder).collect()])
    px, py = points.T
    rings = defaultdict(list)
    for v in sorted(landmarks.to_web_mercator_polygons(spark, folder).collect(), key=lambda v: (v.part, v.ring, v.seq)):
        rings[v.file_name, v.record_no, v.part, v.ring].append((v.x, v.y))
    inside, near = defaultdict(lambda: np.zeros(len(px), dtype=int)), defaultdict(lambda: np.full(len(px), np.inf))
    for (file, record, *_), ring in rings.items():
        for (ax, ay), (bx, by) in zip(ring, ring[1:] or ring):
            dx, dy = bx - ax, by - ay
            side = dx * (py - ay) - dy * (px - ax)
            inside[file, record] ^= ((ay > py) != (by > py)) & ((side > 0) == (by > ay))
            along = np.clip(((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy or 1), 0, 1)
            near[file, record] = np.minimum(near[file, record], np.hypot(px - ax - along * dx, py - ay - along * dy))
    want = {k: (int((inside[k] > 0).sum()), int(((near[k] <= 50) & (inside[k] == 0)).sum())) for k in near}
    got = places.pickups_near_outlines(spark, folder).collect()
    assert {(r.file_name, r.record_no): (r.inside, r.kerb) for r in got} == want and len(got) == len(want)
    assert sum(kerb for _, kerb in want.values()) > 0
