"""Names, nearest landmarks, pickups in polygons and cell trends against plain Python."""

from __future__ import annotations

import math
import os
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from geogrid.plans import colocation, hot_cells, ingest, landmarks
from geogrid.sources import dbase


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def attribute_file(rows, deleted=()):
    """A made-up dBASE file with the fields AREA_ID, NAME and CATEGORY."""
    fields = [(b"AREA_ID", 4), (b"NAME", 8), (b"CATEGORY", 10)]
    head = b"".join(n.ljust(11, b"\0") + b"C" + bytes(4) + bytes([w]) + bytes(15) for n, w in fields) + b"\r"
    body = b"".join((b"*" if i in deleted else b" ") + b"".join(v.encode("latin-1").ljust(w) for v, (_, w) in zip(row, fields))
                    for i, row in enumerate(rows))
    return struct.pack("<B3xIHH20x", 3, len(rows), 32 + len(head), 23) + head + body


def test_attribute_files(spark):
    whole = attribute_file([("1", "Café", " Museum"), ("2", "gone", "x"), ("3", "", "")], deleted={1})
    files = spark.createDataFrame([("a.dbf", whole), ("cut.dbf", whole[:-1]), ("none.dbf", None), ("short.dbf", b"\x03")],
                                  "file_name string, content binary")
    got = dbase.read_attributes(files).orderBy("record_no").collect()
    assert [tuple(r) for r in got] == [("a.shp", 1, "Café", "Museum"), ("a.shp", 3, None, None)]
    assert {r.file_name for r in dbase.attribute_rejects(files).collect()} == {"cut.dbf", "none.dbf", "short.dbf"}


def test_nearest_landmarks(spark, folder):
    centres = [((r.file_name, r.record_no), r.cx, r.cy) for r in colocation.landmark_centres(spark, folder).collect()]
    trips = colocation.export_trips(spark, folder).collect()
    want = sorted((t.line_no, *min((math.sqrt((t.x - x) ** 2 + (t.y - y) ** 2), k) for k, x, y in centres)) for t in trips)
    got = sorted((r.line_no, r.distance, (r.file_name, r.record_no)) for r in colocation.nearest_landmarks(spark, folder).collect())
    assert [(g[0], g[2]) for g in got] == [(w[0], w[2]) for w in want]
    assert all(g[1] == pytest.approx(w[1]) for g, w in zip(got, want))


def test_circles_and_categories(spark, folder):
    radii = {r.step: r.distance for r in colocation.radius_steps(spark, folder).collect()}
    circles = colocation.buffer_points(spark, folder).collect()
    assert len(circles) == 10 * colocation.landmark_centres(spark, folder).count()
    assert all(c.radius == radii[c.step] and c.min_x == c.x - c.radius and c.max_y == c.y + c.radius for c in circles)
    sums, sizes = Counter(), Counter()
    for r in colocation.colocation_by_category(spark, folder).collect():
        assert r.category == r.category.lower()
        sums[r.step] += r.pairs
        sizes[r.step] += r.landmarks
    assert dict(sums) == {r.step: r.pairs for r in colocation.pair_counts(spark, folder).collect()}
    assert set(sizes.values()) == {len(circles) // 10}


def inside(rings, px, py):
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            side = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if side == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return True
            if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def test_pickups_in_landmarks(spark, folder):
    rings = defaultdict(lambda: defaultdict(list))
    for v in sorted(landmarks.read_geometries(spark, folder).where("kind = 'polygon'").collect(), key=lambda v: v.seq):
        rings[v.file_name, v.record_no][v.part].append((Fraction(v.lon), Fraction(v.lat)))
    points = Counter((r.lon, r.lat) for r in ingest.parse_points(spark, folder).collect())
    want = {}
    for key, parts in rings.items():
        xs, ys = zip(*(p for ring in parts.values() for p in ring))
        near = [p for p in points if min(xs) <= p[0] <= max(xs) and min(ys) <= p[1] <= max(ys)]
        want[key] = sum(points[p] for p in near if inside(parts.values(), Fraction(p[0]), Fraction(p[1])))
    got = landmarks.pickups_in_landmarks(spark, folder).collect()
    assert {(r.file_name, r.record_no): r.pickups for r in got} == want and len(got) == len(want)


def test_emerging_hot_cells(spark, folder):
    trips = hot_cells.parse_trips(hot_cells._records(spark, folder)).collect()
    counts = Counter()
    for t in trips:
        x, y = math.floor(t.lon / 0.01), math.floor(t.lat / 0.01)
        if -7450 <= x <= -7370 and 4050 <= y <= 4090:
            counts[x, y, (t.pickup_ts.timetuple().tm_yday - 1) // 7] += 1
    weeks = sorted({z for *_, z in counts})
    n = len(weeks)
    cells = 81 * 41 * n
    mean = sum(counts.values()) / cells
    std = math.sqrt(sum(c * c for c in counts.values()) / cells - mean**2)
    got = {(r.x, r.y): r for r in hot_cells.emerging_hot_cells(spark, folder).collect()}
    assert set(got) == {(x, y) for x, y, _ in counts}
    for (x, y), r in got.items():
        s = [sum(counts.get((x + a, y + b, z + c), 0) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)) for z in weeks]
        mk = sum((s[j] > s[i]) - (s[j] < s[i]) for i in range(n) for j in range(i + 1, n))
        v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(s).values())) / 18
        assert r.mk_s == mk
        assert r.trend == pytest.approx((mk - (mk > 0) + (mk < 0)) / math.sqrt(v) if mk else 0)
        assert r.score == pytest.approx((s[-1] - 27 * mean) / (std * math.sqrt((27 * cells - 729) / (cells - 1))))
