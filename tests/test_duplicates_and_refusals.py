"""Landmarks recorded twice, against plain Python, and the list of refused records over restarts."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from geogrid.plans import landmarks
from geogrid.streaming import jobs


def reach(vertices, edges):
    """The greatest distance from a vertex to the nearest point of the edges."""
    def distance(px, py, ax, ay, bx, by):
        dx, dy = bx - ax, by - ay
        t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy or 1)))
        return math.hypot(px - ax - t * dx, py - ay - t * dy)

    return max(min(distance(*v, *e) for e in edges) for v in vertices)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_duplicate_landmarks(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rings = defaultdict(lambda: defaultdict(list))
    for v in sorted(landmarks.to_web_mercator_polygons(spark, folder).collect(), key=lambda v: v.seq):
        rings[v.file_name, v.record_no][v.part, v.ring].append((v.x, v.y))
    edges = {k: [(*a, *b) for r in parts.values() for a, b in zip(r, r[1:] or r)] for k, parts in rings.items()}
    corner = {k: (min(e[0] for e in es), min(e[1] for e in es)) for k, es in edges.items()}
    want = {}
    for a, b in combinations(sorted(edges), 2):
        if math.dist(corner[a], corner[b]) < 15:
            d = max(reach({e[:2] for e in edges[a]}, edges[b]), reach({e[:2] for e in edges[b]}, edges[a]))
            if d <= 10:
                want[(*a, *b)] = pytest.approx(d, abs=0.001)
    assert {tuple(r)[:4]: r["distance"] for r in landmarks.duplicate_landmarks(spark, folder).collect()} == want


def test_refused_records_follow_both_streams(spark, scratch):
    at = lambda minute: datetime(2015, 3, 1, 12, minute)
    trips, receipts = "record_id long", "receipt_id long, record_id long, received_at timestamp"
    steps = [([1], [(1, 1, at(1)), (2, 2, at(2)), (3, 3, at(3))], {2: 1, 3: 1}),
             ([3, 4], [(4, 2, at(9)), (5, 5, at(0))], {2: 2, 5: 1}),  # record 3 turns up later, record 4 has its receipt still to come
             ([5], [(6, 4, at(4)), (7, 2, at(1))], {2: 3})]
    for rows, received, want in steps:  # the job stops and starts again between them
        spark.createDataFrame([(r,) for r in rows], trips).write.mode("append").parquet(f"{scratch}/trips")
        spark.createDataFrame(received, receipts).write.mode("append").parquet(f"{scratch}/receipts")
        streams = [jobs.trip_record_stream(spark, f"{scratch}/{name}") for name in ("trips", "receipts")]
        jobs.run_to_end(jobs.start_refused_records(*streams, f"{scratch}/out"))
        assert {r["record_id"]: r["receipts"] for r in jobs.refused_records(spark, f"{scratch}/out").collect()} == want
    last = jobs.refused_records(spark, f"{scratch}/out").select(F.minute("first_received_at"), F.minute("last_received_at")).first()
    assert tuple(last) == (1, 9)
