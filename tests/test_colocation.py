"""Distance join, exact multi-radius counts and Ripley's K and L."""

from __future__ import annotations

import math

from hypothesis import given, settings, strategies as st

from geogrid.operators.distance_join import distance_join, radius_counts, radius_steps


def _centres(spark, rows):
    return spark.createDataFrame(rows, "id bigint, cx double, cy double")


def _points(spark, rows):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(rows)],
                                 "line_no bigint, x double, y double")


def test_small_case_radii_and_pairs(spark):
    trips = [(0, 0), (1000, 1000), (500, 503), (504, 500)]
    radii = radius_steps(1000.0, 1000.0)
    assert radii == [float(i) for i in range(1, 11)]
    counts = {r.step: r["count"] for r in
              radius_counts(_centres(spark, [(1, 500.0, 500.0)]), _points(spark, trips).select("x", "y"),
                            radii, ("id",)).collect()}
    assert counts == {1: 0, 2: 0, 3: 1, 4: 2, 5: 2, 6: 2, 7: 2, 8: 2, 9: 2, 10: 2}
    area, n_l, n_t = 1000.0 * 1000.0, 1, 4
    L = lambda pairs: math.sqrt(pairs * area / (n_l * n_t) / math.pi)
    assert round(L(1), 3) == 282.095 and round(L(2), 3) == 398.942


def test_distance_join_is_inclusive_and_counts_repeats(spark):
    pts = _points(spark, [(3, 4), (3, 4), (6, 8), (0, 0)])
    got = sorted((r.line_no, r.distance) for r in distance_join(_centres(spark, [(1, 0.0, 0.0)]), pts, 5.0).collect())
    assert got == [(0, 5.0), (1, 5.0), (3, 0.0)]


xy = st.tuples(st.floats(-3000, 3000, allow_nan=False), st.floats(-3000, 3000, allow_nan=False))


@settings(max_examples=12, deadline=None)
@given(st.lists(xy, min_size=1, max_size=6), st.lists(xy, min_size=1, max_size=60),
       st.floats(10, 3000), st.sampled_from([2, 8, 32]), st.sampled_from([0.0, 1e12]),
       st.sampled_from([0, 2_000_000]))
def test_radius_counts_equal_brute_force(spark, centres, points, r_max, cells, gain, bcast):
    radii = [r_max * i / 10 for i in range(1, 11)]
    # Repeat some points exactly and put one exactly on a circle.
    points = points + points[:3] + [(centres[0][0] + radii[4], centres[0][1])]
    c = _centres(spark, [(i, x, y) for i, (x, y) in enumerate(centres)])
    got = {(r.id, r.step): r["count"] for r in
           radius_counts(c, _points(spark, points).select("x", "y"), radii, ("id",), cells,
                         refine_gain=gain, broadcast_rows=bcast).collect()}
    for i, (cx, cy) in enumerate(centres):
        for s, r in enumerate(radii, start=1):
            want = sum(1 for x, y in points if math.sqrt((x - cx) ** 2 + (y - cy) ** 2) <= r)
            assert got[(i, s)] == want, (i, s)
    steps = {}
    for (i, s), n in got.items():
        steps.setdefault(i, []).append((s, n))
    for vals in steps.values():
        ns = [n for _, n in sorted(vals)]
        assert ns == sorted(ns)


def test_landmark_counts_sum_to_pair_counts(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from geogrid.plans import colocation

    folder = os.path.join(data_root, "sf0.001")
    per = colocation.landmark_pickup_counts(spark, folder).groupBy("step").agg(F.sum("pickups").alias("s"))
    totals = {r.step: r.pairs for r in colocation.pair_counts(spark, folder).collect()}
    assert {r.step: r.s for r in per.collect()} == totals
    pairs = [totals[i] for i in sorted(totals)]
    assert pairs == sorted(pairs) and len(pairs) == 10
    report = colocation.colocation_report(spark, folder).collect()
    assert all(r.status == ("Co-located" if r.difference > 0 else "Dispersed") for r in report)
