"""The hot-cell grid: binning, clipping, block sums and Gi* scores."""

from __future__ import annotations

import datetime as dt
import itertools
import math

from hypothesis import given, settings, strategies as st

from geogrid.operators import grid as g


def _trips(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, lon double, lat double, pickup_ts timestamp_ntz")


def test_cells_use_double_division(spark):
    pts = spark.createDataFrame([(1, -73.93, 40.51)], "record_id bigint, lon double, lat double")
    r = g.assign_cells(pts).first()
    assert (r.x, r.y) == (-7394, 4050)


def test_clip_is_on_the_cell_index(spark):
    ts = dt.datetime(2015, 1, 5, 10)
    rows = [(1, -73.695, 40.7, ts), (2, -74.505, 40.7, ts), (3, -73.99, 40.7, dt.datetime(2015, 1, 31, 23))]
    kept = {r.record_id: (r.x, r.z) for r in g.clip_to_grid(_trips(spark, rows)).collect()}
    assert kept == {1: (-7370, 5), 3: (-7399, 31)}


def test_scores_of_a_small_grid(spark):
    counts = spark.createDataFrame([(-7400, 4070, 5, 3), (-7399, 4070, 5, 1), (-7380, 4080, 20, 2)],
                                   "x int, y int, z int, count bigint")
    got = {(r.x, r.y, r.z): round(r.score, 6) for r in g.gi_star(counts).collect()}
    assert got == {(-7400, 4070, 5): 65.996175, (-7399, 4070, 5): 65.996175, (-7380, 4080, 20): 32.985101}


def test_constant_grid_has_no_score(spark):
    counts = spark.createDataFrame([], "x int, y int, z int, count bigint")
    m = g.grid_moments(counts).first()
    assert (m.occupied, m.total, m.mean, m.std) == (0, 0, 0.0, 0.0)
    assert g.top_cells(g.gi_star(counts)).count() == 0


def test_ties_break_by_cell(spark):
    counts = spark.createDataFrame([(-7400, 4070, 5, 1), (-7410, 4070, 5, 1), (-7420, 4080, 5, 1)],
                                   "x int, y int, z int, count bigint")
    top = [(r.x, r.y, r.z) for r in g.top_cells(g.gi_star(counts), 2).collect()]
    assert top == [(-7420, 4080, 5), (-7410, 4070, 5)]


cells = st.lists(st.tuples(st.integers(-7450, -7445), st.integers(4050, 4053), st.integers(1, 4),
                           st.integers(1, 5)), min_size=1, max_size=30, unique_by=lambda t: t[:3])


@settings(max_examples=15, deadline=None)
@given(cells)
def test_block_sums_equal_brute_force(spark, rows):
    counts = spark.createDataFrame(rows, "x int, y int, z int, count bigint")
    got = {(r.x, r.y, r.z): (r.s, r.neighbours) for r in g.neighbour_sums(counts).collect()}
    want = {}
    for a in rows:
        near = [b for b in rows if all(abs(p - q) <= 1 for p, q in zip(a[:3], b[:3]))]
        want[a[:3]] = (sum(b[3] for b in near), len(near))
    assert got == want
    pairs = sorted(tuple(r) for r in g.neighbour_join(counts).collect())
    brute = sorted((*a[:3], *b[:3], b[3]) for a, b in itertools.product(rows, rows)
                   if all(abs(p - q) <= 1 for p, q in zip(a[:3], b[:3])))
    assert pairs == brute


def test_day_of_year_grid_size():
    assert g.DAY_OF_YEAR_GRID.n_cells == 81 * 41 * 366
    assert math.isclose(g.DAY_OF_MONTH_GRID.n_cells, 102951)
