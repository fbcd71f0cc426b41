"""Counts per rectangle equal those of the pairs, and no pairs are made for them."""

from __future__ import annotations

import numpy as np
import pytest

from geogrid.operators.range_count import rank_sums


def test_rank_sums():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 100):
        ranks, weights = rng.integers(0, n, n), rng.integers(1, 9, n)
        start, end = np.sort(rng.integers(0, n + 1, (2, 200)), axis=0)
        below = rng.integers(0, n + 1, 200)
        want = [weights[a:b][ranks[a:b] < t].sum() for a, b, t in zip(start, end, below)]
        assert rank_sums(ranks, weights)(start, end, below).tolist() == want


@pytest.fixture(scope="module")
def crowd(spark):
    rng = np.random.default_rng(5)
    corners = [sorted(rng.integers(-9, 30, 2)) + sorted(rng.integers(-9, 30, 2)) for _ in range(40)] + [[-900, 900, -900, 900], [3, 3, 0, 20]]
    zones = [(f"z{i % 35}" if i < 35 else f"y{i}", *(float(v) / 100 for v in (a, c, b, d))) for i, (a, b, c, d) in enumerate(corners)]
    zones.append(zones[0])
    points = [(float(x) / 100, float(y) / 100, int(d), (None, "a", "b")[v]) for x, y, d, v in zip(*rng.integers(0, [[25], [25], [4], [3]], (4, 600)))]
    return zones, points


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up trips and zone lines, one of them repeated."""
    folder = str(tmp_path_factory.mktemp("tables"))
    trips = [(i, ("A", None)[i % 2], f"2015-03-{1 + i % 3:02d} 10:00:00", "(0.5,0.5)" if i < 9 else "(5.0,5.0)") for i in range(12)]
    spark.createDataFrame(trips, "record_id long, vendor_code string, pickup_time string, pickup_point string").write.parquet(f"{folder}/trip_records.parquet")
    zones = [(1, "0,0,1,1"), (2, "0,0,1,1"), (3, "0,0,9,9")]
    spark.createDataFrame(zones, "line_no long, rectangle string").write.parquet(f"{folder}/zone_rects.parquet")
    return folder
