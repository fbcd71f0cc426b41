"""Physical plan checks: no nested-loop or cartesian joins between data tables, scans
pruned to the columns used, Python only where bytes are decoded or images encoded."""

from __future__ import annotations

import os

import pytest

from geogrid.plans import colocation, hot_cells, landmarks, overlay_map


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    hot_cells.hot_cell_report, hot_cells.neighbour_join,
    colocation.distance_join, colocation.pair_counts,
])
def test_no_nested_loop_or_cartesian_join(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", [hot_cells.hot_cell_report])
def test_trip_queries_stay_in_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_python_only_in_the_decoder(spark, data_root):
    from geogrid.sources.shapefiles import read_geometries
    from geogrid.tables import LANDMARK_FILES, read_table

    folder = os.path.join(data_root, "sf0.001")
    assert "MapInArrow" in _plan(read_geometries(read_table(spark, folder, LANDMARK_FILES)))
    plan = _plan(landmarks.centroids(spark, folder))
    assert "MapInArrow" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_map_has_no_full_canvas(spark, data_root):
    plan = _plan(overlay_map.overlay_map(spark, os.path.join(data_root, "sf0.001")))
    assert "Range (0, 1000000" not in plan


def test_hot_cells_scan_only_the_two_text_fields(spark, data_root):
    plan = _plan(hot_cells.hot_cell_report(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<pickup_time:string,pickup_point:string>" in plan


def test_distance_join_broadcasts_the_landmarks(spark, data_root):
    plan = _plan(colocation.distance_join(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
