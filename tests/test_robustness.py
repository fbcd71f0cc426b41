"""Inputs at the edge: flat rings, huge counts, malformed shapes, empty exports, extreme zones."""

from __future__ import annotations

import os

from shapes import record, shapefile

from geogrid.operators import geometry, grid
from geogrid.plans import colocation, feed
from geogrid.sinks.csv import write_hot_zones
from geogrid.sources.shapefiles import decode_shapefiles


def test_centroid_of_a_collinear_ring_lies_on_it(spark):
    a, b = (-73.9650123, 40.7801377), (-73.9481891, 40.7913941)
    ring = [a, ((a[0] * 2 + b[0]) / 3, (a[1] * 2 + b[1]) / 3), b, a]
    rows = [("f", 1, "polygon", 0, i, x, y) for i, (x, y) in enumerate(ring)]
    vertices = spark.createDataFrame(rows, "file_name string, record_no int, kind string, part int, seq int, lon double, lat double")
    c = geometry.centroids(vertices).first()
    assert abs(c["lon"] - (a[0] + b[0]) / 2) < 1e-9 and abs(c["lat"] - (a[1] + b[1]) / 2) < 1e-9


def test_cells_with_billions_of_trips_are_scored(spark):
    counts = spark.createDataFrame([(-7400 + i, 4070, z, 5_000_000_000) for i in range(4) for z in range(1, 32)],
                                   "x int, y int, z int, count bigint")
    moments = grid.grid_moments(counts).first()
    assert moments["total_sq"] is None and moments["std"] > 0
    assert grid.gi_star(counts).where("score > 0").count() == 4 * 31
    assert grid.grid_moments(counts.withColumn("count", counts["z"].cast("bigint"))).first()["total_sq"] == 4 * sum(z * z for z in range(1, 32))


def test_points_without_parts_reject_the_file_only(spark, data_root):
    good = shapefile([record(5, parts=[[(0, 0), (0, 1), (1, 1), (0, 0)]])])
    broken = record(5, parts=[[(0, 0), (0, 1), (1, 1), (0, 0)]])
    broken = broken[:36] + (0).to_bytes(4, "little") + broken[40:]
    files = spark.createDataFrame([("good.shp", good), ("bad.shp", shapefile([broken]))], "file_name string, content binary")
    shapes = decode_shapefiles(files)
    kept = {r["file_name"] for r in shapes.where("seq is not null").select("file_name").distinct().collect()}
    assert kept == {"good.shp"}


def test_empty_export_gives_empty_reports(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for name in ("export_rows", "landmark_files"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.limit(0) if name == "export_rows" else table).write.parquet(f"{scratch}/{name}.parquet")
    for query in (colocation.colocation_report, colocation.pair_counts, colocation.landmark_pickup_counts, colocation.colocation_by_kind):
        assert query(spark, scratch).count() == 0


def test_hot_zone_file_is_in_order(spark, scratch):
    zones = spark.createDataFrame([(f"{i:03d},0,1,1", i) for i in range(200)], "rectangle string, count bigint")
    write_hot_zones(zones.repartition(7), f"{scratch}/zones")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/zones").collect()]
    assert len(lines) == 200 and lines == sorted(lines)


def test_resent_copies_are_counted_on_the_upload_day(spark):
    records = spark.sql("""select * from values (1L, timestamp'2015-01-01 23:59:59Z'), (1L, timestamp'2015-01-01 23:59:59Z'),
        (2L, timestamp'2015-01-02 00:00:00Z') as t(record_id, uploaded_at)""")
    receipts = spark.sql("""select * from values (1L, timestamp'2015-01-02 01:00:00Z'), (1L, timestamp'2015-01-02 01:00:10.9Z'),
        (1L, timestamp'2015-01-02 01:00:21Z'), (2L, timestamp'2015-01-02 01:00:00Z'), (9L, timestamp'2015-01-02 01:00:00Z')
        as t(record_id, received_at)""")
    rows = [tuple(r)[1:] for r in feed.resend_report(records, receipts).orderBy("upload_day").collect()]
    assert rows == [(1, 2, 15.5, 21), (1, 0, None, None)]
