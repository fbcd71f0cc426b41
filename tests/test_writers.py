"""Round trips of the job writers and of the shapefile folder reader."""

from __future__ import annotations

import glob
import os

from geogrid.operators.layout import write_clustered
from geogrid.plans import ingest, landmarks
from geogrid.sources import shapefiles as shp
from geogrid.sources.trips import parse_points
from geogrid.tables import TRIP_RECORDS, read_table
from shapes import record, shapefile


def _csv_lines(folder):
    files = glob.glob(os.path.join(folder, "part-*"))
    assert len(files) == 1
    return open(files[0]).read().splitlines()


def test_shapefile_folder_reader(spark, scratch):
    ring = [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
    os.makedirs(os.path.join(scratch, "sub"))
    with open(os.path.join(scratch, "a.shp"), "wb") as f:
        f.write(shapefile([record(5, [ring])]))
    with open(os.path.join(scratch, "sub", "b.shp"), "wb") as f:
        f.write(shapefile([record(1, points=[(3.0, 4.0)])], 1))
    with open(os.path.join(scratch, "a.dbf"), "wb") as f:
        f.write(b"ignored")
    files = shp.read_shapefile_dir(spark, scratch)
    assert sorted(r.file_name for r in files.select("file_name").collect()) == ["a.shp", "b.shp"]
    v = shp.read_geometries(files)
    assert v.count() == 6


def test_table_writers_keep_every_row(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    trips_out, rejects_out = os.path.join(scratch, "trips"), os.path.join(scratch, "rejects")
    ingest.write_ingested_trips(spark, folder, trips_out, rejects_out)
    assert spark.read.parquet(trips_out).count() == ingest.ingest_trips(spark, folder).count()
    assert spark.read.parquet(rejects_out).count() == ingest.trip_rejects(spark, folder).count()
    poly_out, bad_out = os.path.join(scratch, "polygons"), os.path.join(scratch, "bad_files")
    landmarks.write_ingested_landmarks(spark, folder, poly_out, bad_out)
    assert spark.read.parquet(poly_out).count() == landmarks.ingest_landmarks(spark, folder).count()
    laid_out = os.path.join(scratch, "laid")
    points = parse_points(read_table(spark, folder, TRIP_RECORDS))
    write_clustered(points, laid_out, partitions=4)
    laid = spark.read.parquet(laid_out)
    assert laid.count() == points.count()
    assert laid.select("record_id").exceptAll(points.select("record_id")).count() == 0
