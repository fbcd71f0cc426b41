"""Landmark shapes: decode, group rings into polygons, project and measure.

Input is the ``landmark_files`` table (``file_name, content``). A landmark is one non-null
record of a complete file, identified by ``(file_name, record_no)``; a landmark repeated in
another file stays a separate landmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions.frames import keep_where
from geogrid.operators import geometry as geo
from geogrid.operators.extent import extent
from geogrid.operators.range_count import polygon_counts
from geogrid.sources import dbase
from geogrid.sources import shapefiles as shp
from geogrid.sources.trips import parse_points
from geogrid.tables import LANDMARK_ATTRIBUTES, LANDMARK_FILES, TRIP_RECORDS, materialize, read_table


def landmark_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded vertices of every non-null shape of the complete landmark files.

    Materialised: the geometry steps read the vertex table in several branches (vertex
    means, rings, polylines), and the decode should run once.
    """
    return materialize(shp.read_geometries(read_table(spark, tables_dir, LANDMARK_FILES)))


def read_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, record_no, kind, part, seq, lon, lat`` for every stored vertex."""
    return landmark_vertices(spark, tables_dir)


def landmark_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark files that are cut short or malformed: ``file_name, reason``."""
    return shp.shapefile_rejects(read_table(spark, tables_dir, LANDMARK_FILES))


def ingest_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon landmarks with rings grouped into parts: ``file_name, record_no, parts``."""
    return geo.polygon_parts(landmark_vertices(spark, tables_dir))


def ingest_landmark_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and categories of the landmarks: ``file_name`` and ``record_no`` of the shape, ``name, category``."""
    return dbase.read_attributes(read_table(spark, tables_dir, LANDMARK_ATTRIBUTES))


def landmark_attribute_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute files that are cut short or malformed: ``file_name, reason``."""
    return dbase.attribute_rejects(read_table(spark, tables_dir, LANDMARK_ATTRIBUTES))


def names_by_landmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ingest_landmark_names`` with one row per landmark, whatever files are repeated."""
    names = ingest_landmark_names(spark, tables_dir).groupBy("file_name", "record_no")
    return names.agg(F.min(F.struct("name", "category")).alias("n")).select("file_name", "record_no", "n.*")


def projected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``polygon_edges`` in web-Mercator metres, of the polygons that lie within the projection's bound."""
    vertices = geo.project_vertices(landmark_vertices(spark, tables_dir).where("kind = 'polygon'"))
    whole = vertices.groupBy("file_name", "record_no").agg(F.every(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("whole"))
    vertices = vertices.join(whole.where("whole"), ["file_name", "record_no"], "left_semi")
    return materialize(geo.polygon_edges(vertices.withColumnsRenamed({"x": "lon", "y": "lat"})))


def pickups_in_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip pickups inside each landmark polygon: ``file_name, record_no, name, category, pickups``.

    The pickups and polygons of a grid tile are counted together, without a row for every pair.
    """
    key = ["file_name", "record_no"]
    polygons = materialize(geo.polygon_edges(landmark_vertices(spark, tables_dir)))
    trips = parse_points(read_table(spark, tables_dir, TRIP_RECORDS), keep=())
    counts = polygon_counts(polygons, trips, key).withColumnRenamed("count", "pickups")
    named = polygons.select(*key).join(names_by_landmark(spark, tables_dir), key, "left")
    return named.join(counts, key, "left").select(*key, "name", "category", F.coalesce("pickups", F.lit(0)).alias("pickups"))


def duplicate_landmarks(spark: SparkSession, tables_dir: str, within: float = 10.0) -> DataFrame:
    """Pairs of polygons whose outlines are at most ``within`` metres apart: ``file_name, record_no, other_file, other_no, distance``.

    The bounding boxes of such a pair differ by no more on any side, so only polygons whose lower left corners share
    or touch a small cell are compared, and only the outlines of equal boxes are measured.
    """
    polygons = projected_edges(spark, tables_dir)
    low, high = [F.array_min("edges.ax"), F.array_min("edges.ay")], [F.array_max("edges.ax"), F.array_max("edges.ay")]
    shapes = materialize(polygons.select(F.struct("file_name", "record_no").alias("key"), "edges", F.array(*low, *high).alias("box"),
                                         F.floor(low[0] / within).alias("cx"), F.floor(low[1] / within).alias("cy")))
    near = F.sequence(F.lit(-1), F.lit(1))
    left = shapes.withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near)).select(
        "key", "edges", "box", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")).alias("a")
    right = shapes.alias("b")
    same_box = F.forall(F.zip_with("a.box", "b.box", lambda p, q: F.abs(p - q)), lambda d: d <= within)
    pairs = left.join(right, (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")) & (F.col("a.key") < F.col("b.key")) & same_box)
    pairs = pairs.select("a.key", F.col("b.key").alias("other"), geo.outline_distance(F.col("a.edges"), F.col("b.edges")).alias("distance"))
    return keep_where(pairs, F.col("distance") <= within, ["key", "other", "distance"]).select(
        "key.file_name", "key.record_no", F.col("other.file_name").alias("other_file"), F.col("other.record_no").alias("other_no"),
        F.round("distance", 3).alias("distance"))


def write_ingested_landmarks(spark: SparkSession, tables_dir: str, polygons_path: str,
                             rejects_path: str, mode: str = "overwrite") -> None:
    """Write the polygon table and the list of rejected files as Parquet."""
    ingest_landmarks(spark, tables_dir).write.mode(mode).parquet(polygons_path)
    landmark_file_rejects(spark, tables_dir).write.mode(mode).parquet(rejects_path)


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid in degrees of every landmark: ``file_name, record_no, kind, lon, lat``."""
    return geo.centroids(landmark_vertices(spark, tables_dir))


def projected_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark centroids in web-Mercator metres: ``file_name, record_no, kind, x, y``.

    Materialised: the co-location job reads it several times (count, size check, join).
    """
    return materialize(geo.projected_centroids(landmark_vertices(spark, tables_dir)))


def projected_polygon_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygon vertices (rings closed, grouped into parts) in metres.

    Columns: ``file_name, record_no, part, ring, seq, x, y``; x and y are null beyond the
    projection's latitude bound.
    """
    return geo.project_vertices(geo.polygon_vertices(ingest_landmarks(spark, tables_dir)))


def map_polygon_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``projected_polygon_vertices``, materialised for the map, which reads it twice."""
    return materialize(projected_polygon_vertices(spark, tables_dir))


def to_web_mercator_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every polygon vertex projected to web-Mercator metres."""
    return projected_polygon_vertices(spark, tables_dir)


def polygon_extent(vertices: DataFrame) -> DataFrame:
    """Bounding box of projected polygon vertices and the number of polygon records."""
    n = F.count_distinct("file_name", "record_no")
    return extent(vertices, count=n).drop("area")


def landmark_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of the projected polygons and the number of polygon records."""
    return polygon_extent(projected_polygon_vertices(spark, tables_dir))
