"""Places where pickups gather: crowds of their own, and the kerbs of landmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.operators.density import density_clusters
from geogrid.operators.geometry import covers_point, edge_distance
from geogrid.operators.range_count import polygon_counts
from geogrid.operators.range_join import contains_join
from geogrid.operators.sizing import broadcast_if_small
from geogrid.plans.colocation import export_trips
from geogrid.plans.landmarks import projected_edges
from geogrid.tables import materialize

REACH = 200.0  # projected metres
SHARE = 1000  # a crowd is one of this many trips
LEAST = 5
KERB = 50.0
TILE = 250.0  # of the joins with landmarks and their edges


def cluster_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density cluster of every export pickup: ``line_no, core, cluster``.

    A crowd is a thousandth of all trips, and five at least, within 200 metres of a trip.
    """
    trips = materialize(export_trips(spark, tables_dir).withColumnRenamed("line_no", "id"))
    least = max(LEAST, -(-trips.count() // SHARE))
    return density_clusters(trips, REACH, least).select(F.col("id").alias("line_no"), "core", "cluster")


def pickups_near_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export pickups inside each landmark polygon and within 50 metres of its outline: ``file_name, record_no, inside, kerb``.

    Every edge is looked up by itself, so a pickup meets only the edges near it, however many a landmark has.
    """
    key = ["file_name", "record_no"]
    polygons = projected_edges(spark, tables_dir)
    trips = materialize(export_trips(spark, tables_dir).select(F.col("x").alias("lon"), F.col("y").alias("lat")))
    places = trips.groupBy("lon", "lat").agg(F.count("*").alias("trips"))
    e = F.col("edge")
    edges = polygons.select(*key, F.explode("edges").alias("edge")).distinct().select(
        *key, "edge", (F.least(e["ax"], e["bx"]) - KERB).alias("min_x"), (F.greatest(e["ax"], e["bx"]) + KERB).alias("max_x"),
        (F.least(e["ay"], e["by"]) - KERB).alias("min_y"), (F.greatest(e["ay"], e["by"]) + KERB).alias("max_y"))
    near = contains_join(edges, places, TILE).where(edge_distance(e, F.col("lon"), F.col("lat")) <= KERB)
    near = near.select(*key, "lon", "lat", "trips").distinct().join(broadcast_if_small(polygons, 100_000), key)
    kerb = near.where(~covers_point(F.col("edges"), F.col("lon"), F.col("lat"))).groupBy(*key).agg(F.sum("trips").alias("kerb"))
    inside = polygon_counts(polygons, trips, key, TILE).withColumnRenamed("count", "inside")
    return polygons.select(*key).join(inside, key, "left").join(kerb, key, "left").fillna(0, ["inside", "kerb"])
