"""Co-location of pickups and landmarks: cross-type Ripley's K and L at ten distances.

Trips come from the raw comma export (header lines dropped) or from the headerless
coordinate file; landmarks are the centroids of every non-null shape of the complete
landmark files. Both are projected to web-Mercator metres. The study area and the radii
come from the trips' projected bounding box, with no edge correction:

    r_i    = i * (0.01 * max(width, height)) / 10,   i = 1..10
    K(r)   = pairs(r) * area / (n_landmarks * n_trips)
    L(r)   = sqrt(K / pi)
    status = 'Co-located' if L - r > 0 else 'Dispersed'

All ten pair counts come from one pass (``radius_counts``), not one join per radius.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions.mercator import mercator_x, mercator_y
from geogrid.operators.distance_join import buffer_points as circles_of
from geogrid.operators.distance_join import distance_join as pairs_within
from geogrid.operators.distance_join import radius_counts, radius_steps as steps_of
from geogrid.operators.extent import extent
from geogrid.operators.nearest import nearest_centres
from geogrid.plans.landmarks import names_by_landmark, projected_landmarks
from geogrid.sources.exports import coordinate_points, export_points
from geogrid.tables import EXPORT_ROWS, POINT_ROWS, materialize, read_table

LANDMARK_KEY = ("file_name", "record_no")


def project_points(points: DataFrame) -> DataFrame:
    """``line_no, lon, lat`` to ``line_no, x, y`` in metres; beyond-bound latitudes dropped."""
    p = points.select("line_no", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))
    return p.where(F.col("y").isNotNull())


def export_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected pickups of the raw export: ``line_no, x, y``."""
    return project_points(export_points(read_table(spark, tables_dir, EXPORT_ROWS)))


def coordinate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected pickups of the headerless coordinate file: ``line_no, x, y``."""
    return project_points(coordinate_points(read_table(spark, tables_dir, POINT_ROWS)))


def trip_extent_of(trips: DataFrame) -> DataFrame:
    """Bounding box, size, area and count of projected trips."""
    return extent(trips)


def merged(trips: DataFrame) -> DataFrame:
    """Positions of ``trips`` with their ``weight``: ``x, y, weight``.

    Materialised, so the text of the trips is parsed once for the extent, the cell totals and the point tests.
    The number of partitions is fixed: the table is small, but each position is tested against many circles.
    """
    partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(trips.groupBy("x", "y").agg(F.count("*").alias("weight")).repartition(partitions, "x", "y"))


def radii_of(trips: DataFrame) -> tuple[list[float], dict]:
    """The ten radii and the extent row of ``merged`` trips (one small aggregate, read back)."""
    row = extent(trips, count=F.sum("weight")).first().asDict()
    row["n"] = row["n"] or 0
    return steps_of(row["width"], row["height"]), row


def landmark_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    lm = projected_landmarks(spark, tables_dir)
    return lm.select(*LANDMARK_KEY, F.col("x").alias("cx"), F.col("y").alias("cy"))


def to_web_mercator_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's pickup points in web-Mercator metres."""
    return export_trips(spark, tables_dir)


def trip_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent of the projected export pickups."""
    return trip_extent_of(export_trips(spark, tables_dir))


def radius_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten co-location radii of the export pickups: ``step, distance``."""
    e = trip_extent_of(export_trips(spark, tables_dir))
    m = F.greatest("width", "height")
    rows = e.where(F.col("n") > 0).select(F.explode(F.sequence(F.lit(1), F.lit(10))).alias("step"), m.alias("m"))
    return rows.select(F.col("step").cast("int").alias("step"),
                       (F.col("step") * (F.lit(0.01) * F.col("m")) / 10).alias("distance"))


def distance_join(spark: SparkSession, tables_dir: str, r: float = 200.0) -> DataFrame:
    """(landmark, export pickup) pairs within ``r`` projected metres, with the distance."""
    pairs = pairs_within(landmark_centres(spark, tables_dir), export_trips(spark, tables_dir), r)
    return pairs.select(*LANDMARK_KEY, "line_no", "distance")


def landmark_counts(centres: DataFrame, trips: DataFrame, radii: list[float]) -> DataFrame:
    """``merged`` trips within each radius of each landmark: ``file_name, record_no, step, distance, pickups``."""
    if not radii:  # no trips, no study area
        nothing = {"step": "int", "distance": "double", "pickups": "bigint"}
        return centres.where(F.lit(False)).select(*LANDMARK_KEY, *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    counts = radius_counts(centres, trips, radii, LANDMARK_KEY)
    return counts.withColumnRenamed("count", "pickups")


def landmark_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export pickups within each of the ten radii of each landmark."""
    trips = merged(export_trips(spark, tables_dir))
    radii, _ = radii_of(trips)
    return landmark_counts(landmark_centres(spark, tables_dir), trips, radii)


def landmark_pickup_counts_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate-file pickups within each of the ten radii of each landmark."""
    trips = merged(coordinate_trips(spark, tables_dir))
    radii, _ = radii_of(trips)
    return landmark_counts(landmark_centres(spark, tables_dir), trips, radii)


def pair_totals(spark: SparkSession, centres: DataFrame, trips: DataFrame,
                radii: list[float]) -> DataFrame:
    """Landmark-trip pairs within each radius: ``step, distance, pairs``; a row per radius."""
    per = landmark_counts(centres, trips, radii)
    steps = spark.createDataFrame([(i + 1, r) for i, r in enumerate(radii)], "step int, distance double")
    totals = per.groupBy("step").agg(F.sum("pickups").alias("pairs"))
    return steps.join(totals, "step", "left").select(
        "step", "distance", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")
    ).orderBy("step")


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative landmark-pickup pair counts at the ten radii, export pickups."""
    trips = merged(export_trips(spark, tables_dir))
    radii, _ = radii_of(trips)
    return pair_totals(spark, landmark_centres(spark, tables_dir), trips, radii)


def ripley(spark: SparkSession, tables_dir: str, trips: DataFrame) -> DataFrame:
    """Ripley's K and L per radius: ``step, distance, observed_l, difference, status``."""
    trips = merged(trips)
    radii, ext = radii_of(trips)
    n_t = ext["n"]
    centres = landmark_centres(spark, tables_dir)
    n_l = centres.count()
    area = ext["area"] if ext["area"] is not None else float("nan")
    pairs = pair_totals(spark, centres, trips, radii)
    k = F.try_divide(F.col("pairs") * F.lit(area), F.lit(float(n_l) * float(n_t)))
    lv = F.sqrt(k / F.lit(math.pi))
    out = pairs.withColumns({"observed_l": lv, "difference": lv - F.col("distance")})
    status = F.when(F.col("difference") > 0, F.lit("Co-located")).otherwise(F.lit("Dispersed"))
    return out.select("step", "distance", "observed_l", "difference", status.alias("status"))


def ripley_by_group(spark: SparkSession, tables_dir: str, trips: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Ripley's K and L per group of landmarks and radius.

    ``groups`` has the landmark key and the column ``group``; landmarks that it lacks, or whose
    group is null, share the empty text. The study area, radii and trip count are those of the
    pooled test; each group uses its own number of ``landmarks``, so one that is clustered near
    pickups stands out from the others.
    """
    trips = merged(trips)
    radii, ext = radii_of(trips)
    per = landmark_counts(landmark_centres(spark, tables_dir), trips, radii).join(groups, list(LANDMARK_KEY), "left")
    by_group = per.groupBy(F.coalesce(group, F.lit("")).alias(group), "step", "distance").agg(
        F.count(F.lit(1)).alias("landmarks"), F.sum("pickups").cast("bigint").alias("pairs"))
    area = ext["area"] if ext["area"] is not None else float("nan")
    k = F.try_divide(F.col("pairs") * F.lit(area), F.col("landmarks") * F.lit(float(ext["n"])))
    lv = F.sqrt(k / F.lit(math.pi))
    out = by_group.withColumns({"observed_l": lv, "difference": lv - F.col("distance")})
    status = F.when(F.col("difference") > 0, F.lit("Co-located")).otherwise(F.lit("Dispersed"))
    return out.select(group, "step", "distance", "landmarks", "pairs", "observed_l", "difference",
                      status.alias("status")).orderBy(group, "step")


def colocation_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Ripley co-location test of the export pickups, one series per landmark kind."""
    kinds = projected_landmarks(spark, tables_dir).select(*LANDMARK_KEY, "kind")
    return ripley_by_group(spark, tables_dir, export_trips(spark, tables_dir), kinds, "kind").withColumnRenamed("landmarks", "n_landmarks")


def colocation_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Ripley co-location test of the export pickups, one series per landmark category in lower case."""
    categories = names_by_landmark(spark, tables_dir).select(*LANDMARK_KEY, F.lower("category").alias("category"))
    return ripley_by_group(spark, tables_dir, export_trips(spark, tables_dir), categories, "category")


def buffer_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of the ten co-location radii round every landmark, with their bounding boxes."""
    radii, _ = radii_of(merged(export_trips(spark, tables_dir)))
    circles = circles_of(landmark_centres(spark, tables_dir), radii).withColumnsRenamed({"cx": "x", "cy": "y"})
    return circles.select(*LANDMARK_KEY, "step", "x", "y", "radius", "min_x", "min_y", "max_x", "max_y")


def nearest_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest landmark of every export pickup: ``line_no, file_name, record_no, distance``."""
    found = nearest_centres(landmark_centres(spark, tables_dir), export_trips(spark, tables_dir), LANDMARK_KEY)
    return found.select("line_no", *LANDMARK_KEY, "distance")


def colocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ripley co-location test of the export pickups against the landmarks."""
    return ripley(spark, tables_dir, export_trips(spark, tables_dir))


def colocation_report_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ripley co-location test of the coordinate-file pickups against the landmarks."""
    return ripley(spark, tables_dir, coordinate_trips(spark, tables_dir))
