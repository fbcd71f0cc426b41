"""Hot cells: the space-time cells of highest Getis-Ord Gi* score for taxi pickups.

Each function takes the session and the folder of input tables and returns a lazy DataFrame.
The pipeline is parse (text to ``lon, lat, pickup_ts``) -> bin and clip -> count per cell
-> moments and block sums -> score -> top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions.frames import keep_where
from geogrid.operators import grid as g
from geogrid.operators import regions, scan
from geogrid.sinks.csv import write_hot_cells
from geogrid.sources.trips import ingest_trips, parse_points, parse_times, parse_trips, with_point, with_time
from geogrid.tables import TRIP_RECORDS, materialize, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_RECORDS)


def _counts(spark: SparkSession, tables_dir: str, grid: g.Grid) -> DataFrame:
    return g.cell_counts(g.clip_to_grid(parse_trips(_records(spark, tables_dir), keep=()), grid))


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with a readable point, with its 0.01-degree cell ``x, y``."""
    return g.assign_cells(parse_points(_records(spark, tables_dir))).select("record_id", "x", "y")


def assign_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with a readable time, with its day of month ``z``."""
    return g.assign_day_of_month(parse_times(_records(spark, tables_dir))).select("record_id", "z")


def assign_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with a readable time, with its day of year ``z``."""
    return g.assign_day_of_year(parse_times(_records(spark, tables_dir))).select("record_id", "z")


def clip_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable trips whose cell lies in the hot-cell grid: ``record_id, x, y, z``."""
    trips = parse_trips(_records(spark, tables_dir))
    return g.clip_to_grid(trips).select("record_id", "x", "y", "z")


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per occupied grid cell."""
    return _counts(spark, tables_dir, g.DAY_OF_MONTH_GRID)


def grid_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and standard deviation of cell counts over the whole grid."""
    return g.grid_moments(_counts(spark, tables_dir, g.DAY_OF_MONTH_GRID))


def neighbour_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of neighbouring occupied cells, with the neighbour's count."""
    return g.neighbour_join(_counts(spark, tables_dir, g.DAY_OF_MONTH_GRID))


def neighbour_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block sums of every occupied cell."""
    return g.neighbour_sums(_counts(spark, tables_dir, g.DAY_OF_MONTH_GRID))


def gi_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* score of every occupied cell."""
    return g.gi_star(_counts(spark, tables_dir, g.DAY_OF_MONTH_GRID))


def hot_cells(spark: SparkSession, tables_dir: str, k: int = 50,
              grid: g.Grid = g.DAY_OF_MONTH_GRID) -> DataFrame:
    """The ``k`` best cells with their scores: ``x, y, z, score``, best first."""
    scores = g.gi_star(_counts(spark, tables_dir, grid), grid)
    return g.top_cells(scores, k).select("x", "y", "z", "score")


def hot_cell_report(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 hot cells of the day-of-month grid, best first: ``x, y, z``."""
    return hot_cells(spark, tables_dir, k).select("x", "y", "z")


def write_hot_cell_report(spark: SparkSession, tables_dir: str, path: str,
                          k: int = 50, mode: str = "overwrite") -> None:
    """Compute the hot-cell report and write it as headerless CSV, replacing earlier output."""
    write_hot_cells(hot_cell_report(spark, tables_dir, k), path, mode)


def hot_cells_by_hour(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 hot cells when the time axis is the hour of day: ``x, y, z, score``."""
    return hot_cells(spark, tables_dir, k, g.HOUR_GRID)


def emerging_hot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's score in the latest week and its trend over the weeks: ``x, y, score, mk_s, trend``."""
    return g.emerging_cells(materialize(_counts(spark, tables_dir, g.WEEK_GRID)))


def cell_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from each pickup cell to each drop-off cell: ``from_x, from_y, to_x, to_y, trips``."""
    ends = with_point(parse_points(_records(spark, tables_dir), keep=("dropoff_point",)).withColumnsRenamed(
        {"lon": "from_lon", "lat": "from_lat"}), "dropoff_point")
    ends = keep_where(ends, F.col("lon").isNotNull(), ["from_lon", "from_lat", "lon", "lat"])
    return g.cell_flows(ends.withColumnsRenamed({"lon": "to_lon", "lat": "to_lat", "from_lon": "lon", "from_lat": "lat"}))


def flow_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and hour of day, drop-offs less pickups: ``x, y, hour, pickups, dropoffs, imbalance``.

    The two ends of a trip are read separately, so one that can't be read doesn't hide the other. Each row gives
    its ends where it lies, and only sums are shuffled.
    """
    ends = F.inline(F.array(F.struct(F.col("pickup_point").alias("point"), F.col("pickup_time").alias("time"), F.lit(1).alias("pickup")),
                            F.struct(F.col("dropoff_point").alias("point"), F.col("dropoff_time").alias("time"), F.lit(0).alias("pickup"))))
    read = with_time(with_point(_records(spark, tables_dir).select(ends), "point"), "time")
    known = keep_where(read, F.col("lon").isNotNull() & F.col("pickup_ts").isNotNull(), ["lon", "lat", "pickup_ts", "pickup"])
    cells = g.clip_to_grid(known, g.HOUR_GRID).groupBy("x", "y", F.col("z").alias("hour"))
    counts = cells.agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
    return counts.withColumn("imbalance", F.col("dropoffs") - F.col("pickups"))


def flow_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taxi region of each cell, by its largest flows: ``x, y, size, centre_x, centre_y``."""
    return regions.flow_regions(cell_flows(spark, tables_dir))


def scan_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten surges of pickups that place and date explain least, best first."""
    trips = g.assign_cells(ingest_trips(_records(spark, tables_dir)))
    return scan.scan_clusters(trips.select("x", "y", F.to_date("pickup_ts").alias("day")), g.DAY_OF_MONTH_GRID)


def hot_cells_by_day_of_year(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 hot cells when the time axis is the day of year: ``x, y, z, score``."""
    return hot_cells(spark, tables_dir, k, g.DAY_OF_YEAR_GRID)
