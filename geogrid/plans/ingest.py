"""Table-level readers of the raw inputs: trips, their quarantine, export points.

Each function takes the session and the folder of input tables and returns a lazy
DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geogrid.sources import exports, trips
from geogrid.tables import EXPORT_ROWS, TRIP_RECORDS, read_table


def parse_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows with a readable pickup point: ``record_id, lon, lat``."""
    return trips.parse_points(read_table(spark, tables_dir, TRIP_RECORDS))


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows with a readable pickup time: ``record_id, pickup_ts``."""
    return trips.parse_times(read_table(spark, tables_dir, TRIP_RECORDS))


def trip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest quarantine: unreadable trip rows with the reason."""
    return trips.trip_rejects(read_table(spark, tables_dir, TRIP_RECORDS))


def ingest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, de-duplicated trip table."""
    return trips.ingest_trips(read_table(spark, tables_dir, TRIP_RECORDS))


def write_ingested_trips(spark: SparkSession, tables_dir: str, trips_path: str,
                         rejects_path: str, mode: str = "overwrite") -> None:
    """Write the typed trip table and its quarantine as Parquet."""
    trips.write_ingested_trips(read_table(spark, tables_dir, TRIP_RECORDS), trips_path,
                               rejects_path, mode)


def extract_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup coordinate text of the export, header lines removed: ``line_no, x, y``."""
    return exports.extract_pickups(read_table(spark, tables_dir, EXPORT_ROWS))


def make_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export points built through 14-decimal fixed point: ``line_no, lon, lat``."""
    return exports.make_points(read_table(spark, tables_dir, EXPORT_ROWS), "c5", "c6")
