"""The streaming jobs run over the whole trip feed, returning the final tables.

Each call starts the job in a new folder below the session's shared folder
(``spark.checkpoint.dir``), processes everything available (``availableNow``) and returns
the resulting table. Running the job again on the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from geogrid.streaming import jobs
from geogrid.tables import TRIP_RECEIPTS, TRIP_RECORDS, ZONE_RECTS, fresh_path, read_table, table_path


def ingest_trips_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed trip table built by the streaming ingest."""
    out = out_dir or fresh_path(spark, "ingest-trips")
    jobs.run_to_end(jobs.start_trip_ingest(jobs.trip_record_stream(spark, table_path(tables_dir, TRIP_RECORDS)), out))
    return spark.read.parquet(posixpath.join(out, "trips"))


def cell_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cell counts kept current by the streaming job: ``x, y, z, count``."""
    out = out_dir or fresh_path(spark, "cell-counts")
    jobs.run_to_end(jobs.start_cell_counts(jobs.trip_record_stream(spark, table_path(tables_dir, TRIP_RECORDS)), out))
    return jobs.latest_snapshot(spark, posixpath.join(out, "snapshots"))


def hot_zones_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rectangle counts kept current by the streaming job: ``rectangle, count``."""
    out = out_dir or fresh_path(spark, "hot-zones")
    stream = jobs.trip_record_stream(spark, table_path(tables_dir, TRIP_RECORDS))
    jobs.run_to_end(jobs.start_zone_counts(stream, read_table(spark, tables_dir, ZONE_RECTS), out))
    return jobs.latest_snapshot(spark, posixpath.join(out, "snapshots"))


def hot_cells_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     k: int = 50) -> DataFrame:
    """The Gi* top-k ranking kept current by the streaming job: ``x, y, z, score``."""
    out = out_dir or fresh_path(spark, "hot-cells")
    stream = jobs.trip_record_stream(spark, table_path(tables_dir, TRIP_RECORDS))
    jobs.run_to_end(jobs.start_cell_counts(stream, out, ranking_k=k))
    return jobs.latest_snapshot(spark, posixpath.join(out, "ranking"))


def refused_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that the gateway received but the feed lacks: ``record_id, receipts, first_received_at, last_received_at``."""
    out = out_dir or fresh_path(spark, "refused-records")
    rows, receipts = (jobs.trip_record_stream(spark, table_path(tables_dir, t)) for t in (TRIP_RECORDS, TRIP_RECEIPTS))
    jobs.run_to_end(jobs.start_refused_records(rows, receipts, out))
    return jobs.refused_records(spark, out)
