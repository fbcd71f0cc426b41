"""Spatially clustered copy of the parsed trip points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.operators.layout import cluster_by_space as cluster
from geogrid.sources.trips import parse_points
from geogrid.tables import TRIP_RECORDS, read_table


def cluster_by_space(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Readable trip points laid out by Z-order: ``record_id, lon, lat, zkey, partition``.

    ``partition`` is the Spark partition each row lands in, so the balance of the layout
    can be read off the result.
    """
    laid = cluster(parse_points(read_table(spark, tables_dir, TRIP_RECORDS)), partitions)
    return laid.withColumn("partition", F.spark_partition_id())
