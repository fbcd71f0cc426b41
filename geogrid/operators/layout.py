"""Spatial layout of point tables for repeated spatial queries.

Points are keyed by a Z-order curve over longitude and latitude and range-partitioned on
(key, tie-breaker), then sorted within each partition. Nearby points land in the same
partition and in the same Parquet row groups, so min/max statistics on ``zkey`` (and on
``lon``/``lat``) let later range filters skip most files. Range boundaries come from
Spark's sample of the keys; breaking ties with a unique column means even one position
holding a third of all rows is spread over several balanced partitions.

``write_indexed`` also lists which tiles each file has points in. As nearby points share a file, that
list is short, and ``read_near`` uses it to open only the files that some zone can need.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions.zorder import morton_key, quantize
from geogrid.operators.range_join import ZoneTiles, point_tiles

WORLD = (-180.0, -90.0, 180.0, 90.0)


def cluster_by_space(points: DataFrame, partitions: int | None = None,
                     tie_breaker: str = "record_id",
                     bounds: tuple[float, float, float, float] = WORLD) -> DataFrame:
    """``points`` (``lon, lat`` and ``tie_breaker``) laid out by Z-order, with ``zkey``.

    ``partitions`` defaults to the session's shuffle partition count.
    """
    spark = points.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lo_x, lo_y, hi_x, hi_y = bounds
    key = morton_key(quantize(F.col("lon"), lo_x, hi_x), quantize(F.col("lat"), lo_y, hi_y))
    keyed = points.withColumn("zkey", key)
    return keyed.repartitionByRange(n, "zkey", tie_breaker).sortWithinPartitions("zkey", tie_breaker)


def write_clustered(points: DataFrame, path: str, partitions: int | None = None,
                    tie_breaker: str = "record_id", mode: str = "overwrite") -> None:
    """Write the Z-ordered layout as Parquet, one sorted file per range partition."""
    cluster_by_space(points, partitions, tie_breaker).write.mode(mode).parquet(path)


def write_indexed(points: DataFrame, path: str, tile: float, partitions: int | None = None, tie_breaker: str = "record_id") -> None:
    """Write the layout below ``path/points``, and below ``path/tiles`` the tiles of side ``tile`` in each file."""
    spark = points.sparkSession
    write_clustered(points, posixpath.join(path, "points"), partitions, tie_breaker, mode="error")
    stored = spark.read.parquet(posixpath.join(path, "points")).select("lon", "lat", F.input_file_name().alias("file"))
    tiles = point_tiles(stored, [0], tile).groupBy("file", "tx", "ty").agg(F.count("*").alias("points"))
    tiles.withColumn("tile", F.lit(float(tile))).write.parquet(posixpath.join(path, "tiles"))


def files_near(spark: SparkSession, path: str, zones: ZoneTiles) -> list[str]:
    """The files of an indexed layout with points in a tile that a zone overlaps. One name per file at most."""
    tiles = spark.read.parquet(posixpath.join(path, "tiles")).where(F.col("tile") == zones.tile)
    levels = F.explode(F.array(*map(F.lit, zones.levels)))
    size = F.pow(F.lit(2.0), F.col("level"))
    tiles = tiles.withColumn("level", levels).withColumns({"tx": F.floor(F.col("tx") / size), "ty": F.floor(F.col("ty") / size)})
    needed = zones.table.select("level", "tx", "ty").distinct()
    return [r["file"] for r in tiles.join(needed, ["level", "tx", "ty"], "left_semi").select("file").distinct().collect()]


def read_near(spark: SparkSession, path: str, zones: ZoneTiles) -> DataFrame:
    """The points of an indexed layout without the files that no zone overlaps."""
    stored = spark.read.parquet(posixpath.join(path, "points"))
    files = files_near(spark, path, zones)
    return spark.read.schema(stored.schema).parquet(*files) if files else stored.limit(0)
