"""Access to the raw input tables and to the session's shared working folder.

Input tables are Parquet datasets named ``<name>.parquet`` inside one folder. Each reader
returns the lazy scan; Catalyst prunes the columns and pushes filters into it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_RECEIPTS = "trip_receipts"
EXPORT_ROWS = "export_rows"
POINT_ROWS = "point_rows"
ZONE_RECTS = "zone_rects"
LANDMARK_FILES = "landmark_files"
LANDMARK_ATTRIBUTES = "landmark_attributes"


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables that cut lineage, and the state and output of streaming jobs, live
    below it. It must be set on the session (a shared file system on a cluster).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return d


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    return posixpath.join(shared_dir(spark).rstrip("/"), "geogrid", f"{label}-{uuid.uuid4().hex}")


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small derived tables (decoded landmarks) that several branches of one plan
    read: without it each branch would decode the files again. The checkpoint lands in the
    shared folder, so it survives the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
