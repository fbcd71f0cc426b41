"""Structured Streaming versions of the ingest and count jobs.

The trip feed is read as a file stream (new Parquet files in a folder, processed in arrival
order). Each job keeps its progress and state in a checkpoint folder, so a stopped job
resumes where it left off: offsets are committed only with the batch's output, the sinks
are idempotent per batch id, and a replayed batch rewrites the same output.

* ``start_trip_ingest``: parses and de-duplicates records into the typed trip table (file
  sink, exactly once) and sends unreadable rows to a quarantine (a second file sink). The
  de-duplication state holds every ``record_id`` seen, because a re-sent copy may arrive at
  any time; it is kept in the RocksDB state store, on disk, partitioned by key.
* ``start_cell_counts``, ``start_zone_counts``: running counts per grid cell or rectangle. Both
  key spaces are bounded (the grid, the zone file), so each batch writes the complete
  current table as a snapshot under ``snapshots/batch_id=N``; the newest is current.
* ``start_hot_cells``: the cell counts, and after each batch the Gi* ranking of the complete
  current table, under ``ranking/batch_id=N``.
* ``start_refused_records``: receipts and trip rows joined by record id, in whatever order they
  arrive. Each batch writes the records that it changed under ``changes/batch_id=N``.

No watermark is used: late records (uploaded days after the trip) count like any other.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geogrid.operators import grid as g
from geogrid.operators.range_join import contains_join
from geogrid.sources.trips import parse_trips, parse_points, trip_rejects
from geogrid.sources.zones import parse_zones
from geogrid.tables import path_is_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a store is chosen.

    The default store holds all state in executor memory, which a growing key set (every
    record id ever seen) would outgrow. The provider is fixed when a query first starts.
    """
    if spark.conf.get(_PROVIDER, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(_PROVIDER, ROCKSDB)


def trip_record_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Stream the Parquet trip records under ``source`` (a folder, or one file).

    A streaming source needs a fixed schema: pass ``schema`` for a landing folder that may
    start empty; otherwise it is read once from the files already there.
    """
    schema = schema if schema is not None else spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path_is_dir(spark, source):
        return reader.parquet(source)
    folder, name = posixpath.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _writer(df: DataFrame, checkpoint: str, trigger: dict):
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def start_trip_ingest(records: DataFrame, out_dir: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the typed-table and quarantine queries; returns both handles.

    Output: ``out_dir/trips`` (``record_id, pickup_ts, lon, lat, uploaded_at``, one row per
    record id) and ``out_dir/rejects`` (``record_id, pickup_point, pickup_time, reason``).
    """
    trigger = trigger or {"availableNow": True}
    use_rocksdb_state(records.sparkSession)
    typed = parse_trips(records, keep=("record_id", "uploaded_at")).dropDuplicates(["record_id"]).select(
        "record_id", "pickup_ts", "lon", "lat", "uploaded_at")
    q1 = (_writer(typed, posixpath.join(out_dir, "_checkpoints", "trips"), trigger)
          .format("parquet").outputMode("append").start(posixpath.join(out_dir, "trips")))
    q2 = (_writer(trip_rejects(records), posixpath.join(out_dir, "_checkpoints", "rejects"), trigger)
          .format("parquet").outputMode("append").start(posixpath.join(out_dir, "rejects")))
    return [q1, q2]


def _snapshot_sink(path: str, after=None):
    """foreachBatch sink: write the batch as ``path/batch_id=N``, replacing a replayed batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(path, f"batch_id={batch_id}"))
        if after is not None:
            after(batch, batch_id)
    return sink


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest ``batch_id=N`` snapshot under ``path`` (without the ``batch_id`` column)."""
    snaps = spark.read.parquet(path)
    newest = snaps.select(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == newest).drop("batch_id")


def start_cell_counts(records: DataFrame, out_dir: str, trigger: dict | None = None,
                      grid: g.Grid = g.DAY_OF_MONTH_GRID, ranking_k: int | None = None) -> StreamingQuery:
    """Running trip counts per occupied grid cell; optionally the top-k Gi* ranking too."""
    trigger = trigger or {"availableNow": True}
    counts = g.cell_counts(g.clip_to_grid(parse_trips(records, keep=()), grid))
    after = None
    if ranking_k:
        ranking_path = posixpath.join(out_dir, "ranking")

        def after(batch: DataFrame, batch_id: int) -> None:
            snap = batch.sparkSession.read.parquet(posixpath.join(out_dir, "snapshots", f"batch_id={batch_id}"))
            top = g.top_cells(g.gi_star(snap, grid), ranking_k).select("x", "y", "z", "score")
            top.write.mode("overwrite").parquet(posixpath.join(ranking_path, f"batch_id={batch_id}"))

    sink = _snapshot_sink(posixpath.join(out_dir, "snapshots"), after)
    return (_writer(counts, posixpath.join(out_dir, "_checkpoints", "cells"), trigger)
            .outputMode("complete").foreachBatch(sink).start())


def start_zone_counts(records: DataFrame, zone_lines: DataFrame, out_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running pickup counts per rectangle text, against a static zone table."""
    trigger = trigger or {"availableNow": True}
    zones = parse_zones(zone_lines, keep=()).select("rectangle", "min_x", "min_y", "max_x", "max_y")
    pairs = contains_join(zones, parse_points(records, keep=()))
    counts = pairs.groupBy("rectangle").agg(F.count(F.lit(1)).alias("count"))
    sink = _snapshot_sink(posixpath.join(out_dir, "snapshots"))
    return (_writer(counts, posixpath.join(out_dir, "_checkpoints", "zones"), trigger)
            .outputMode("complete").foreachBatch(sink).start())


def start_refused_records(records: DataFrame, receipts: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow which received records lack a trip row.

    A record's row and receipts can lie far apart, so its state stays: whether a trip row came, and the number, first
    and last of its receipts. Both streams are summed into it, which needs no join and no order of arrival.
    """
    use_rocksdb_state(records.sparkSession)
    came = receipts.select("record_id", "received_at", F.lit(0).alias("row")).unionByName(
        records.select("record_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(1).alias("row")))
    state = came.groupBy("record_id").agg(
        F.max("row").alias("in_feed"), F.count("received_at").alias("receipts"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return (_writer(state, posixpath.join(out_dir, "_checkpoints", "refused"), trigger or {"availableNow": True})
            .outputMode("update").foreachBatch(_snapshot_sink(posixpath.join(out_dir, "changes"))).start())


def refused_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current list: received records whose latest state has no trip row."""
    changes = spark.read.parquet(posixpath.join(out_dir, "changes"))
    state = F.struct("in_feed", "receipts", "first_received_at", "last_received_at")
    latest = changes.groupBy("record_id").agg(F.max_by(state, "batch_id").alias("state")).select("record_id", "state.*")
    return latest.where("in_feed = 0").drop("in_feed")


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish; re-raise failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
