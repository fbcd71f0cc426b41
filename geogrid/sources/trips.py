"""Typed trips from the raw trip feed.

The feed (``trip_records``) carries the pickup point as text '(lon,lat)' and the pickup time
as text. Readers here parse both once, at the edge, into ``lon``/``lat`` doubles and a
``pickup_ts`` timestamp without time zone; rows that cannot be read are dropped or, for the
ingest job, set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions import text
from geogrid.functions.frames import keep_where

TRIP_TEXT_SCHEMA = (
    "vendor_code string, pickup_time string, dropoff_time string, passenger_count string, "
    "trip_distance string, pickup_point string, dropoff_point string"
)


def with_point(records: DataFrame, point_col: str = "pickup_point") -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from the point text (null when unreadable)."""
    return text.with_point(records, point_col)


def with_time(records: DataFrame, time_col: str = "pickup_time") -> DataFrame:
    """Add ``pickup_ts`` parsed from the time text (null when unreadable)."""
    return text.with_timestamp(records, time_col, "pickup_ts")


def parse_points(records: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Trip rows with a readable pickup point: ``*keep, lon, lat``; repeats kept.

    Only ``pickup_point`` and the ``keep`` columns are read from the table.
    """
    parsed = with_point(records.select(*keep, "pickup_point"))
    return keep_where(parsed, F.col("lon").isNotNull(), [*keep, "lon", "lat"])


def parse_times(records: DataFrame) -> DataFrame:
    """Trip rows with a readable pickup time: ``record_id, pickup_ts``; repeats kept."""
    parsed = with_time(records.select("record_id", "pickup_time"))
    return keep_where(parsed, F.col("pickup_ts").isNotNull(), ["record_id", "pickup_ts"])


def parse_trips(records: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Trip rows with both a readable point and time: ``*keep, pickup_ts, lon, lat``.

    Only the two text fields and the ``keep`` columns are read from the table.
    """
    parsed = with_time(with_point(records.select(*keep, "pickup_point", "pickup_time")))
    readable = F.col("lon").isNotNull() & F.col("pickup_ts").isNotNull()
    return keep_where(parsed, readable, [*keep, "pickup_ts", "lon", "lat"])


def trip_rejects(records: DataFrame) -> DataFrame:
    """The quarantine: rows whose point or time cannot be read, with the original text.

    ``reason`` is 'point', 'time' or 'both'. Rows that pass both tests are absent.
    """
    parsed = with_time(with_point(records.select("record_id", "pickup_point", "pickup_time")))
    bad_point = F.col("lon").isNull() | F.col("lat").isNull()
    bad_time = F.col("pickup_ts").isNull()
    reason = (
        F.when(bad_point & bad_time, F.lit("both"))
        .when(bad_point, F.lit("point"))
        .when(bad_time, F.lit("time"))
    )
    return keep_where(parsed.withColumn("reason", reason), F.col("reason").isNotNull(),
                      ["record_id", "pickup_point", "pickup_time", "reason"])


def ingest_trips(records: DataFrame) -> DataFrame:
    """The typed trip table: one row per ``record_id`` among readable rows.

    Re-sent copies of a record are identical, so the copy kept does not matter. The
    de-duplication is a grouping on ``record_id`` (partial aggregation map-side, then one
    shuffle of the already parsed and pruned rows).
    """
    trips = parse_trips(records, keep=("record_id", "uploaded_at"))
    cols = ("pickup_ts", "lon", "lat", "uploaded_at")
    return trips.groupBy("record_id").agg(*[F.any_value(c).alias(c) for c in cols])


def write_ingested_trips(records: DataFrame, trips_path: str, rejects_path: str,
                         mode: str = "overwrite") -> None:
    """Write the typed trip table and its quarantine as Parquet."""
    ingest_trips(records).write.mode(mode).parquet(trips_path)
    trip_rejects(records).write.mode(mode).parquet(rejects_path)


def read_trip_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan headerless ';'-separated trip text into ``record_id`` plus the raw text fields.

    The file carries no record id, so each line gets a stable one from its file and
    position (``monotonically_increasing_id``), enough to trace rejects back to a line.
    """
    raw = spark.read.csv(path, sep=";", schema=TRIP_TEXT_SCHEMA, header=False, mode="PERMISSIVE")
    return raw.withColumn("record_id", F.monotonically_increasing_id())
