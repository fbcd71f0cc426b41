"""Demand for taxis: what next week will bring, and which trips could share a taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions.frames import keep_where
from geogrid.functions.mercator import mercator_x, mercator_y
from geogrid.operators import grid as g
from geogrid.operators.forecast import week_forecast
from geogrid.operators.sharing import lone_trips
from geogrid.sources.trips import ingest_trips, with_point, with_time
from geogrid.tables import TRIP_RECORDS, materialize, read_table

WALK = 1000.0  # projected metres between two pickups, and between two drop-offs
WAIT = 600_000_000  # microseconds between two pickups


def pickup_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's last week, forecast from the feed before it: ``x, y, day, pickups, predicted``."""
    trips = g.clip_to_grid(ingest_trips(read_table(spark, tables_dir, TRIP_RECORDS)))
    return week_forecast(trips.select("x", "y", F.to_date("pickup_ts").alias("day")))


def shared_ride_ends(records: DataFrame) -> DataFrame:
    """One row per record whose trip lies in the grid: ``id``, both ends in projected metres, pickup time ``at`` and ``hour``."""
    ends = with_point(records.select("record_id", "pickup_point", "dropoff_point", "pickup_time"), "pickup_point")
    ends = with_point(ends.withColumnsRenamed({"lon": "from_lon", "lat": "from_lat"}), "dropoff_point")
    t = F.col("pickup_ts")
    inside = t.isNotNull()
    for c, low, high in (("lon", "min_x", "max_x"), ("lat", "min_y", "max_y")):
        for end in (c, f"from_{c}"):
            inside &= g.cell_index(end, g.DAY_OF_MONTH_GRID.step).between(*(getattr(g.DAY_OF_MONTH_GRID, b) for b in (low, high)))
    known = keep_where(with_time(ends), inside, ["record_id", "from_lon", "from_lat", "lon", "lat", "pickup_ts"])
    second = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    at = second * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    trips = known.select(
        F.col("record_id").alias("id"), mercator_x("from_lon").alias("from_x"), mercator_y("from_lat").alias("from_y"),
        mercator_x("lon").alias("to_x"), mercator_y("lat").alias("to_y"), at.alias("at"), F.hour(t).alias("hour"))
    return trips.groupBy("id").agg(*[F.any_value(c).alias(c) for c in trips.columns[1:]])


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per hour of day, and how many of them could share a taxi with another one: ``hour, trips, shareable``.

    Two trips can if their pickups are close in place and time and their drop-offs in place, on whatever hour or date.
    """
    trips = materialize(shared_ride_ends(read_table(spark, tables_dir, TRIP_RECORDS)))
    lone = lone_trips(trips.drop("hour"), WALK, WAIT)
    hour = F.pmod(F.floor(F.col("at") / 3_600_000_000), F.lit(24)).cast("int").alias("hour")
    alone = lone.groupBy(hour).agg(F.count("*").alias("alone"))
    return trips.groupBy("hour").agg(F.count("*").alias("trips")).join(alone, "hour", "left").select(
        "hour", "trips", (F.col("trips") - F.coalesce("alone", F.lit(0))).alias("shareable"))
