"""Pickup points from the raw comma export and from the headerless coordinate file.

The export is read without a header, so its header line (and the header of every file that
was appended to it) arrives as data; ``extract_pickups`` drops every line equal to it.
Both sources build points through a 14-decimal fixed-point value, as the co-location and
map analyses expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.functions.frames import keep_where
from geogrid.functions.text import with_fixed_point_doubles


def extract_pickups(export: DataFrame, x_col: str = "c5", y_col: str = "c6") -> DataFrame:
    """Pickup coordinate text of the export, header lines removed: ``line_no, x, y``.

    The header is the line with the lowest ``line_no``. Every line whose (x, y) equal the
    header's under null-safe comparison is dropped; others are kept with their text as
    stored. The header is found by a one-row aggregate joined back as a scalar subquery.
    """
    lines = export.select("line_no", F.col(x_col).alias("x"), F.col(y_col).alias("y"))
    header = lines.select(F.min_by(F.struct("x", "y"), "line_no").alias("h"))
    hx = header.select(F.col("h.x")).scalar()
    hy = header.select(F.col("h.y")).scalar()
    same = F.col("x").eqNullSafe(hx) & F.col("y").eqNullSafe(hy)
    return lines.where(~same)


def make_points(coords: DataFrame, x_col: str = "x", y_col: str = "y") -> DataFrame:
    """Points from coordinate text through DECIMAL(24,14): ``line_no, lon, lat``.

    Values are rounded half away from zero to 14 places, then taken as the nearest double.
    Lines where either value is not a decimal number are dropped, and so are values with an exponent
    (``-7.39e1``): fixed-point exports don't write any, so one is a sign of a damaged line.
    """
    pts = with_fixed_point_doubles(
        coords.select("line_no", x_col, y_col), {"lon": x_col, "lat": y_col}
    )
    readable = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return keep_where(pts, readable, ["line_no", "lon", "lat"])


def export_points(export: DataFrame) -> DataFrame:
    """The export's pickup points: header lines dropped, then ``make_points``."""
    return make_points(extract_pickups(export))


def coordinate_points(point_lines: DataFrame) -> DataFrame:
    """Points of the headerless coordinate file (``c0`` longitude, ``c1`` latitude)."""
    return make_points(point_lines, "c0", "c1")


def read_point_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headerless ',' coordinate file into ``line_no, c0, c1``."""
    raw = spark.read.csv(path, schema="c0 string, c1 string", header=False)
    return raw.withColumn("line_no", F.monotonically_increasing_id()).select("line_no", "c0", "c1")


def read_export_text(spark: SparkSession, path: str, n_fields: int = 9) -> DataFrame:
    """Scan a raw ',' trip export, header line included as data, into ``line_no, c0..``."""
    schema = ", ".join(f"c{i} string" for i in range(n_fields))
    raw = spark.read.csv(path, schema=schema, header=False)
    return raw.withColumn("line_no", F.monotonically_increasing_id())
