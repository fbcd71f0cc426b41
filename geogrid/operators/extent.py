"""Bounding boxes of point and vertex tables, as one-row DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extent(df: DataFrame, x: str = "x", y: str = "y", count: Column | None = None) -> DataFrame:
    """One row: ``min_x, min_y, max_x, max_y, width, height, area, n``.

    Rows with a null coordinate are ignored by the bounds. ``n`` is ``count`` (an
    aggregate expression) or, by default, the number of rows. With no rows, ``n`` is 0
    and every other column is null. A single partial-and-final aggregate: no shuffle of rows.
    """
    n = count if count is not None else F.count(F.lit(1))
    b = df.agg(F.min(x).alias("min_x"), F.min(y).alias("min_y"),
               F.max(x).alias("max_x"), F.max(y).alias("max_y"), n.alias("n"))
    return b.select(
        "min_x", "min_y", "max_x", "max_y",
        (F.col("max_x") - F.col("min_x")).alias("width"),
        (F.col("max_y") - F.col("min_y")).alias("height"),
        ((F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))).alias("area"),
        F.col("n").cast("bigint").alias("n"),
    )
