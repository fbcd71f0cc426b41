"""Regions of a flow table: every cell follows its largest flow to a greater cell, up to a centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geogrid.tables import materialize


def flow_regions(flows: DataFrame) -> DataFrame:
    """``x, y, size, centre_x, centre_y`` of every cell of ``flows`` (from_x, from_y, to_x, to_y, trips).

    ``size`` is what arrives from other cells. The greater of two cells has the larger size, then the lower x and y.
    A cell whose largest flow leads to a greater cell belongs to that one's region; any other is a centre. Each round
    doubles the number of steps that a cell has followed, so long chains take few rounds.
    """
    flows = materialize(flows)
    away = flows.where((F.col("from_x") != F.col("to_x")) | (F.col("from_y") != F.col("to_y")))
    sizes = away.groupBy(F.col("to_x").alias("x"), F.col("to_y").alias("y")).agg(F.sum("trips").alias("size"))
    cells = flows.select(F.col("from_x").alias("x"), F.col("from_y").alias("y")).union(flows.select("to_x", "to_y")).distinct()
    cells = materialize(cells.join(sizes, ["x", "y"], "left").withColumn("size", F.coalesce("size", F.lit(0))))
    greatness = F.struct("size", (-F.col("x")).alias("west"), (-F.col("y")).alias("south"))
    targets = cells.select(F.col("x").alias("to_x"), F.col("y").alias("to_y"), greatness.alias("greatness"))
    main = away.join(targets, ["to_x", "to_y"]).groupBy(F.col("from_x").alias("x"), F.col("from_y").alias("y")).agg(
        F.max(F.struct("trips", "greatness"))["greatness"].alias("main"))
    up = F.coalesce(F.col("main") > greatness, F.lit(False))
    links = materialize(cells.join(main, ["x", "y"], "left").select(
        "x", "y", "size", F.when(up, -F.col("main.west")).otherwise(F.col("x")).alias("centre_x"),
        F.when(up, -F.col("main.south")).otherwise(F.col("y")).alias("centre_y")))
    while True:
        after = links.select(F.col("x").alias("centre_x"), F.col("y").alias("centre_y"),
                             F.col("centre_x").alias("next_x"), F.col("centre_y").alias("next_y"))
        moved = materialize(links.join(after, ["centre_x", "centre_y"]))
        links = moved.select("x", "y", "size", F.col("next_x").alias("centre_x"), F.col("next_y").alias("centre_y"))
        if moved.where("centre_x != next_x or centre_y != next_y").isEmpty():
            return links
