"""Headerless CSV reports.

Both reports are small by construction (at most k cells; one row per distinct zone), so
they are written as a single file in row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_hot_cells(cells: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ranked cells as headerless ``x,y,z`` in rank order, replacing earlier output.

    ``cells`` is a top-k result, which Spark already holds in one ordered partition.
    """
    cells.select("x", "y", "z").coalesce(1).write.mode(mode).csv(path, header=False)


def write_hot_zones(zones: DataFrame, path: str, mode: str = "ignore") -> None:
    """Write zone counts as one headerless CSV file in row order, rectangle quoted.

    The default mode leaves existing output untouched when ``path`` already exists.
    The rows are sorted by rectangle text inside the one partition that writes them.
    """
    zones.select("rectangle", "count").repartition(1).sortWithinPartitions("rectangle").write.mode(mode).csv(
        path, header=False, quoteAll=False
    )
