"""Trips without a partner: no other one starts and ends nearby at about the same time.

Only whether a partner exists matters, so no pairs are listed where trips are dense. Trips are first
counted in blocks so small that any two trips of a block can share. What is alone in its block is then looked for
in wider blocks of all trips. A wide block holds few lone trips however many trips it has, as
each takes up a small block of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geogrid.operators.sizing import split_join
from geogrid.tables import materialize

PLACE = ["from_x", "from_y", "to_x", "to_y"]
TIGHT = 0.99999  # keeps rounding from joining two trips that are just out of reach
WIDE = 4  # width of a wide block, in reaches


def _apart(x: str, y: str) -> Column:
    dx, dy = F.col(x) - F.col(f"lone.{x}"), F.col(y) - F.col(f"lone.{y}")
    return F.sqrt(dx * dx + dy * dy)


def lone_trips(trips: DataFrame, reach: float, wait: int) -> DataFrame:
    """Those of ``trips`` (id, from_x, from_y, to_x, to_y, at) that have no partner.

    Partners start at most ``reach`` apart, end at most ``reach`` apart, and start at most ``wait`` apart in time,
    in the unit of the whole number ``at``. ``id`` is unique.
    """
    side = TIGHT * reach / math.sqrt(2)
    block = [F.floor(F.col(c) / side).alias(f"b{i}") for i, c in enumerate(PLACE)] + [F.floor(F.col("at") / wait).alias("b4")]
    row = F.struct("id", *PLACE, "at")
    lone = trips.groupBy(*block).agg(F.count("*").alias("n"), F.any_value(row).alias("lone")).where("n = 1").select("lone")
    lone = materialize(lone)

    width = {**dict.fromkeys(PLACE, reach), "at": wait}
    keys = {c: f"w{i}" for i, c in enumerate(width)}
    near = lone
    for c, key in keys.items():
        own, size = F.col(f"lone.{c}"), WIDE * width[c]
        first, last = (F.floor((own + d * width[c] * (2 - TIGHT)) / size) for d in (-1, 1))
        near = near.withColumn(key, F.explode(F.sequence(first, last)))
    wide = trips.withColumns({key: F.floor(F.col(c) / (WIDE * width[c])) for c, key in keys.items()})
    met = split_join(wide, near, list(keys.values())).where(
        (F.col("id") != F.col("lone.id")) & (F.abs(F.col("at") - F.col("lone.at")) <= wait)
        & (_apart("from_x", "from_y") <= reach) & (_apart("to_x", "to_y") <= reach))
    return lone.select("lone.*").join(met.select(F.col("lone.id").alias("id")).distinct(), "id", "left_anti")
