"""Daily forecasts per cell for the last week of a feed, learned from the weeks before it.

Most cells have few pickups a day, so a cell's own history of one weekday says little. Its forecast is
a weighted mean of two figures: the cell's average on that weekday, and what the cell's level over all
days and the whole city's weekly rhythm make of it. The weight follows from how much the weekday averages
differ from that rhythm beyond what chance explains, measured over all cells.

Days of an event or of an outage would spoil averages of a few weeks. Each day therefore counts at most a
few standard deviations from the median of its cell and weekday.

The tables have one row per cell and day at most, so their size depends on the grid and not on the number of trips.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geogrid.tables import materialize

WEEKS = 8  # of history that is learned from
SPREAD = 3.0  # standard deviations of a count that are taken as chance


def _city_rhythm(days: DataFrame, dates: list[int]) -> list[float]:
    """Share of each weekday in the city's pickups, around 1, by the median of its days."""
    totals = {(r["weekday"], r["week"]): r["pickups"] for r in days.groupBy("weekday", "week").agg(
        F.sum("pickups").alias("pickups")).collect()}  # WEEKS * 7 rows at most
    usual = [median([totals.get((d, w), 0) for w in range(1, n + 1)]) if n else None for d, n in enumerate(dates)]
    known = [u for u in usual if u is not None]
    middle = sum(known) / len(known) if known else 0
    return [1.0 if u is None else (u + 1) / (middle + 1) for u in usual]


def _steady_mean(counts: Column, dates: Column) -> Column:
    """Mean of ``dates`` daily counts, of which ``counts`` has those above 0; 0 without dates."""
    every = F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("bigint"), dates - F.size(counts)), counts))
    low, high = F.floor((dates + 1) / 2).cast("int"), F.floor(dates / 2).cast("int") + 1
    middle = (F.get(every, low - 1) + F.get(every, high - 1)) / 2
    reach = SPREAD * F.sqrt(middle + 1)
    total = F.aggregate(every, F.lit(0.0), lambda sum_, n: sum_ + F.least(F.greatest(n, middle - reach), middle + reach))
    return F.when(dates > 0, total / dates).otherwise(0.0)


def week_forecast(events: DataFrame) -> DataFrame:
    """Pickups and forecast of each cell on the last seven dates: ``x, y, day, pickups, predicted``.

    ``events`` has a cell ``x, y`` and a ``day`` (a date) per pickup; rows without a day are left out. Cells without
    a pickup before the last seven dates have no rows. No event of those dates changes a forecast.
    """
    counts = materialize(events.where("day is not null").groupBy("x", "y", "day").agg(F.count("*").alias("pickups")))
    last = counts.agg(F.max("day")).first()[0]
    ago = F.datediff(F.lit(last).cast("date"), "day")
    days = counts.withColumns({"weekday": F.pmod(ago, F.lit(7)), "week": F.floor(ago / 7).cast("int")})
    recent = F.col("week").between(1, WEEKS)
    oldest = days.where(recent).agg(F.max(7 * F.col("week") + F.col("weekday"))).first()[0] or 0
    dates = [max(oldest - d, 0) // 7 for d in range(7)]  # of each weekday; the feed may be younger than WEEKS
    rhythm = _city_rhythm(days.where(recent), dates)

    lists = [F.collect_list(F.when(recent & (F.col("weekday") == d), F.col("pickups"))) for d in range(7)]
    cells = days.where("week >= 1").groupBy("x", "y").agg(*[c.alias(f"day{d}") for d, c in enumerate(lists)])
    cells = cells.select("x", "y", F.array(*[_steady_mean(F.col(f"day{d}"), F.lit(n)) for d, n in enumerate(dates)]).alias("means"))
    seen = sum((F.get("means", F.lit(d)) * n for d, n in enumerate(dates)), F.lit(0.0))
    level = seen / max(sum(n * r for n, r in zip(dates, rhythm)), 1e-9)
    table = F.array(*[F.struct(F.lit(n).alias("dates"), F.lit(r).alias("rhythm")) for n, r in zip(dates, rhythm)])
    rows = cells.select("x", "y", level.alias("level"), F.posexplode(F.arrays_zip("means", table.alias("known"))).alias("weekday", "of"))
    rows = materialize(rows.select("x", "y", "weekday", F.col("of.means").alias("own"), F.col("of.known.dates").alias("dates"),
                                   (F.col("level") * F.col("of.known.rhythm")).alias("shared")))

    # The variance of an average of n counts is their mean / n; what exceeds it is the cells' own weekly rhythm.
    beyond = F.sum((F.col("own") - F.col("shared")) ** 2 - F.col("shared") / F.col("dates"))
    own_rhythm = max(rows.where("dates > 0").agg(beyond / F.sum(F.col("shared") ** 2)).first()[0] or 0.0, 0.0)
    signal = F.lit(own_rhythm) * F.col("shared") * F.col("dates")
    weight = signal / (signal + 1)
    week = days.where("week = 0").select("x", "y", "weekday", "pickups")
    return rows.join(week, ["x", "y", "weekday"], "left").select(
        "x", "y", F.date_sub(F.lit(last).cast("date"), F.col("weekday")).alias("day"), F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        (weight * F.col("own") + (1 - weight) * F.col("shared")).alias("predicted"))
