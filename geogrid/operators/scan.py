"""Space-time scan statistic: the boxes of cells and days that hold more events than place and day explain.

A box is a rectangle of cells over a few consecutive days. Its expected number is the number of events in its
cells on any day, times the share of all events that fall on its days. The score is the log likelihood ratio of
the events seen to those expected.

Every task takes the days from one first day on and reads all boxes off prefix sums, so a box costs the same
whatever it holds. What goes back and forth is one box per first day.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geogrid.operators.grid import Grid
from geogrid.tables import materialize

MAX_CELLS = 10
MAX_DAYS = 3
BOX = """min_x int, max_x int, min_y int, max_y int, first_day date, last_day date,
         pickups bigint, expected double, score double"""


def _sums(prefix: np.ndarray, width: int, height: int) -> np.ndarray:
    """The sum of every rectangle of that size."""
    return prefix[width:, height:] - prefix[:-width, height:] - prefix[width:, :-height] + prefix[:-width, :-height]


def _prefix(counts: np.ndarray) -> np.ndarray:
    return np.pad(counts, ((1, 0), (1, 0))).cumsum(axis=0).cumsum(axis=1)


def scores(seen: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Log likelihood ratios; minus infinity where no more was seen than expected."""
    more = seen > expected
    seen, expected = np.where(more, seen, 1.0), np.where(more, expected, 0.5)
    rest = total - seen
    outside = np.where(rest > 0, rest * np.log(np.where(rest > 0, rest, 1.0) / (total - expected)), 0.0)
    return np.where(more, seen * np.log(seen / expected) + outside, -np.inf)


def best_box(days: np.ndarray, on_any_day: np.ndarray, per_day: list[int], total: int, taken: Iterable[tuple]) -> tuple | None:
    """(score, days, min_x, min_y, max_x, max_y, seen, expected) of the best box from the first of ``days`` on.

    ``taken`` lists the boxes (first and last day, then x and y likewise, all counted from the start of ``days`` and
    the grid) that it may not share a cell and day with. Of equal boxes, the smallest is best, then that of lowest x and y.
    """
    everywhere = _prefix(on_any_day)
    best = None
    for length in range(1, len(days) + 1):
        here = _prefix(days[:length].sum(axis=0))
        on_days = sum(per_day[:length])
        near = [t[2:] for t in taken if t[0] < length and t[1] >= 0]
        for width in range(1, min(MAX_CELLS, on_any_day.shape[0]) + 1):
            for height in range(1, min(MAX_CELLS, on_any_day.shape[1]) + 1):
                seen = _sums(here, width, height)
                expected = _sums(everywhere, width, height) * on_days / total
                score = scores(seen, expected, total)
                for x0, x1, y0, y1 in near:
                    score[max(x0 - width + 1, 0) : x1 + 1, max(y0 - height + 1, 0) : y1 + 1] = -np.inf
                x, y = np.unravel_index(score.argmax(), score.shape)
                if score[x, y] > -np.inf:
                    found = (-score[x, y], width * height * length, x, y, x + width - 1, y + height - 1, length, seen[x, y], expected[x, y])
                    best = min(best, found) if best else found
    return best and (-best[0], best[6], *best[2:6], *best[7:])


def scan_clusters(events: DataFrame, grid: Grid, k: int = 10) -> DataFrame:
    """The ``k`` best boxes of ``events`` (x, y, day; one row each) that share no cell on the same day, best first.

    Events outside the grid don't count. The number of days is bounded by the calendar, and so is what is collected.
    """
    inside = F.col("x").between(grid.min_x, grid.max_x) & F.col("y").between(grid.min_y, grid.max_y) & F.col("day").isNotNull()
    counts = materialize(events.where(inside).groupBy("x", "y", "day").agg(F.count("*").alias("n")))
    per_day = {r["day"]: r["n"] for r in counts.groupBy("day").agg(F.sum("n").alias("n")).collect()}
    total = sum(per_day.values())
    on_any_day = np.zeros((grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1), dtype=np.int64)
    for r in counts.groupBy("x", "y").agg(F.sum("n").alias("n")).collect():  # one row per cell of the grid
        on_any_day[r["x"] - grid.min_x, r["y"] - grid.min_y] = r["n"]
    steps = F.explode(F.sequence(F.lit(0), F.lit(MAX_DAYS - 1))).alias("step")
    windows = counts.select("x", "y", "day", "n", steps).select("x", "y", "n", "step", F.date_sub("day", F.col("step")).alias("first_day"))

    def search(first_days: list[date], ranked: list[dict]) -> dict[date, dict]:
        def best(window: pd.DataFrame) -> pd.DataFrame:
            first = window["first_day"].iloc[0]
            days = np.zeros((MAX_DAYS, *on_any_day.shape), dtype=np.int64)
            days[window["step"], window["x"] - grid.min_x, window["y"] - grid.min_y] = window["n"]
            taken = [((b["first_day"] - first).days, (b["last_day"] - first).days, b["min_x"] - grid.min_x, b["max_x"] - grid.min_x,
                      b["min_y"] - grid.min_y, b["max_y"] - grid.min_y) for b in ranked]
            found = best_box(days, on_any_day, [per_day.get(first + timedelta(i), 0) for i in range(MAX_DAYS)], total, taken)
            rows = []
            if found:
                score, length, x0, y0, x1, y1, seen, expected = found
                rows = [(x0 + grid.min_x, x1 + grid.min_x, y0 + grid.min_y, y1 + grid.min_y,
                         first, first + timedelta(length - 1), seen, expected, score)]
            return pd.DataFrame(rows, columns=[c.split()[0] for c in BOX.split(",")])

        wanted = windows.where(F.col("first_day").isin(first_days))
        return {r["first_day"]: r.asDict() for r in wanted.groupBy("first_day").applyInPandas(best, BOX).collect()}

    ranked: list[dict] = []
    boxes = search([*per_day], ranked) if per_day else {}
    while boxes and len(ranked) < k:
        size = lambda b: (b["max_x"] - b["min_x"] + 1) * (b["max_y"] - b["min_y"] + 1) * ((b["last_day"] - b["first_day"]).days + 1)
        ranked.append(min(boxes.values(), key=lambda b: (-b["score"], size(b), b["first_day"], b["min_x"], b["min_y"], b["max_x"], b["max_y"])))
        first, last = ranked[-1]["first_day"], ranked[-1]["last_day"]
        # Only boxes that reach into the days of the new one can have lost their place.
        again = [d for d in boxes if first - timedelta(MAX_DAYS - 1) <= d <= last]
        boxes = {d: b for d, b in boxes.items() if d not in again} | (search(again, ranked) if len(ranked) < k else {})
    rows = [(rank, *b.values()) for rank, b in enumerate(ranked, 1)]
    return events.sparkSession.createDataFrame(rows, "rank int, " + BOX)
