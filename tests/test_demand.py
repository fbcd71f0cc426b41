"""Forecasts on made-up feeds with events, and lone trips against all pairs."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from geogrid.operators.forecast import week_forecast
from geogrid.operators.sharing import lone_trips

LAST = date(2015, 3, 31)


def feed(spark, counts):
    """One row per pickup, from counts (cell, days ago)."""
    rows = [(x, 1, LAST - timedelta(days=int(ago)), int(n)) for (x, ago), n in np.ndenumerate(counts) if n]
    return spark.createDataFrame(rows, "x int, y int, day date, n int").selectExpr("x", "y", "day", "explode(sequence(1, n)) as i").drop("i")


def errors(forecast, counts):
    """Root mean square of the forecast's errors and of those of the week before, repeated."""
    rows = forecast.collect()
    ago = lambda r: (LAST - r.day).days
    assert all(r.predicted >= 0 and r.pickups == counts[r.x, ago(r)] for r in rows)
    own = np.mean([(r.predicted - r.pickups) ** 2 for r in rows])
    return own**0.5, np.mean([(counts[r.x, ago(r) + 7] - r.pickups) ** 2 for r in rows]) ** 0.5


@pytest.mark.parametrize("days, weekend", [(35, 1.0), (35, 3.0), (90, 0.3)])
def test_forecast_beats_last_week(spark, days, weekend):
    rng = np.random.default_rng(days)
    usual = rng.gamma(1.0, 6.0, 60)[:, None] * np.where(np.arange(days) % 7 < 2, weekend, 1.0)
    usual[:20] = usual[:20, ::-1]  # cells with another weekly rhythm
    counts = rng.poisson(usual)
    counts[rng.integers(0, 60, 8), rng.integers(14, days, 8)] += 200  # events before the last two weeks
    own, naive = errors(week_forecast(feed(spark, counts)), counts)
    assert own <= 0.85 * naive


def test_forecast_learns_from_the_weeks_before_alone(spark):
    counts = np.random.default_rng(1).poisson(3.0, (5, 40))
    counts[4, 7:] = 0  # seen in the last week only: no rows
    other = counts.copy()
    other[:, :7] = other[:, :7] * 9 + 1
    forecast = lambda c: {(r.x, r.day): r.predicted for r in week_forecast(feed(spark, c)).collect()}
    counts[0, 0] = 1  # the last date stays
    assert forecast(counts) == pytest.approx(forecast(other)) and len(forecast(counts)) == 4 * 7


def test_forecast_of_short_and_empty_feeds(spark):
    assert week_forecast(feed(spark, np.ones((2, 7), int))).count() == 0
    rows = week_forecast(feed(spark, np.ones((2, 9), int))).collect()
    assert len(rows) == 14 and all(0 <= r.predicted < 2 for r in rows)
    empty = spark.createDataFrame([(1, 1, None)], "x int, y int, day date")
    assert week_forecast(empty).count() == 0 and week_forecast(empty.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1500, 4000, 12000])
def test_lone_trips_equal_all_pairs(spark, spread):
    rng = np.random.default_rng(spread)
    ends = rng.integers(-spread, spread, (600, 4)).astype(float)
    at = rng.integers(-3000, 3000, 600)
    ends[:150], at[:150] = ends[0], at[0]  # one stand at one moment
    ends[150], at[150] = ends[0] + [1000, 0, 0, 1000], at[0] + 600  # just in reach of it
    ends[151], at[151] = ends[0] + [1000, 1, 0, 1000], at[0] + 600
    near = lambda a: np.hypot(a[:, None, 0] - a[None, :, 0], a[:, None, 1] - a[None, :, 1]) <= 1000
    partners = near(ends[:, :2]) & near(ends[:, 2:]) & (np.abs(at[:, None] - at) <= 600)
    rows = [(i, *map(float, e), int(t)) for i, (e, t) in enumerate(zip(ends, at))]
    table = spark.createDataFrame(rows, "id long, from_x double, from_y double, to_x double, to_y double, at long")
    got = sorted(r.id for r in lone_trips(table, 1000.0, 600).collect())
    assert got == list(np.flatnonzero(partners.sum(axis=1) == 1)) and 0 < len(got)
    assert lone_trips(table.limit(0), 1000.0, 600).count() == 0
