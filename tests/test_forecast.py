"""Forecasting laws: straight lines continue exactly; smoothing equals its recursion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators.trend import fit_trend_season, forecast_trend_season, smoothed_level


def _months(n, start=dt.date(2020, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_straight_line_is_continued_exactly(spark):
    rows = [("a", d, 10.0 + 2.5 * i) for i, d in enumerate(_months(30))]
    rows += [(None, d, 7.0) for d in _months(30)]
    df = spark.createDataFrame(rows, "k string, period_start date, y double")
    fit, season = fit_trend_season(df, ["k"])
    got = {(r.k, r.period_start): r.forecast for r in forecast_trend_season(fit, season, ["k"], 12).collect()}
    ahead = _months(42)[30:]
    for i, d in enumerate(ahead):
        assert got[("a", d)] == pytest.approx(10.0 + 2.5 * (30 + i), abs=1e-6)
        assert got[(None, d)] == pytest.approx(7.0, abs=1e-9)


def test_seasonal_residuals_are_added_per_calendar_month(spark):
    # Made-up series: flat 100 with +12 every December.
    rows = [("s", d, 100.0 + (12.0 if d.month == 12 else 0.0)) for d in _months(36)]
    df = spark.createDataFrame(rows, "k string, period_start date, y double")
    fit, season = fit_trend_season(df, ["k"])
    got = {r.period_start.month: r.forecast for r in forecast_trend_season(fit, season, ["k"], 12).collect()}
    assert got[12] - got[11] == pytest.approx(12.0, abs=1e-6)


def test_smoothing_equals_recursion(spark):
    ys = [5.0, 9.0, 2.0, 8.0, 8.0, 1.0, 4.0]
    rows = [("x", d, y) for d, y in zip(_months(len(ys)), ys)]
    level = ys[0]
    for y in ys[1:]:
        level = 0.3 * y + 0.7 * level
    df = spark.createDataFrame(rows, "k string, period_start date, y double")
    got = smoothed_level(df, ["k"], 0.3).first()
    assert got.level == pytest.approx(level, rel=1e-12)
    assert got.last_period == _months(len(ys))[-1]
