"""Per-series forecasting models fitted with grouped aggregates.

A series is identified by ``keys`` and has one row per month (``period`` is the month's
first day) with a double value ``y``. Fitting is a ``groupBy`` over the series keys, so one
job fits any number of series in parallel; no series is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_keys


def with_time_index(series: DataFrame, keys: Sequence[str], period: str = "period_start",
                    name: str = "t") -> DataFrame:
    """Add t = 0, 1, ... months since the series' first month."""
    months = F.year(period) * 12 + F.month(period)
    first = F.min(months).over(Window.partitionBy(*keys))
    return series.withColumn(name, (months - first).cast("int"))


def fit_trend_season(series: DataFrame, keys: Sequence[str], y: str = "y",
                     period: str = "period_start") -> tuple[DataFrame, DataFrame]:
    """Ordinary least squares line y = a + b t per series, plus the mean residual per
    calendar month. Returns (fit: keys, a, b, last_t, last_period; season: keys, moy, s).

    A series of one month has slope 0 and its value as intercept."""
    indexed = with_time_index(series, keys, period)
    fit = indexed.groupBy(*keys).agg(
        F.coalesce(F.regr_intercept(F.col(y), F.col("t")), F.avg(y)).alias("a"),
        F.coalesce(F.regr_slope(F.col(y), F.col("t")), F.lit(0.0)).alias("b"),
        F.max("t").alias("last_t"), F.max(period).alias("last_period"))
    resid = join_on_keys(indexed, fit.select(*keys, "a", "b"), keys)
    season = resid.groupBy(*keys, F.month(period).alias("moy")).agg(
        F.avg(F.col(y) - (F.col("a") + F.col("b") * F.col("t"))).alias("s"))
    return fit, season


def forecast_trend_season(fit: DataFrame, season: DataFrame, keys: Sequence[str],
                          horizon: int, period: str = "period_start") -> DataFrame:
    """a + b t + s(calendar month) for the ``horizon`` months after each series' last."""
    ahead = fit.select(*keys, "a", "b", "last_t", "last_period",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    ahead = ahead.select(*keys, "a", "b", (F.col("last_t") + F.col("_step")).alias("t"),
                         F.add_months("last_period", F.col("_step")).alias(period))
    ahead = ahead.withColumn("moy", F.month(period))
    joined = join_on_keys(ahead, season, [*keys, "moy"], "left")
    return joined.select(*keys, period, (F.col("a") + F.col("b") * F.col("t")
                                         + F.coalesce(F.col("s"), F.lit(0.0))).alias("forecast"))


def smoothed_level(series: DataFrame, keys: Sequence[str], alpha: float, y: str = "y",
                   period: str = "period_start") -> DataFrame:
    """Final level of simple exponential smoothing, L_1 = y_1 and
    L_t = alpha y_t + (1 - alpha) L_(t-1), per series, with its last period.

    The recursion runs over each series' months in date order as one array ``aggregate``
    (a series holds one value per calendar month, so the array is bounded by the calendar)."""
    ordered = series.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(period).alias("p"), F.col(y).alias("y"))))
        .alias("_pts"), F.max(period).alias("last_period"))
    level = F.aggregate(
        F.slice("_pts", 2, 1 << 30), F.col("_pts")[0]["y"],
        lambda acc, pt: F.lit(alpha) * pt["y"] + F.lit(1.0 - alpha) * acc)
    return ordered.select(*keys, "last_period", level.alias("level"))
