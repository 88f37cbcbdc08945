"""Monthly revenue series and forecasts per category or product.

Series are gap-free over the month range of the whole data (months without revenue are 0).
The main model is a least-squares linear trend plus the mean residual of each calendar
month; the baseline repeats the same month of the last observed year; a backtest holds out
the last 12 months and compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_keys
from tillroll.operators.series import fill_grid
from tillroll.operators.trend import (fit_trend_season, forecast_trend_season, smoothed_level,
                                      with_time_index)
from tillroll.plans.reports import REVENUE, key_to_date, monthly_by_product
from tillroll.plans.star import Star
from tillroll.session import checkpoint_dir



def _zero():
    return F.lit(0).cast(REVENUE)


def _monthly_series(star: Star, attr: str) -> DataFrame:
    """Gap-free monthly revenue per ``attr`` of the products, from the first to the last month with lines.

    The months with lines are stored first: the bounds, the series and every use of the result read
    that small table instead of the lines."""
    checkpoint_dir(star.factsales.sparkSession)
    values = (monthly_by_product(star, attr).groupBy(attr, "_ym").agg(F.sum("_rev").cast(REVENUE).alias("revenue"))
              .select(attr, F.to_date(F.col("_ym").cast("string"), "yyyyMM").alias("period_start"),
                      F.coalesce("revenue", _zero()).alias("revenue"))).checkpoint()
    lo, hi = (values.select(f("period_start")).scalar() for f in (F.min, F.max))
    return fill_grid(values, values.select(attr).distinct(), [attr], "period_start", "revenue", lo, hi,
                     "1 month", _zero())


def sales_time_series(star: Star) -> DataFrame:
    """Gap-free monthly revenue per product category (NULL category is one series)."""
    return _monthly_series(star, "category").orderBy(F.col("category").asc_nulls_last(), "period_start")


def daily_sales_series(star: Star) -> DataFrame:
    """Gap-free daily revenue from the first to the last order date."""
    daily = (star.factsales.groupBy("datekey").agg(F.sum("totalsales").cast(REVENUE).alias("revenue"))
             .select(key_to_date("datekey").alias("fulldate"), "revenue"))
    lo = star.factsales.select(key_to_date(F.min("datekey"))).scalar()
    hi = star.factsales.select(key_to_date(F.max("datekey"))).scalar()
    # One row expands to the calendar span of the data.
    days = star.factsales.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("fulldate"))
    return (days.join(daily, "fulldate", "left")
            .select("fulldate", F.coalesce("revenue", _zero()).alias("revenue"))
            .orderBy("fulldate"))


def _as_y(series: DataFrame) -> DataFrame:
    return series.withColumn("y", F.col("revenue").cast("double"))


def sales_forecast(star: Star, horizon: int = 12) -> DataFrame:
    """Trend plus mean monthly residual, fitted per category on all months."""
    series = _as_y(sales_time_series(star))
    fit, season = fit_trend_season(series, ["category"])
    return (forecast_trend_season(fit, season, ["category"], horizon)
            .orderBy(F.col("category").asc_nulls_last(), "period_start"))


def seasonal_naive_forecast(star: Star, horizon: int = 12) -> DataFrame:
    """Each of the next months repeats the revenue of the month exactly 12 months earlier."""
    series = sales_time_series(star)
    last = series.groupBy("category").agg(F.max("period_start").alias("_last"))
    ahead = (last.select("category", "_last",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
             .select("category", F.add_months("_last", F.col("_k")).alias("period_start")))
    ahead = ahead.withColumn("_source", F.add_months("period_start", -12))
    source = series.select("category", F.col("period_start").alias("_source"),
                           F.col("revenue").alias("forecast"))
    return (join_on_keys(ahead, source, ["category", "_source"], "left")
            .select("category", "period_start", F.col("forecast").cast(REVENUE).alias("forecast"))
            .orderBy(F.col("category").asc_nulls_last(), "period_start"))


def forecast_backtest(star: Star, holdout: int = 12) -> DataFrame:
    """Mean absolute error of the trend-plus-season model and of the seasonal-naive baseline
    over the last ``holdout`` months, per category with at least 2 x holdout months."""
    series = with_time_index(_as_y(sales_time_series(star)), ["category"], name="_i")
    sizes = series.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    series = join_on_keys(series, sizes, ["category"]).where(F.col("_n") >= 2 * holdout)
    train = series.where(F.col("_i") < F.col("_n") - holdout)
    test = series.where(F.col("_i") >= F.col("_n") - holdout)
    fit, season = fit_trend_season(train.select("category", "period_start", "y"), ["category"])
    predicted = forecast_trend_season(fit, season, ["category"], holdout)
    naive = series.select("category", F.add_months("period_start", 12).alias("period_start"),
                          F.col("y").alias("_naive"))
    scored = join_on_keys(join_on_keys(test, predicted, ["category", "period_start"]),
                          naive, ["category", "period_start"], "left")
    return (scored.groupBy("category").agg(
                F.avg(F.abs(F.col("y") - F.col("forecast"))).alias("model_mae"),
                F.avg(F.abs(F.col("y") - F.col("_naive"))).alias("naive_mae"),
                F.count(F.lit(1)).cast("int").alias("months"))
            .orderBy(F.col("category").asc_nulls_last()))


def product_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Trend plus mean monthly residual per product, over gap-free monthly series."""
    filled = _as_y(_monthly_series(star, "productid"))
    fit, season = fit_trend_season(filled, ["productid"])
    return forecast_trend_season(fit, season, ["productid"], horizon)


def smoothed_forecast(star: Star, alpha: float = 0.3, horizon: int = 12) -> DataFrame:
    """Simple exponential smoothing per category; every future month gets the final level."""
    level = smoothed_level(_as_y(sales_time_series(star)), ["category"], alpha)
    ahead = level.select("category", "last_period", "level",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    return (ahead.select("category", F.add_months("last_period", F.col("_k")).alias("period_start"),
                         F.col("level").alias("forecast"))
            .orderBy(F.col("category").asc_nulls_last(), "period_start"))
