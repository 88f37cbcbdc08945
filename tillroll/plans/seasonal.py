"""Seasonal profile of monthly revenue and growth across years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seasonal_profile(mom: DataFrame, fill_zero: bool = True) -> DataFrame:
    """Mean monthly revenue and median month-over-month growth per calendar month.

    ``mom`` has the columns of the month-over-month report. With ``fill_zero`` a NULL
    revenue or growth counts as 0; otherwise NULLs are left out (all NULL gives NULL).
    The median averages the two middle values for an even count."""
    revenue = F.col("revenue").cast("double")
    growth = F.col("mom_growth_pct").cast("double")
    if fill_zero:
        revenue, growth = F.coalesce(revenue, F.lit(0.0)), F.coalesce(growth, F.lit(0.0))
    return (mom.groupBy("monthofyear", "monthname")
            .agg(F.avg(revenue).alias("revenue"), F.median(growth).alias("mom_growth_pct"))
            .select(F.col("monthofyear").cast("int").alias("monthofyear"), "monthname",
                    "revenue", "mom_growth_pct")
            .orderBy("monthofyear"))
