"""Gap-free time series on a monthly or daily grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_keys


def fill_grid(values: DataFrame, series: DataFrame, keys: Sequence[str], period: str,
              value: str, start: Column, end: Column, step: str, zero: Column) -> DataFrame:
    """One row per (series, period) from ``start`` to ``end`` by ``step`` ('1 month' or
    '1 day'); periods without a value get ``zero``.

    Each series row expands to its own periods (bounded by the calendar span), and the
    observed values join on (keys, period)."""
    grid = series.select(*keys, F.explode(F.sequence(start, end, F.expr(f"INTERVAL {step}")))
                         .alias(period))
    filled = join_on_keys(grid, values.select(*keys, period, value), [*keys, period], "left")
    return filled.select(*keys, period, F.coalesce(F.col(value), zero).alias(value))
