"""Approximate aggregates with stated error bounds, for very large inputs.

``approx_count_distinct`` is a HyperLogLog++ sketch (relative standard deviation ``rsd``);
``percentile_approx`` keeps a quantile summary whose rank error is at most n / accuracy.
Both merge partial sketches, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.star import Star

# 1% standard error keeps every month well within 5% relative error.
DISTINCT_RSD = 0.01
# Rank error at most n / 10000, far inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(lines: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy(F.year("order_date").cast("int").alias("year"),
                     F.month("order_date").cast("int").alias("monthofyear"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("customers_est"))
            .orderBy("year", "monthofyear"))


def approx_quartile_bounds(metrics: DataFrame, columns: list[str]) -> DataFrame:
    """One row per metric with approximate q25, q50 and q75 (NULL values left out)."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [F.percentile_approx(F.col(c).cast("double"), probs, QUANTILE_ACCURACY).alias(c)
            for c in columns]
    wide = metrics.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("q"))
                               for c in columns])).alias("r")
    return wide.select(rows).select(
        F.col("r.metric").alias("metric"), F.col("r.q")[0].alias("q25"),
        F.col("r.q")[1].alias("q50"), F.col("r.q")[2].alias("q75"))


def approx_median_line_value_by_category(star: Star) -> DataFrame:
    """Exact line count and approximate median line amount per product category."""
    priced = star.factsales.where(F.col("totalsales").isNotNull()).select("productkey", "totalsales")
    joined = priced.join(star.dimproduct.select("productkey", "category"), "productkey")
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx(F.col("totalsales").cast("double"), F.lit(0.5),
                                     QUANTILE_ACCURACY).alias("median_est"))
            .orderBy(F.col("category").asc_nulls_last()))
