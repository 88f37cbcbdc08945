"""Typed staging rows: the input every warehouse job starts from.

Dates arrive as day-first text and amounts as decimal text. Staging parses both, keeps
every line (repeated deliveries included) and passes text through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first, try_parse_day_first
from tillroll.functions.money import amount_is_valid, parse_amount

# Text attributes carried from a line into staging, in staging column order.
TEXT_COLUMNS = ["order_id", "customer_id", "customer_name", "segment", "region", "state",
                "city", "product_id", "product_name", "category", "sub_category"]

STAGING_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "customer_name",
                   "segment", "region", "state", "city", "product_id", "product_name",
                   "category", "sub_category", "sales"]


def staging_lines(order_lines: DataFrame) -> DataFrame:
    """Typed lines; a missing or impossible order_date, or amount text that is not a number,
    fails the job when that row is evaluated (no separate pass over the data). The check is a filter,
    so it also holds for jobs that use neither column."""
    usable = F.when(parse_day_first("order_date").isNull() | ~amount_is_valid("sales"),
                    F.raise_error(F.concat(F.lit("invalid sales: "), F.col("sales"))).cast("boolean")).otherwise(True)
    return order_lines.where(usable).select(
        F.col("row_id").cast("long").alias("row_id"),
        "order_id",
        parse_day_first("order_date").alias("order_date"),
        *TEXT_COLUMNS[1:],
        parse_amount("sales").alias("sales"),
    ).select(*STAGING_COLUMNS)


def line_problems(order_lines: DataFrame) -> DataFrame:
    """Rows that would fail staging, with the reason: bad_date or bad_amount."""
    bad_date = try_parse_day_first("order_date").isNull()
    bad_amount = ~amount_is_valid("sales")
    return order_lines.select(
        "row_id", "order_date", "sales",
        F.filter(F.array(F.when(bad_date, F.lit("bad_date")),
                         F.when(bad_amount, F.lit("bad_amount"))),
                 lambda x: x.isNotNull()).alias("reasons"),
    ).where(bad_date | bad_amount)


def validate_lines(order_lines: DataFrame) -> None:
    """Raise ValueError naming up to five bad rows when any line fails validation."""
    sample = line_problems(order_lines).limit(5).collect()
    if sample:
        shown = "; ".join(f"row_id={r.row_id} {','.join(r.reasons)}" for r in sample)
        raise ValueError(f"order lines failed validation: {shown}")
