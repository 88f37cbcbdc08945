"""Applying later corrections (updates and deletes) to order lines.

Per row_id the effective correction is the latest by changed_at, ties going to the larger
correction_id. It is found with one ``max(struct(...))`` aggregate, which is insensitive to
repeated corrections and to the order they arrive in, so applying the same corrections twice
changes nothing. The lines then join their effective correction by row_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import parse_amount
from tillroll.plans.staging import STAGING_COLUMNS

MERGED_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "product_id", "sales",
                  "corrected"]


def normalized_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with op trimmed and lower-cased; rows with any other op are dropped."""
    op = F.lower(F.regexp_replace("op", "^\\s+|\\s+$", ""))
    return (corrections.select("correction_id", "row_id", op.alias("op"), "sales", "changed_at")
            .where(F.col("op").isin("update", "delete")))


def effective_corrections(corrections: DataFrame) -> DataFrame:
    """One row per row_id: its winning correction (op, sales text, changed_at, correction_id)."""
    latest = F.max(F.struct("changed_at", "correction_id", "op", "sales"))
    return (normalized_corrections(corrections).groupBy("row_id").agg(latest.alias("_c"))
            .select("row_id", F.col("_c.op").alias("op"), F.col("_c.sales").alias("new_sales"),
                    F.col("_c.changed_at").alias("changed_at"),
                    F.col("_c.correction_id").alias("correction_id")))


def apply_corrections(lines: DataFrame, effective: DataFrame) -> DataFrame:
    """Staging lines after corrections: deleted row_ids vanish, updated ones take the new
    amount (parsed like staging; text that is not a number fails the job) and are flagged
    ``corrected``. All staging columns are kept."""
    eff = effective.select(F.col("row_id").alias("_row_id"), "op", "new_sales")
    joined = lines.join(eff, lines["row_id"] == eff["_row_id"], "left")
    updated = F.col("op") == "update"
    return (joined.where(F.col("op").isNull() | (F.col("op") != "delete"))
            .select(*[c for c in STAGING_COLUMNS if c != "sales"],
                    F.when(updated, parse_amount("new_sales", "correction sales"))
                    .otherwise(F.col("sales")).alias("sales"),
                    F.coalesce(updated, F.lit(False)).alias("corrected"))
            .select(*STAGING_COLUMNS, "corrected"))


def corrections_merge(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """The current state of every line (all staging columns plus ``corrected``)."""
    return apply_corrections(lines, effective_corrections(corrections))
