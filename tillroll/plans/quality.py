"""Data-quality reports over the landed lines: repeats and attribute conflicts.

These explain the first-seen and name-grouping rules of the warehouse: which lines were
delivered twice, which customers and products carry conflicting attributes, and which
customer names several accounts share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """row_id values delivered more than once, with their number of copies."""
    return (lines.groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).orderBy("row_id"))


def customer_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Customers whose lines name more than one (city, state, region) address.

    Reduced to (customer, address) first, so a customer with a huge share of lines is
    spread over its addresses before the per-customer count."""
    with_id = lines.where(F.col("customer_id").isNotNull())
    per_address = with_id.groupBy("customer_id", "city", "state", "region").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min(F.struct("row_id", "region")).alias("_first"))
    per_customer = per_address.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("_lines").cast("long").alias("lines"),
        F.min("_first").alias("_first"))
    return (per_customer.where(F.col("addresses") > 1)
            .select("customer_id", "addresses", "lines",
                    F.col("_first")["region"].alias("first_region"))
            .orderBy("customer_id"))


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Products printed under more than one name, with the name the warehouse keeps."""
    per_name = lines.groupBy("product_id", "product_name").agg(
        F.min(F.struct("row_id", "product_name")).alias("_first"))
    per_product = per_name.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("names"), F.min("_first").alias("_first"))
    return (per_product.where(F.col("names") > 1)
            .select("product_id", "names", F.col("_first")["product_name"].alias("first_name"))
            .orderBy(F.col("product_id").asc_nulls_last()))


def shared_customer_names(lines: DataFrame) -> DataFrame:
    """Customer names used by at least two customer ids."""
    known = lines.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
    per_pair = known.groupBy("customer_name", "customer_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (per_pair.groupBy("customer_name")
            .agg(F.count(F.lit(1)).alias("customer_ids"), F.sum("_lines").cast("long").alias("lines"))
            .where(F.col("customer_ids") >= 2).orderBy("customer_name"))


def late_arrivals_by_month(lines: DataFrame) -> DataFrame:
    """Lines, lines arriving more than 7 days after their order date, and the largest delay
    in whole days, per order month. ``lines`` has a typed order_date and ingested_at."""
    start = F.col("order_date").cast("timestamp_ntz")
    late = F.col("ingested_at").cast("timestamp_ntz") > start + F.expr("INTERVAL 7 DAYS")
    delay = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    return (lines.groupBy(F.year("order_date").cast("int").alias("year"),
                          F.month("order_date").cast("int").alias("monthofyear"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, F.lit(1))).alias("late_lines"),
                 F.max(delay).cast("int").alias("max_delay_days"))
            .orderBy("year", "monthofyear"))


def revenue_by_line_region(lines: DataFrame) -> DataFrame:
    """Revenue and lines per region as printed on each line (not the first-seen region)."""
    return (lines.groupBy("region")
            .agg(F.sum("sales").cast("decimal(28,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_last()))
