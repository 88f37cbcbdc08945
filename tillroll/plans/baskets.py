"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # products of an order that one task pairs with the others


def products_bought_together(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each pair of products that some order contains: the number of orders with both and with each, and the
    lift, how much more often they meet than chance would have it.

    An order contains a product once. The products of a very large order are dealt into blocks of about ``block``,
    each of which meets all products of the order in a group of its own."""
    contents = lines.where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    sizes = contents.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = contents.join(sizes, "order_id")
    left = dealt.select("order_id", F.col("product_id").alias("product_a"),
                        F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int").alias("_block"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    pairs = left.join(right, ["order_id", "_block"]).where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    each = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    number = sizes.select(F.count(F.lit(1))).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product_id").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders") * number.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
