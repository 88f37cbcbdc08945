"""Schemas and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Landed order lines as delivered (text dates and amounts).
ORDER_LINES_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales string, ingested_at timestamp_ntz")

LINE_CORRECTIONS_SCHEMA = (
    "correction_id bigint, row_id bigint, op string, sales string, reason string, "
    "changed_at timestamp_ntz")

# Bytes of new files that a micro-batch takes. A limit by number of files would make more batches the more
# tasks wrote the files, each with the fixed cost of a batch.
BATCH_BYTES = 1 << 30


def overwrite_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``, replacing only
    that partition: a replayed batch overwrites its own output."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
