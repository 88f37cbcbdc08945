"""Append arriving order lines to a stored fact table, each delivered row exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import parse_day_first
from tillroll.functions.money import parse_amount
from tillroll.streaming.common import BATCH_BYTES, ORDER_LINES_SCHEMA

FACT_STREAM_COLUMNS = ["row_id", "order_date", "customer_id", "product_id", "order_id",
                       "totalsales"]


def typed_fact_rows(lines: DataFrame) -> DataFrame:
    """Landed lines typed as in staging, in the fact's stream layout."""
    return lines.select(
        "row_id", parse_day_first("order_date").alias("order_date"), "customer_id",
        "product_id", "order_id", parse_amount("sales").alias("totalsales"))


def start_fact_append(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      bytes_per_batch: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Stream Parquet files of landed lines from ``landing`` into the fact at ``table``.

    The file sink commits each batch in its own log under ``table``, and the source records
    the files it has read in ``checkpoint``: a restart neither loses nor repeats a row."""
    stream = (spark.readStream.schema(ORDER_LINES_SCHEMA)
              .option("maxBytesPerTrigger", bytes_per_batch).parquet(landing))
    writer = (typed_fact_rows(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The committed fact rows (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(table).select(*FACT_STREAM_COLUMNS)
