"""Daily revenue per order date, maintained from the stream of arriving lines.

No watermark: a line is never dropped for arriving late, and a late line updates its own
day. The state holds one row per order date, bounded by the calendar, so each batch
rewrites the whole (small) result table, which is also what makes a replay harmless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import parse_day_first
from tillroll.functions.money import parse_amount
from tillroll.streaming.common import BATCH_BYTES, ORDER_LINES_SCHEMA


def daily_totals(lines: DataFrame) -> DataFrame:
    """(order_date, daily_revenue, lines) over typed lines."""
    typed = lines.select(parse_day_first("order_date").alias("order_date"),
                         parse_amount("sales").alias("sales"))
    return typed.groupBy("order_date").agg(
        F.sum("sales").cast("decimal(28,2)").alias("daily_revenue"),
        F.count(F.lit(1)).alias("lines"))


def start_daily_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        bytes_per_batch: int = BATCH_BYTES) -> StreamingQuery:
    """Keep ``table`` equal to the daily totals of every line read so far."""
    stream = (spark.readStream.schema(ORDER_LINES_SCHEMA)
              .option("maxBytesPerTrigger", bytes_per_batch).parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (daily_totals(stream).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())
