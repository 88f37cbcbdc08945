"""Apply corrections to stored lines as they arrive, in any order.

State is the effective correction per row_id (latest changed_at, then larger
correction_id). Both the state table and the current-lines table are partitioned by a hash
bucket of row_id; a micro-batch rewrites only the buckets its corrections touch. The new
state of a bucket is the max over its old state and the new corrections, which is
order-insensitive and idempotent: a late-arriving older correction cannot override a newer
one, and replaying a batch after a stop changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.corrections import MERGED_COLUMNS, apply_corrections, normalized_corrections
from tillroll.plans.staging import STAGING_COLUMNS
from tillroll.streaming.common import BATCH_BYTES, LINE_CORRECTIONS_SCHEMA

BUCKETS = 64
STATE_SCHEMA = ("row_id bigint, op string, new_sales string, changed_at timestamp_ntz, "
                "correction_id bigint, bucket int")


def bucket_of(row_id) -> F.Column:
    return F.pmod(F.xxhash64(row_id), F.lit(BUCKETS)).cast("int")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    """Rows of a bucket are gathered first: otherwise every task writes a file for every bucket."""
    (df.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def initialize(lines: DataFrame, lines_table: str, state_table: str, current_table: str) -> None:
    """Store the base lines and an empty state; current lines start as the base lines."""
    base = lines.select(*STAGING_COLUMNS).withColumn("bucket", bucket_of(F.col("row_id")))
    _overwrite_buckets(base, lines_table)
    spark = lines.sparkSession
    stored = spark.read.parquet(lines_table)
    _overwrite_buckets(stored.withColumns({"corrected": F.lit(False), "present": F.lit(True)}), current_table)
    empty = spark.createDataFrame([], STATE_SCHEMA)
    empty.write.mode("overwrite").partitionBy("bucket").parquet(state_table)


def merge_batch(batch: DataFrame, lines_table: str, state_table: str, current_table: str) -> None:
    """Fold one batch of raw corrections into the state and current lines."""
    spark = batch.sparkSession
    incoming = normalized_corrections(batch).select(
        "row_id", "op", F.col("sales").alias("new_sales"), "changed_at", "correction_id")
    incoming = incoming.withColumn("bucket", bucket_of(F.col("row_id")))
    # At most BUCKETS rows: a proven bound, so it is broadcast below.
    touched = incoming.select("bucket").distinct()
    old = spark.read.schema(STATE_SCHEMA).parquet(state_table).join(touched, "bucket")
    latest = F.max(F.struct("changed_at", "correction_id", "op", "new_sales"))
    new_state = (old.unionByName(incoming).groupBy("bucket", "row_id").agg(latest.alias("_c"))
                 .select("bucket", "row_id", F.col("_c.op").alias("op"),
                         F.col("_c.new_sales").alias("new_sales"),
                         F.col("_c.changed_at").alias("changed_at"),
                         F.col("_c.correction_id").alias("correction_id")))
    # Reliable checkpoint: the write below replaces files this plan reads from.
    new_state = new_state.checkpoint(eager=True)
    _overwrite_buckets(new_state, state_table)
    base = spark.read.parquet(lines_table).join(F.broadcast(touched), "bucket")
    state = spark.read.schema(STATE_SCHEMA).parquet(state_table).join(F.broadcast(touched), "bucket")
    current = apply_corrections(base, state).withColumn("bucket", bucket_of(F.col("row_id"))).withColumn("present", F.lit(True))
    # A row that stands for no line: a bucket whose lines are all deleted is written, too.
    _overwrite_buckets(current.unionByName(touched.withColumn("present", F.lit(False)), allowMissingColumns=True), current_table)


def start_corrections_merge(spark: SparkSession, landing: str, lines_table: str,
                            state_table: str, current_table: str, checkpoint: str,
                            bytes_per_batch: int = BATCH_BYTES) -> StreamingQuery:
    """Stream Parquet files of corrections from ``landing`` into the stored tables."""
    stream = (spark.readStream.schema(LINE_CORRECTIONS_SCHEMA)
              .option("maxBytesPerTrigger", bytes_per_batch).parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, lines_table, state_table, current_table)

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def read_current(spark: SparkSession, current_table: str) -> DataFrame:
    return spark.read.parquet(current_table).filter("present").select(*MERGED_COLUMNS)
