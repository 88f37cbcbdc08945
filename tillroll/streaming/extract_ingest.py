"""Continuous ingest of CSV delivery files into staging, rejecting bad files whole.

Each micro-batch reads whole new files (one row per file), splits them into numbered text
lines and runs the same validation and parsing as the batch CSV load. Accepted rows are
appended to the staging table and rejected files' reasons to the quarantine table, both
partitioned by batch id and overwritten per batch, so a batch replayed after a stop
replaces its own output: each file is loaded exactly once."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans import extract
from tillroll.session import checkpoint_dir
from tillroll.streaming.common import overwrite_batch_partition


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, line) from (path, value) whole-file rows; file_name is the path
    below ``root`` (scheme and host ignored)."""
    root_path = urlparse(root).path.rstrip("/")
    name = F.regexp_extract(F.col("path"), re.escape(root_path) + "/(.*)$", 1)
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return files.select(name.alias("file_name"),
                        F.posexplode(F.split(text, r"\r?\n", -1)).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def start_extract_ingest(spark: SparkSession, root: str, staging_table: str, quarantine_table: str, checkpoint: str,
                         files_per_batch: int = 2) -> StreamingQuery:
    """Ingest CSV files as they arrive anywhere below ``root``."""
    checkpoint_dir(spark)
    stream = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
              .option("maxFilesPerTrigger", files_per_batch).load(root)
              .select(F.col("_metadata.file_path").alias("path"), "value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch, root)
        parsed = extract.parsed_lines(lines).checkpoint()
        overwrite_batch_partition(extract.extract_validation(lines, parsed), quarantine_table, batch_id)
        staged = extract.extract_staging(lines, parsed)
        overwrite_batch_partition(staged, staging_table, batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def read_staging(spark: SparkSession, staging_table: str) -> DataFrame:
    return spark.read.parquet(staging_table).select(*extract.EXTRACT_STAGING_COLUMNS)
