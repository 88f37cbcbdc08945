"""Micro-batches follow the size of the arriving data, not the number of its files."""

from __future__ import annotations

from tests.test_warehouse import COLUMNS, ROWS
from tillroll.plans.staging import staging_lines
from tillroll.streaming import corrections_merge, daily_revenue, fact_append


def _batches(query) -> int:
    query.awaitTermination()
    return sum(p.numInputRows > 0 for p in query.recentProgress)


def test_small_files_of_corrections_share_a_batch(spark, scratch_dir):
    tables = [f"{scratch_dir}/{t}" for t in ("lines", "state", "current")]
    lines = staging_lines(spark.createDataFrame(ROWS, COLUMNS))
    corrections_merge.initialize(lines, *tables)
    # Made-up corrections of lines that don't exist.
    spark.range(900, 906).selectExpr(
        "id AS correction_id", "id AS row_id", "'delete' AS op", "'' AS sales", "'' AS reason",
        "TIMESTAMP_NTZ '2022-01-01 00:00:00' AS changed_at").repartition(6).write.parquet(f"{scratch_dir}/landing")
    assert _batches(corrections_merge.start_corrections_merge(
        spark, f"{scratch_dir}/landing", *tables, f"{scratch_dir}/checkpoint")) == 1
    assert corrections_merge.read_current(spark, tables[2]).count() == lines.count()


def test_a_bucket_is_written_by_one_task(spark, scratch_dir):
    rows = spark.range(0, 400, 1, 8).withColumn("bucket", corrections_merge.bucket_of("id") % 4)
    corrections_merge._overwrite_buckets(rows, f"{scratch_dir}/table")
    stored = spark.read.parquet(f"{scratch_dir}/table")
    assert stored.count() == 400 and len(stored.inputFiles()) == 4


def _landed(spark, folder: str) -> str:
    spark.createDataFrame(ROWS, COLUMNS).repartition(4).write.parquet(folder)
    return folder


def test_small_files_of_lines_share_a_batch(spark, scratch_dir):
    landing = _landed(spark, f"{scratch_dir}/landing")
    assert _batches(daily_revenue.start_daily_revenue(
        spark, landing, f"{scratch_dir}/daily", f"{scratch_dir}/daily-checkpoint")) == 1
    assert spark.read.parquet(f"{scratch_dir}/daily").selectExpr("sum(lines)").first()[0] == len(ROWS)


def test_small_files_of_facts_share_a_batch(spark, scratch_dir):
    landing = _landed(spark, f"{scratch_dir}/landing")
    assert _batches(fact_append.start_fact_append(
        spark, landing, f"{scratch_dir}/fact", f"{scratch_dir}/fact-checkpoint")) == 1
    assert fact_append.read_fact(spark, f"{scratch_dir}/fact").count() == len(ROWS)
