"""Readers for the landed raw tables of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table; callers select only the columns they need, so the scan
    reads just those (column pruning reaches the Parquet reader)."""
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed flat extract: one row per delivered order line, dates and amounts as text."""
    return read_table(spark, data_dir, "order_lines")


def line_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later updates and deletes of order lines."""
    return read_table(spark, data_dir, "line_corrections")


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV deliveries as (file_name, line_no, line) text lines."""
    return read_table(spark, data_dir, "extract_files")


def landed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the CSV deliveries that reached the landing area."""
    return read_table(spark, data_dir, "landed_deliveries")
