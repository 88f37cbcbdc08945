"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; what it returns is written and read
again as the next one's ``docs``. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, mixing, near_duplicates, pii, quality
from tillroll.llm.arrow import OnePass
from tillroll.session import scratch_path
from tillroll.sources.landed import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % of the union shared."""
    return near_duplicates.keep_first(docs, words=5, percent=80)


def personal_data_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data replaced by its kind in brackets."""
    return pii.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def sources_mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights, a row for each use of a document, in training order."""
    return mixing.apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    vocabulary = bpe.read_vocabulary()
    texts = OnePass(docs.select("doc_id", "source", "lang", "text"))
    return bpe.decode(bpe.encode(texts, vocabulary), vocabulary).select("doc_id", "source", "lang", "ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates_removed),
    ("personal data", personal_data_masked),
    ("source mix", sources_mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
