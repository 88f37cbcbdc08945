"""Jobs over the corpus tables: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (bpe, byte_bpe, hosts, language, mixing, near_duplicates, nearest, pii, quality, resampling,
                          sharding)
from tillroll.llm.arrow import OnePass
from tillroll.sources.landed import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", *quality.MEASURES, "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources to target weights takes, and when."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "position", "place")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens, and digests of the
    ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.read_vocabulary()
    spelled = bpe.decode(bpe.encode(OnePass(docs), vocabulary), vocabulary)
    return spelled.select("doc_id", "ids", "decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in byte-level tokens and back: the number of tokens, and digests of the packed ids
    and of the decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spelled = byte_bpe.pack(byte_bpe.decode(byte_bpe.encode(docs).drop("text")))
    return spelled.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document's phrases resemble the benchmark's, and a draw of 5 % of the documents of 20 or
    more words in which such documents are likelier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target = read_table(spark, data_dir, "benchmark").select("text")
    return resampling.draw(docs, target, percent=5, seed=42).select("doc_id", "n_features", "weight", "score", "rank")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the exact patterns' spans, and all
    spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find(docs, spans="found").drop("text")
    # Kinds sort as listed in pii.KINDS.
    exact = F.array_sort(F.filter("found", lambda s: s["exact"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, pii.KINDS)), s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["exact"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS)],
        F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.array_sort("found")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside a held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = language.sample_texts(docs.filter(~held_out), "text", "lang", "doc_id")
    return language.identify(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"))


URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl every page: by rule where one fits, else by its host's place in the link graph."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return hosts.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of each hundredth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest.search(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: four-word shingles, 85 % of the union shared."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.components(docs, words=4, percent=85)
