"""RFM (recency, frequency, monetary) customer scoring and segments.

Scores are equal-count quartiles where 1 is best: most recent, most frequent, biggest
spender. Quartiles are cut over a global order, computed with distributed positions
(``operators.ranking``) rather than a one-partition ``ntile`` window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import rfm_label, segment_position
from tillroll.operators.ranking import with_tile
from tillroll.plans.reports import REVENUE, by_member, key_to_date
from tillroll.plans.star import Star, number_customers

METRIC_COLUMNS = ["customerkey", "last_purchase", "frequency", "monetary", "recency_days"]
SCORES = "rfm_scores"  # the stored table
SCORE_COLUMNS = METRIC_COLUMNS + ["r_score", "f_score", "m_score", "rfm_segment"]


def _metrics(star: Star, as_of: dt.date | str, cols: list[str]) -> DataFrame:
    """The metrics of each buying customer with the customer's attributes ``cols``."""
    aggs = [F.max("datekey").alias("_last"), F.count(F.lit(1)).alias("frequency"),
            F.sum("totalsales").cast(REVENUE).alias("monetary")]
    per_customer = by_member(star, "customer", cols, aggs) if cols else star.factsales.groupBy("customerkey").agg(*aggs)
    as_of_col = F.lit(str(as_of)).cast("date")
    return number_customers(star, per_customer).select(
        "customerkey", key_to_date("_last").alias("last_purchase"), "frequency", "monetary",
        F.datediff(as_of_col, key_to_date("_last")).cast("int").alias("recency_days"), *cols)


def rfm_metrics(star: Star, as_of: dt.date | str) -> DataFrame:
    """Last purchase, line count, spend and days since the last purchase per buying customer."""
    return _metrics(star, as_of, [])


def score(metrics: DataFrame, group: list[str] = ()) -> DataFrame:
    """Add r_score, f_score and m_score quartiles (1 best), ties broken by customerkey."""
    tie = F.col("customerkey").asc()
    scored = with_tile(metrics, [F.col("recency_days").asc_nulls_last(), tie], 4, "r_score", group)
    scored = with_tile(scored, [F.col("frequency").desc_nulls_last(), tie], 4, "f_score", group)
    return with_tile(scored, [F.col("monetary").desc_nulls_last(), tie], 4, "m_score", group)


def rfm_scores(star: Star, as_of: dt.date | str) -> DataFrame:
    """Metrics, the three quartile scores and the three-digit code, biggest spenders first."""
    scored = score(rfm_metrics(star, as_of))
    return (scored.withColumn("rfm_segment", F.concat_ws("", "r_score", "f_score", "m_score"))
            .select(*SCORE_COLUMNS)
            .orderBy(F.col("monetary").desc_nulls_last(), "customerkey"))


def stored_scores(star: Star, as_of: dt.date | str) -> DataFrame:
    """rfm_scores with their reference date, as stored for views: quartiles need an order of all customers,
    which a SQL ``ntile`` window would compute in one task."""
    return rfm_scores(star, as_of).withColumn("as_of", F.lit(str(as_of)).cast("date"))


def _scores_for_labels(high_is_best: bool):
    def pick(name: str):
        s = F.coalesce(F.col(name), F.lit(1))
        return (5 - s) if high_is_best else s
    return pick("r_score"), pick("f_score"), pick("m_score")


def label_segments(scores: DataFrame, high_is_best: bool = False) -> DataFrame:
    """Add segment_label from the three scores (a NULL score counts as 1).

    The label rules read high scores as good. Scores as computed make 1 best, so by default
    the best customers are labelled Lost / Inactive; ``high_is_best=True`` flips the scores
    first (5 - score) so the labels mean what they say."""
    r, f, m = _scores_for_labels(high_is_best)
    return scores.withColumn("segment_label", rfm_label(r, f, m))


def rfm_segments(star: Star, as_of: dt.date | str) -> DataFrame:
    """rfm_scores plus the label from the scores as computed."""
    labelled = label_segments(rfm_scores(star, as_of), high_is_best=False)
    return (labelled.select(*METRIC_COLUMNS, "segment_label", "r_score", "f_score", "m_score",
                            "rfm_segment")
            .orderBy(F.col("monetary").desc_nulls_last(), "customerkey"))


def rfm_segments_aligned(star: Star, as_of: dt.date | str) -> DataFrame:
    """Labels after flipping the scores so high means good."""
    labelled = label_segments(rfm_scores(star, as_of), high_is_best=True)
    return labelled.select("customerkey", "rfm_segment", "segment_label").orderBy("customerkey")


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per label, in the order of the labelling rules."""
    return (segments.groupBy(F.col("segment_label").alias("segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(segment_position("segment")))


def rfm_by_region(star: Star, as_of: dt.date | str) -> DataFrame:
    """Quartile scores cut separately within each first-seen customer region."""
    scored = score(_metrics(star, as_of, ["region"]), ["region"])
    return (scored.select("customerkey", "region", "recency_days", "frequency", "monetary",
                          "r_score", "f_score", "m_score")
            .orderBy("customerkey"))


def rfm_segment_migration(before: Star, before_as_of, after: Star, after_as_of) -> DataFrame:
    """Customers per (from_segment, to_segment) between two snapshots, scores flipped so
    high means good; customers absent from the first snapshot come from New. Customers are
    matched by customer id, the NULL id being one customer."""
    def labelled(star: Star, as_of) -> DataFrame:
        metrics = _metrics(star, as_of, ["customerid"])
        return label_segments(score(metrics), high_is_best=True).select("customerid", "segment_label")
    old = labelled(before, before_as_of).withColumnRenamed("segment_label", "from_segment")
    new = labelled(after, after_as_of).withColumnRenamed("segment_label", "to_segment")
    moved = new.join(old, new["customerid"].eqNullSafe(old["customerid"]), "left")
    return (moved.groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"),
                          "to_segment")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("from_segment", "to_segment"))
