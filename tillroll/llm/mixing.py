"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight and a schedule: the density with which its words are wanted rises or
falls linearly over training. Integrating the density gives the words wanted up to any moment;
inverting that cumulative demand turns a document's place in its source's word count into a
training position, and sorting by position gives the training order.

Word offsets within a source come from totals of hash buckets plus a running sum inside each bucket,
so a source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import words
from tillroll.operators.ranking import with_position
from tillroll.session import checkpoint_dir

MAX_EPOCHS = 3
BUCKET_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   tilt: Sequence[float] = (-0.5, 0.0, 0.5), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """From rows (source, size): source, source_size, target and slope.

    Sources in code-point order (NULL last) take ``weights`` in turn and share all words by
    them. A target stops at ``max_epochs`` times the source's size; what is over is shared
    among the others in the same way. ``tilt`` says in the same turn whether a source fades out
    (negative) or in (positive); slopes are centred so that the words wanted at any moment
    are the same in total. One row for each source goes through one task.
    """
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "_turn", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights))
    turn = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("_turn"))
    limit = F.col("source_size") * max_epochs
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    levels = (ranked.withColumns({"_weight": turn(weights), "_tilt": turn(tilt)})
              .withColumn("_full_at", limit / F.col("_weight"))
              .withColumn("_total", F.sum("source_size").over(everything))
              # The level at which the sources from here on take what the fuller ones leave.
              .withColumn("_level", (F.col("_total") - F.coalesce(F.sum(limit).over(
                  filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_settled", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct(
                  F.col("_full_at"), F.col("_level")))).over(everything)["_level"]))
    target = F.least(limit.cast("double"), F.coalesce(F.col("_settled"), F.lit(0.0)) * F.col("_weight"))
    centre = F.sum(F.col("_tilt") * F.col("target")).over(everything) / F.greatest(
        F.sum("target").over(everything), F.lit(1.0))
    return (levels.withColumn("target", target).withColumn("slope", F.col("_tilt") - centre)
            .select("source", "source_size", "target", "slope"))


def training_position(share: Column, slope: Column) -> Column:
    """The moment in [0, 1] by which ``share`` of a source's words is wanted, for the density
    ``1 + slope * (2 t - 1)``: the inverse of its integral."""
    flat = 1 - slope
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * slope * share))


def uses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
         weights: Sequence[float] = (5, 2, 1), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """A row for each use of a document in training: doc_id, source, size, source_size, target, start,
    slope, number, use, words, position.

    A source is passed over in hash order again and again. A document is used whenever its turn comes
    before the source's demand ends, at the moment ``position`` in [0, 1]; ``words`` are those still wanted then.
    ``start`` is the document's word offset in its source; ``number`` tells apart rows that agree in all
    else. A document that is never used has one row, with NULL for use and position.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.size(words(F.col(text))).cast("long").alias("size"))
    sized = sized.withColumn("_hash", F.xxhash64("doc_id")).checkpoint()
    buckets = max(64, sized.count() // BUCKET_ROWS)
    sized = sized.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))

    targets = source_targets(sized, weights, max_epochs=max_epochs)
    by_bucket = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_bucket_size"))
    # At most ``buckets`` rows a source, one for about every BUCKET_ROWS documents.
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = by_bucket.withColumn("_before", F.coalesce(F.sum("_bucket_size").over(before), F.lit(0)))
    lookup = by_bucket.join(targets.withColumnRenamed("source", "_source"),
                            F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_in"),
        "_before", "source_size", "target", "slope")

    turns = Window.partitionBy("source", "_bucket").orderBy("_hash", "doc_id", "size")
    inside = turns.rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumns({"_inside": F.coalesce(F.sum("size").over(inside), F.lit(0)),
                                "number": F.row_number().over(turns)}).join(
        lookup, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
    wanted = F.round("target").cast("long")
    # The uses whose turn comes before ``wanted`` words of the source are taken.
    count = F.when(F.col("size") > 0, F.ceil((wanted - F.col("start")) / F.col("source_size"))).otherwise(0)
    turn = F.col("use") * F.col("source_size") + F.col("start")
    return (placed.withColumn("start", F.col("_before") + F.col("_inside"))
            .withColumn("use", F.explode_outer(F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1))))
            .select("doc_id", "source", "size", "source_size", "target", "start", "slope", "number", "use",
                    F.when(F.col("use").isNull(), 0).otherwise(F.least(F.col("size"), wanted - turn)).cast("long").alias("words"),
                    F.when(F.col("use").isNotNull(), training_position(turn / F.col("target"), F.col("slope")))
                    .alias("position")))


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
        weights: Sequence[float] = (5, 2, 1), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, source, size, source_size, target, taken, start,
    slope, position, place.

    All uses are sorted into training order. ``taken`` counts the words of a document's uses, ``position`` is the
    moment of the first one and ``place`` its number in training order, from 1; both are NULL if there is
    none. The last document of a source is taken in part, so that its target is met. NULL and empty texts
    have size 0 and are not taken. Equal input gives equal output, whatever its partitions.
    """
    order = [F.col("position").asc_nulls_last(), *map(F.col, ("doc_id", "source", "size", "start", "number"))]
    ordered = with_position(uses(docs, text, doc_id, source, weights, max_epochs), order, name="place")
    return ordered.groupBy("doc_id", "source", "size", "source_size", "target", "start", "slope", "number").agg(
        F.sum("words").alias("taken"), F.min("position").alias("position"),
        F.min(F.when(F.col("use").isNotNull(), F.col("place"))).alias("place")).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "start", "slope", "position", "place")


def apply_mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
              weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``docs`` as the mix takes them: a row for each use of a document, in training order.

    The one document of a source that the mix takes in part counts as used if at least half of
    it is. Rows that agree in id, source and size share one decision.
    """
    plan = uses(docs, text, doc_id, source, weights).filter("use IS NOT NULL AND 2 * words >= size").groupBy(
        F.col("doc_id").alias("_m_id"), F.col("source").alias("_m_source"), F.col("size").alias("_m_size"), "use").agg(
        F.min("position").alias("_m_position")).drop("use")
    used = docs.withColumn("_m_words", F.size(words(F.col(text))).cast("long")).join(
        plan, F.col(doc_id).eqNullSafe(F.col("_m_id")) & F.col(source).eqNullSafe(F.col("_m_source"))
        & (F.col("_m_words") == F.col("_m_size")))
    return used.orderBy("_m_position", F.col(doc_id)).select(*[F.col(f"`{c}`") for c in docs.columns])
