"""The chance that a customer buys again within six months.

What customers had bought by earlier dates, and whether they bought in the six months after, teaches a logistic
regression. The fitted model is a small table of weights, so it can be stored and score any later date as one expression.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 6
LEARNED_FROM = 3  # earlier dates, each MONTHS before the next


def _months(lines: DataFrame) -> DataFrame:
    """One row for each customer and month with lines: all that the features need of the lines."""
    return (lines.where("customer_id IS NOT NULL").groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"),
                 F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("double").alias("spent")))


def _habits(months: DataFrame, as_of: Column) -> DataFrame:
    """For each customer who bought before each of the dates ``as_of`` (firsts of months): what it had bought by
    then, and ``bought``, whether it did in the months that follow."""
    past = F.col("month") < F.col("as_of")
    recent = lambda n: past & (F.col("month") >= F.add_months("as_of", -n))
    ahead = ~past & (F.col("month") < F.add_months("as_of", MONTHS))
    log = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)).cast("double"), F.lit(0.0)))
    count = lambda condition: log(F.count_if(condition))
    silent = F.datediff("as_of", F.max(F.when(past, F.col("last"))))
    known = F.datediff("as_of", F.min(F.when(past, F.col("first"))))
    return (months.withColumn("as_of", F.explode(as_of)).groupBy("customer_id", "as_of")
            .agg(log(silent).alias("silent_days"), log(known).alias("known_days"), count(past).alias("months"),
                 count(recent(6)).alias("months_of_last_6"), count(recent(12)).alias("months_of_last_12"),
                 count(recent(12) & (F.col("month") < F.add_months("as_of", MONTHS - 12))).alias("months_a_year_ago"),
                 (count(past) - log(known)).alias("pace"),
                 log(F.sum(F.when(past, F.col("lines")))).alias("lines"),
                 log(F.sum(F.when(past, F.col("spent")))).alias("spent"),
                 F.count_if(past).alias("_past"), F.max(ahead).cast("double").alias("bought"))
            .where("_past > 0").drop("_past"))


def _dates(*dates: date) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def fit(lines: DataFrame, score_date: date) -> DataFrame:
    """The model's weights (feature, weight), learned only from lines ordered before ``score_date``, the first of a month.

    A buyer and a non-buyer without any history are added, so that there is a model also where no customer
    or only one outcome was seen."""
    month = score_date.year * 12 + score_date.month - 1
    earlier = [date(m // 12, m % 12 + 1, 1) for m in (month - MONTHS * (k + 1) for k in range(LEARNED_FROM))]
    seen = _habits(_months(lines.where(F.col("order_date") < F.lit(score_date))), _dates(*earlier)).drop("customer_id", "as_of")
    features = [c for c in seen.columns if c != "bought"]
    spark = lines.sparkSession
    rows = seen.unionByName(spark.range(2).select(*[F.lit(0.0).alias(c) for c in features], F.col("id").cast("double").alias("bought")))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("features", "bought")
    model = LogisticRegression(labelCol="bought", regParam=1e-4).fit(vectors)
    weights = [*zip(features, map(float, model.coefficients)), ("", float(model.intercept))]
    return spark.createDataFrame(weights, "feature string, weight double")


def predict(lines: DataFrame, model: DataFrame, score_date: date) -> DataFrame:
    """(customer_id, buy_probability) of every customer with a line before ``score_date``."""
    weights = {row.feature: row.weight for row in model.collect()}  # one for each feature
    habits = _habits(_months(lines.where(F.col("order_date") < F.lit(score_date))), _dates(score_date))
    total = F.lit(weights.pop(""))
    for feature, weight in weights.items():
        total += F.col(feature) * weight
    return habits.select("customer_id", (1 / (1 + F.exp(-total))).alias("buy_probability"))
