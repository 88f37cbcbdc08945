"""What was known or valid at a time: past revenue reports, and customers' addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.functions.money import parse_amount
from tillroll.plans.corrections import normalized_corrections

REVENUE = "decimal(28,2)"


def _month(c: str | Column) -> Column:
    return F.trunc((F.col(c) if isinstance(c, str) else c).cast("date"), "month")


def _line_changes(order_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """(report_month, order_month, revenue, amounts, lines): what each state of a line adds to the reports from a
    month on, and what the next state takes back."""
    lines = order_lines.select("row_id", _month(parse_day_first("order_date")).alias("order_month"),
                               parse_amount("sales").alias("sales"), _month("ingested_at").alias("known"))
    # The last correction of a month is the one in force at its end. One for each month of the calendar at most.
    last = F.max(F.struct("changed_at", "correction_id", "op", "sales")).alias("_c")
    monthly = normalized_corrections(corrections).groupBy("row_id", _month("changed_at").alias("known")).agg(last)
    there = F.col("_c.op") == "update"
    state = F.struct("known", there.alias("there"), F.when(there, parse_amount("_c.sales", "correction sales")).alias("sales"))
    corrected = monthly.groupBy("row_id").agg(F.array_sort(F.collect_list(state)).alias("changes"))

    own = F.struct("known", F.lit(True).alias("there"), "sales")
    earlier = F.filter("changes", lambda c: c["known"] <= F.col("known"))
    # A correction can be known before its line, which then starts corrected.
    start = F.when(F.size(earlier) > 0, F.element_at(earlier, -1).withField("known", F.col("known"))).otherwise(own)
    states = F.coalesce(F.concat(F.array(start), F.filter("changes", lambda c: c["known"] > F.col("known"))), F.array(own))
    known = lines.join(corrected, "row_id", "left").select("order_month", states.alias("states"))

    def effect(state: Column, month: Column, sign: int) -> Column:
        zero = F.lit(0).cast(REVENUE)
        return F.struct(month.alias("report_month"), (sign * F.coalesce(state["sales"].cast(REVENUE), zero)).cast(REVENUE).alias("revenue"),
                        (sign * state["sales"].isNotNull().cast("int")).alias("amounts"), (sign * state["there"].cast("int")).alias("lines"))

    following = lambda i: F.get("states", i + 1)["known"]
    effects = F.transform("states", lambda s, i: F.array(effect(s, s["known"], 1), effect(s, following(i), -1)))
    return known.select("order_month", F.inline(F.flatten(effects))).where("report_month IS NOT NULL")


def revenue_report_history(order_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """The monthly revenue report as it stood at the end of each month from the first landed line to the
    last landed line or correction: report_month, order_month, revenue and lines.

    No report is computed anew. Lines pass through few states, whose changes are summed by the month that
    they became known; running sums over the months then give every report."""
    sums = _line_changes(order_lines, corrections).groupBy("order_month", "report_month").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "amounts", "lines")])
    latest = F.greatest(_month(order_lines.select(F.max("ingested_at")).scalar()),
                        _month(corrections.select(F.max("changed_at")).scalar()))
    # From here on there is at most a row for each pair of months.
    months = sums.groupBy("order_month").agg(F.min("report_month").alias("_from")).select(
        "order_month", F.explode(F.sequence("_from", latest, F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far)
    reports = months.join(sums, ["order_month", "report_month"], "left").select(
        "report_month", "order_month", total("revenue").cast(REVENUE).alias("revenue"),
        total("amounts").alias("_amounts"), total("lines").cast("long").alias("lines"))
    return reports.where("lines > 0").select(
        "report_month", "order_month", F.when(F.col("_amounts") > 0, F.col("revenue")).alias("revenue"), "lines",
    ).orderBy("report_month", "order_month")


def customer_address_history(lines: DataFrame) -> DataFrame:
    """The periods in which each customer had an address (region, state, city), with the lines ordered in them.

    The last line of an order date tells the address of that date. A period starts where it differs from that of
    the order date before, and ends on the day before the next one; the last has no end. Repeated
    deliveries of a line count once."""
    address = ["region", "state", "city"]
    once = lines.where("customer_id IS NOT NULL").dropDuplicates(["row_id"])
    # The calendar bounds the rows of a customer from here on.
    days = once.groupBy("customer_id", "order_date").agg(
        F.max(F.struct("row_id", *address)).alias("_last"), F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("revenue"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    place = F.struct(*[F.col("_last")[a].alias(a) for a in address])
    periods = days.withColumn("_place", place).withColumn(
        "_moved", ~F.col("_place").eqNullSafe(F.lag("_place").over(by_date))).withColumn(
        "_period", F.count_if("_moved").over(by_date)).groupBy("customer_id", "_period").agg(
        F.min("order_date").alias("valid_from"), F.min("_place").alias("_place"),
        F.sum("lines").cast("long").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("_period"))
    return periods.select("customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                          *[F.col("_place")[a].alias(a) for a in address], "lines", "revenue")
