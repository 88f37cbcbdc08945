"""Revenue reports over the star.

Each report first reduces the fact to the grain of the dimension key it needs (a partial
aggregate that runs before any shuffle), then joins the much smaller result to the dimension
and aggregates again. Sums skip NULL amounts and a group of only NULL amounts sums to NULL;
counts count lines. Joins on dimension keys are inner: every fact row has its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import period_label
from tillroll.functions.money import growth_pct, share_pct
from tillroll.plans.star import Star, calendar_columns, number_customers

REVENUE = "decimal(28,2)"


def _total(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(REVENUE)


def _partials() -> list[Column]:
    """Revenue, profit, line and order-id counts: what the pre-aggregation step keeps."""
    return [F.sum("totalsales").alias("_rev"), F.sum("totalprofit").alias("_profit"),
            F.count(F.lit(1)).alias("_lines"), F.count("orderid").alias("_orders")]


def by_member(star: Star, name: str, cols: list[str], aggs: list[Column]) -> DataFrame:
    """``aggs`` over the lines of each member of the dimension ``name`` (customer or product), with its
    attributes ``cols``. Lines that carry attributes are read once; others meet the dimension
    after they are aggregated."""
    key = f"{name}key"
    if not star.numbered:
        return star.factsales.groupBy(key).agg(F.min(name).alias("_first"), *aggs).select(
            "*", *[F.col("_first")[c].alias(c) for c in cols]).drop("_first")
    dimension = star.dimcustomer if name == "customer" else star.dimproduct
    return star.factsales.groupBy(key).agg(*aggs).join(dimension.select(key, *cols), key)


def monthly_by_product(star: Star, col: str) -> DataFrame:
    """(productkey, ``col``, _ym, _rev): revenue of each product in each month with lines."""
    month = month_of_key("datekey").alias("_ym")
    if star.numbered:
        parts = star.factsales.groupBy("productkey", month).agg(F.sum("totalsales").alias("_rev"))
        return parts.join(star.dimproduct.select("productkey", col), "productkey")
    parts = star.factsales.groupBy("productkey", month).agg(
        F.sum("totalsales").alias("_rev"), F.min("product").alias("_first"))
    # A list is bounded by the months of the calendar.
    return (parts.groupBy("productkey")
            .agg(F.min("_first")[col].alias(col), F.collect_list(F.struct("_ym", "_rev")).alias("_months"))
            .select("productkey", col, F.inline("_months")))


def key_to_date(datekey: str | Column) -> Column:
    """Inverse of the yyyymmdd date key."""
    c = F.col(datekey) if isinstance(datekey, str) else datekey
    return F.to_date(c.cast("string"), "yyyyMMdd")


def month_of_key(datekey: str | Column) -> Column:
    """yyyymm of a yyyymmdd date key: lets the fact be reduced to months before a join."""
    c = F.col(datekey) if isinstance(datekey, str) else datekey
    return F.floor(c / 100).cast("int")


def _by_product(star: Star, cols: list[str]) -> DataFrame:
    return by_member(star, "product", cols, _partials())


def _by_customer(star: Star, cols: list[str]) -> DataFrame:
    return by_member(star, "customer", cols, _partials())


def _by_date(star: Star, cols: list[str]) -> DataFrame:
    """Partials per day; the calendar attributes follow from the date key."""
    days = star.factsales.groupBy("datekey").agg(*_partials())
    return days.select("*", *calendar_columns(key_to_date("datekey"))).select("datekey", *cols, "_rev", "_profit", "_lines", "_orders")


def revenue_by_category(star: Star, count_order_ids: bool = False,
                        with_profit: bool = True) -> DataFrame:
    """Revenue, profit and line count per product category, highest revenue first."""
    counted = "_orders" if count_order_ids else "_lines"
    aggs = [_total("_rev").alias("total_revenue")]
    if with_profit:
        aggs.append(_total("_profit").alias("total_profit"))
    aggs.append(F.sum(counted).cast("long").alias("total_orders"))
    return (_by_product(star, ["category"]).groupBy("category").agg(*aggs)
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()))


def monthly_revenue(star: Star, start_year: int | None = None) -> DataFrame:
    """(year, monthofyear, monthname, revenue) for every month with lines."""
    by_day = _by_date(star, ["year", "monthofyear", "monthname"])
    if start_year is not None:
        by_day = by_day.where(F.col("year") >= start_year)
    return by_day.groupBy("year", "monthofyear", "monthname").agg(_total("_rev").alias("revenue"))


def monthly_trend(star: Star) -> DataFrame:
    """Revenue per calendar month in date order, with a YYYY-MM period label."""
    return (monthly_revenue(star)
            .select("year", "monthofyear", "monthname", F.col("revenue").alias("monthly_revenue"),
                    period_label("year", "monthofyear").alias("period"))
            .orderBy("year", "monthofyear"))


def revenue_by_region(star: Star) -> DataFrame:
    """Revenue and lines with an order id per first-seen customer region, highest first."""
    return (_by_customer(star, ["region"]).groupBy("region")
            .agg(_total("_rev").alias("total_revenue"),
                 F.sum("_orders").cast("long").alias("total_orders"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last()))


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The k biggest spenders grouped by (customername, segment, region)."""
    keys = ["customername", "segment", "region"]
    grouped = _by_customer(star, keys).groupBy(*keys).agg(_total("_rev").alias("total_spent"))
    return grouped.orderBy(F.col("total_spent").desc_nulls_last(),
                           *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The k best-selling (productname, category, subcategory) groups by revenue."""
    keys = ["productname", "category", "subcategory"]
    grouped = _by_product(star, keys).groupBy(*keys).agg(_total("_rev").alias("total_revenue"))
    return grouped.orderBy(F.col("total_revenue").desc_nulls_last(),
                           *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def with_previous(df: DataFrame, value: str, order: list[str], partition: list[str] = (),
                  prev_name: str = "prev_month_revenue", pct_name: str = "mom_growth_pct") -> DataFrame:
    """Previous row's ``value`` in ``order`` (per ``partition``) and the growth percentage.

    The window runs over an aggregate bounded by the calendar (months per series)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    prev = F.lag(value).over(w)
    return (df.withColumn(prev_name, prev)
            .withColumn(pct_name, growth_pct(F.col(value), F.col(prev_name))))


def mom_revenue(star: Star, start_year: int | None = None) -> DataFrame:
    """Monthly revenue, the previous observed month's revenue and growth, in date order.

    With ``start_year``, earlier months are removed before the previous value is taken."""
    monthly = monthly_revenue(star, start_year)
    return (with_previous(monthly, "revenue", ["year", "monthofyear"])
            .select("year", "monthofyear", "monthname", "revenue", "prev_month_revenue",
                    "mom_growth_pct")
            .orderBy("year", "monthofyear"))


def daily_revenue(star: Star) -> DataFrame:
    """(fulldate, daily_revenue) for every date with lines."""
    return (_by_date(star, ["fulldate"]).groupBy("fulldate")
            .agg(_total("_rev").alias("daily_revenue")))


def cumulative_revenue(star: Star) -> DataFrame:
    """Daily revenue and its running total, in date order (bounded by the calendar)."""
    w = Window.orderBy("fulldate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily_revenue(star)
            .withColumn("cumulative_revenue", F.sum("daily_revenue").over(w).cast("decimal(38,2)"))
            .orderBy("fulldate"))


def subcategory_contribution(star: Star) -> DataFrame:
    """Revenue per (category, subcategory) as a share of its category and of all revenue."""
    grouped = (_by_product(star, ["category", "subcategory"]).groupBy("category", "subcategory")
               .agg(_total("_rev").alias("total_revenue")))
    overall = star.factsales.select(F.sum("totalsales")).scalar()
    by_cat = Window.partitionBy("category")
    return (grouped.withColumn("_all", overall)
            .withColumn("_cat", F.sum("total_revenue").over(by_cat))
            .select("category", "subcategory", "total_revenue",
                    share_pct("total_revenue", "_cat").alias("pct_of_category"),
                    share_pct("total_revenue", "_all").alias("pct_of_total"))
            .orderBy(F.col("category").asc_nulls_last(), F.col("subcategory").asc_nulls_last()))


def region_contribution(star: Star) -> DataFrame:
    """Each first-seen customer region's revenue, share of all revenue and rank (1, 1, 3)."""
    grouped = (_by_customer(star, ["region"]).groupBy("region")
               .agg(_total("_rev").alias("total_revenue")))
    overall = star.factsales.select(F.sum("totalsales")).scalar()
    rank = F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last()))
    return (grouped.withColumn("_all", overall)
            .select("region", "total_revenue", share_pct("total_revenue", "_all").alias("pct_of_total"),
                    rank.cast("int").alias("revenue_rank"))
            .orderBy("revenue_rank", F.col("region").asc_nulls_last()))


def quarterly_revenue(star: Star) -> DataFrame:
    """Revenue and line count per calendar quarter."""
    return (_by_date(star, ["year", "quarter"]).groupBy("year", "quarter")
            .agg(_total("_rev").alias("revenue"), F.sum("_lines").cast("long").alias("lines"))
            .orderBy("year", "quarter"))


def weekend_revenue(star: Star) -> DataFrame:
    """Revenue, lines and selling days on weekend days against weekdays."""
    return (_by_date(star, ["isweekend"]).groupBy("isweekend")
            .agg(_total("_rev").alias("revenue"), F.sum("_lines").cast("long").alias("lines"),
                 F.count(F.lit(1)).alias("days"))
            .orderBy("isweekend"))


def yoy_revenue(star: Star) -> DataFrame:
    """Monthly revenue against the same month a year earlier, with growth percentage."""
    cur = monthly_revenue(star).select("year", "monthofyear", "revenue")
    prev = cur.select((F.col("year") + 1).alias("year"), "monthofyear",
                      F.col("revenue").alias("prev_year_revenue"))
    return (cur.join(prev, ["year", "monthofyear"], "left")
            .select("year", "monthofyear", "revenue", "prev_year_revenue",
                    growth_pct(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_growth_pct"))
            .orderBy("year", "monthofyear"))


def category_monthly_revenue(star: Star) -> DataFrame:
    """(category, year, monthofyear, revenue) for every category-month with lines.

    The fact is reduced to (product, month) before the product join."""
    return (monthly_by_product(star, "category").groupBy("category", "_ym").agg(_total("_rev").alias("revenue"))
            .select("category", F.floor(F.col("_ym") / 100).cast("int").alias("year"),
                    (F.col("_ym") % 100).cast("int").alias("monthofyear"), "revenue"))


def mom_growth_by_category(star: Star) -> DataFrame:
    """Month-over-month growth per product category (NULL category is its own series)."""
    monthly = category_monthly_revenue(star)
    return (with_previous(monthly, "revenue", ["year", "monthofyear"], ["category"])
            .select("category", "year", "monthofyear", "revenue", "prev_month_revenue",
                    "mom_growth_pct")
            .orderBy(F.col("category").asc_nulls_last(), "year", "monthofyear"))


def cumulative_revenue_by_region(star: Star) -> DataFrame:
    """Daily revenue and running total per first-seen customer region."""
    parts = star.factsales.groupBy("customerkey", "datekey").agg(F.sum("totalsales").alias("_rev"))
    joined = parts.join(star.dimcustomer.select("customerkey", "region"), "customerkey")
    daily = (joined.groupBy("region", "datekey").agg(_total("_rev").alias("daily_revenue"))
             .withColumn("fulldate", key_to_date("datekey")))
    w = (Window.partitionBy("region").orderBy("fulldate")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.select("region", "fulldate", "daily_revenue",
                         F.sum("daily_revenue").over(w).cast("decimal(38,2)").alias("cumulative_revenue"))
            .orderBy(F.col("region").asc_nulls_last(), "fulldate"))


def top_products_by_category(star: Star, k: int = 5) -> DataFrame:
    """The k best-selling (productname, subcategory) groups within each category."""
    grouped = (_by_product(star, ["category", "productname", "subcategory"])
               .groupBy("category", "productname", "subcategory")
               .agg(_total("_rev").alias("total_revenue")))
    w = Window.partitionBy("category").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("productname").asc_nulls_last(),
        F.col("subcategory").asc_nulls_last())
    return (grouped.withColumn("revenue_rank", F.row_number().over(w).cast("int"))
            .where(F.col("revenue_rank") <= k)
            .select("category", "revenue_rank", "productname", "subcategory", "total_revenue")
            .orderBy(F.col("category").asc_nulls_last(), "revenue_rank"))


def top_customers_by_region(star: Star, k: int = 5) -> DataFrame:
    """The k biggest-spending customer accounts (by id) within each first-seen region."""
    per_customer = _by_customer(star, ["region", "customerid", "customername"]).select(
        "region", "customerid", "customername", F.col("_rev").cast(REVENUE).alias("total_spent"))
    w = Window.partitionBy("region").orderBy(F.col("total_spent").desc_nulls_last(),
                                             F.col("customerid").asc_nulls_last())
    return (per_customer.withColumn("revenue_rank", F.row_number().over(w).cast("int"))
            .where(F.col("revenue_rank") <= k)
            .select("region", "revenue_rank", "customerid", "customername", "total_spent")
            .orderBy(F.col("region").asc_nulls_last(), "revenue_rank"))


def revenue_by_segment(star: Star) -> DataFrame:
    """Revenue, lines and buying customers per customer segment (exact text)."""
    return (_by_customer(star, ["segment"]).groupBy("segment")
            .agg(_total("_rev").alias("revenue"), F.sum("_lines").cast("long").alias("lines"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("segment").asc_nulls_last()))


def category_region_revenue(star: Star) -> DataFrame:
    """Revenue matrix of product category by customer region.

    Lines are reduced to (customer, product), then to (customer, category), before each join."""
    pairs = star.factsales.groupBy("customerkey", "productkey").agg(
        F.sum("totalsales").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    parts = pairs.join(star.dimproduct.select("productkey", "category"), "productkey").groupBy(
        "customerkey", "category").agg(F.sum("_rev").alias("_rev"), F.sum("_lines").alias("_lines"))
    joined = parts.join(star.dimcustomer.select("customerkey", "region"), "customerkey")
    return (joined.groupBy("category", "region")
            .agg(_total("_rev").alias("revenue"), F.sum("_lines").cast("long").alias("lines"))
            .orderBy(F.col("category").asc_nulls_last(), F.col("region").asc_nulls_last()))


def _month_number(ym: Column) -> Column:
    """Consecutive month number of a yyyymm value."""
    return F.floor(ym / 100) * 12 + ym % 100


def customer_cohorts(star: Star) -> DataFrame:
    """Active customers and revenue per (first-purchase month, months since)."""
    per_month = (star.factsales
                 .groupBy("customerkey", month_of_key("datekey").alias("_ym"))
                 .agg(F.sum("totalsales").alias("_rev")))
    cohort = per_month.groupBy("customerkey").agg(F.min("_ym").alias("_cohort"))
    joined = per_month.join(cohort, "customerkey")
    return (joined
            .groupBy("_cohort", (_month_number(F.col("_ym")) - _month_number(F.col("_cohort"))).cast("int")
                     .alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"), _total("_rev").alias("revenue"))
            .select(F.to_date(F.col("_cohort").cast("string"), "yyyyMM").alias("cohort_month"),
                    "months_since", "customers", "revenue")
            .orderBy("cohort_month", "months_since"))


def order_value_by_month(star: Star) -> DataFrame:
    """Distinct orders, their revenue and average order value per month."""
    per_order = (star.factsales.where(F.col("orderid").isNotNull())
                 .groupBy(month_of_key("datekey").alias("_ym"), "orderid")
                 .agg(F.sum("totalsales").alias("_rev")))
    return (per_order.groupBy("_ym")
            .agg(F.count(F.lit(1)).alias("orders"), _total("_rev").alias("revenue"))
            .select(F.floor(F.col("_ym") / 100).cast("int").alias("year"),
                    (F.col("_ym") % 100).cast("int").alias("monthofyear"), "orders", "revenue",
                    (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"))
            .orderBy("year", "monthofyear"))


def customer_summary(star: Star) -> DataFrame:
    """One profile row per customer member: first and last purchase, orders, lines, spend.

    Lines are first reduced to (customer, order id), so distinct orders need no extra
    distinct aggregate and a customer holding many lines is split across orders."""
    per_order = star.factsales.groupBy("customerkey", "orderid").agg(
        F.min("datekey").alias("_first"), F.max("datekey").alias("_last"),
        F.count(F.lit(1)).alias("_lines"), F.sum("totalsales").alias("_rev"))
    per_customer = per_order.groupBy("customerkey").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.count("orderid").alias("orders"), F.sum("_lines").cast("long").alias("lines"),
        _total("_rev").alias("revenue"))
    dim = star.dimcustomer.select("customerkey", "customerid", "customername", "region")
    profiles = per_customer.join(dim, "customerkey").select(
        "customerkey", "customerid", "customername", "region", key_to_date("_first").alias("first_purchase"),
        key_to_date("_last").alias("last_purchase"), "orders", "lines", "revenue")
    return number_customers(star, profiles).select(*profiles.columns).orderBy("customerkey")
