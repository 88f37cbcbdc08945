"""The star schema: date, customer and product dimensions around the sales fact.

Every run is a full rebuild from staging lines. Dimension attributes come from each key's
first line in source order; keys number members 1..n in ascending natural-id order with the
NULL member last, so a rebuild reproduces the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, is_weekend, month_name, weekday_name
from tillroll.operators.keep_first import keep_first
from tillroll.operators.ranking import dense_keys
from tillroll.sources.store import WHOLE, TableStore

STAR_TABLES = ["dimdate", "dimcustomer", "dimproduct", "factsales"]

DIMDATE_COLUMNS = ["datekey", "fulldate", "year", "quarter", "monthofyear", "monthname",
                   "dayofweek", "isweekend"]
DIMCUSTOMER_COLUMNS = ["customerkey", "customerid", "customername", "segment", "region",
                       "state", "city"]
DIMPRODUCT_COLUMNS = ["productkey", "productid", "productname", "category", "subcategory"]
FACT_COLUMNS = ["saleskey", "datekey", "customerkey", "productkey", "orderid", "totalsales",
                "quantitysold", "unitprice", "discount", "totalprofit"]


@dataclass
class Star:
    """The four star tables as DataFrames (built lazily or read from storage)."""

    dimdate: DataFrame
    dimcustomer: DataFrame
    dimproduct: DataFrame
    factsales: DataFrame
    numbered: bool = True  # False: keys are the ids themselves, see line_star

    def tables(self) -> dict[str, DataFrame]:
        return {"dimdate": self.dimdate, "dimcustomer": self.dimcustomer,
                "dimproduct": self.dimproduct, "factsales": self.factsales}


def calendar_rows(dates: DataFrame, date_col: str = "fulldate") -> DataFrame:
    """Calendar attributes for a one-column DataFrame of dates."""
    d = F.col(date_col)
    return dates.select(date_key(d).alias("datekey"), *calendar_columns(d))


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of a date."""
    return [
        d.alias("fulldate"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("monthofyear"),
        month_name(d).alias("monthname"),
        weekday_name(d).alias("dayofweek"),
        is_weekend(d).alias("isweekend"),
    ]


def dim_date(lines: DataFrame) -> DataFrame:
    """One row per distinct order date (bounded by the calendar span of the data)."""
    return calendar_rows(lines.select(F.col("order_date").alias("fulldate")).distinct())


def dim_customer(lines: DataFrame, order: str = "row_id") -> DataFrame:
    """One row per customer_id with the attributes of its first line in ``order``."""
    first = keep_first(lines, ["customer_id"], order,
                       ["customer_name", "segment", "region", "state", "city"])
    renamed = first.select(
        F.col("customer_id").alias("customerid"), F.col("customer_name").alias("customername"),
        "segment", "region", "state", "city")
    return dense_keys(renamed, "customerid", "customerkey").select(*DIMCUSTOMER_COLUMNS)


def dim_product(lines: DataFrame, order: str = "row_id") -> DataFrame:
    """One row per product_id with the name and classification of its first line."""
    first = keep_first(lines, ["product_id"], order, ["product_name", "category", "sub_category"])
    renamed = first.select(
        F.col("product_id").alias("productid"), F.col("product_name").alias("productname"),
        "category", F.col("sub_category").alias("subcategory"))
    return dense_keys(renamed, "productid", "productkey").select(*DIMPRODUCT_COLUMNS)


def fact_sales(lines: DataFrame, dimcustomer: DataFrame, dimproduct: DataFrame) -> DataFrame:
    """Every line with its dimension keys; a NULL id finds the NULL member (null-safe join).

    The key lookups are equi-joins on the natural id; adaptive execution broadcasts a
    dimension that turns out small and splits a customer id that holds a large share of lines.
    """
    cust = dimcustomer.select("customerid", "customerkey")
    prod = dimproduct.select("productid", "productkey")
    # Stamped before any shuffle, so the key depends only on the input files and their
    # order: a rerun over the same input reproduces the same keys.
    stamped = lines.withColumn("_saleskey", F.monotonically_increasing_id())
    joined = (stamped
              .join(cust, stamped["customer_id"].eqNullSafe(cust["customerid"]), "left")
              .join(prod, stamped["product_id"].eqNullSafe(prod["productid"]), "left"))
    return joined.select(
        F.col("_saleskey").alias("saleskey"),
        date_key("order_date").alias("datekey"),
        F.col("customerkey"),
        F.col("productkey"),
        F.col("order_id").alias("orderid"),
        F.col("sales").alias("totalsales"),
        F.lit(None).cast("int").alias("quantitysold"),
        F.lit(None).cast("decimal(18,2)").alias("unitprice"),
        F.lit(None).cast("decimal(4,2)").alias("discount"),
        F.lit(None).cast("decimal(18,2)").alias("totalprofit"),
    )


def build_star(lines: DataFrame, order: str = "row_id") -> Star:
    """The whole star from staging lines; ``order`` is the source-order column."""
    dimcustomer = dim_customer(lines, order)
    dimproduct = dim_product(lines, order)
    return Star(dimdate=dim_date(lines), dimcustomer=dimcustomer, dimproduct=dimproduct,
                factsales=fact_sales(lines, dimcustomer, dimproduct))


def line_star(lines: DataFrame, order: str = "row_id") -> Star:
    """A star for reports straight from staging lines: no key is looked up for a line.

    Members are keyed by id as text that sorts like the numbered keys, NULL last. Each line carries its
    own ``customer`` and ``product`` attributes after its place in the source order, so the least of
    them in a group of one member's lines holds the member's attributes. Dimensions are only
    computed by a report that reads them."""
    key = lambda c: F.coalesce(F.concat(F.lit("0"), c), F.lit("1"))
    customer = F.struct(order, F.col("customer_id").alias("customerid"), F.col("customer_name").alias("customername"),
                        "segment", "region", "state", "city")
    product = F.struct(order, F.col("product_id").alias("productid"), F.col("product_name").alias("productname"),
                       "category", F.col("sub_category").alias("subcategory"))
    fact = lines.select(
        date_key("order_date").alias("datekey"), key("customer_id").alias("customerkey"),
        key("product_id").alias("productkey"), F.col("order_id").alias("orderid"),
        F.col("sales").alias("totalsales"), F.lit(None).cast("decimal(18,2)").alias("totalprofit"),
        customer.alias("customer"), product.alias("product"))
    members = lambda name: fact.groupBy(f"{name}key").agg(F.min(name).alias("_m")).select(f"{name}key", "_m.*").drop(order)
    return Star(dimdate=dim_date(lines), dimcustomer=members("customer"), dimproduct=members("product"),
                factsales=fact, numbered=False)


def number_customers(star: Star, rows: DataFrame) -> DataFrame:
    """``rows``, one for each customer of the star, with the numbered ``customerkey``."""
    if star.numbered:
        return rows
    return dense_keys(rows.withColumnRenamed("customerkey", "_id"), "_id", "customerkey").drop("_id")


def read_star(store: TableStore) -> Star:
    """The stored star."""
    return Star(**{name: store.read(name) for name in STAR_TABLES})


def write_star(store: TableStore, star: Star) -> None:
    """Replace the four stored tables at once."""
    store.commit({name: {WHOLE: store.write(name, df)} for name, df in star.tables().items()})
