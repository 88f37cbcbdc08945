"""Incremental warehouse load: extend a stored star with lines that landed later.

Every load writes its rows into its own ``load_id`` partition of each table (partition
overwrite), so rerunning a load after a stop at any point replaces exactly its own output:
no fact row is appended twice and no dimension member is added twice. Existing members keep
their key and attributes; new customer and product ids get the next keys in id order (a new
NULL member last) with attributes from their first new line; new dates are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keep_first import keep_first
from tillroll.operators.ranking import with_position
from tillroll.plans.star import (DIMCUSTOMER_COLUMNS, DIMDATE_COLUMNS, DIMPRODUCT_COLUMNS,
                                 FACT_COLUMNS, calendar_rows)
from tillroll.sources.store import TableStore

LOAD_ID = "load_id"
_COLUMNS = {"dimdate": DIMDATE_COLUMNS, "dimcustomer": DIMCUSTOMER_COLUMNS,
            "dimproduct": DIMPRODUCT_COLUMNS, "factsales": FACT_COLUMNS}
_DIMS = {
    "dimcustomer": ("customer_id", "customerid", "customerkey",
                    {"customer_name": "customername", "segment": "segment", "region": "region",
                     "state": "state", "city": "city"}),
    "dimproduct": ("product_id", "productid", "productkey",
                   {"product_name": "productname", "category": "category",
                    "sub_category": "subcategory"}),
}


def _write(store: TableStore, name: str, df: DataFrame, load_id: int) -> None:
    (df.select(*_COLUMNS[name]).withColumn(LOAD_ID, F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_ID).parquet(store.path(name)))


def _all_loads(store: TableStore, name: str) -> DataFrame:
    return store.spark.read.parquet(store.path(name))


def _existing(spark: SparkSession, store: TableStore, name: str, load_id: int) -> DataFrame | None:
    """Rows of earlier loads (this load's own partition, from a stopped run, is ignored)."""
    if not store.folder_exists(name):
        return None
    return _all_loads(store, name).where(F.col(LOAD_ID) < load_id).select(*_COLUMNS[name])


def _new_members(lines: DataFrame, existing: DataFrame | None, dim: str) -> DataFrame:
    src_id, dim_id, key, attrs = _DIMS[dim]
    first = keep_first(lines, [src_id], "row_id", list(attrs))
    renamed = first.select(F.col(src_id).alias(dim_id),
                           *[F.col(a).alias(b) for a, b in attrs.items()])
    offset = F.lit(0).cast("long")
    if existing is not None:
        renamed = renamed.join(existing.select(dim_id),
                               renamed[dim_id].eqNullSafe(existing[dim_id]), "left_anti")
        offset = F.coalesce(existing.select(F.max(key)).scalar(), F.lit(0)).cast("long")
    numbered = with_position(renamed, [F.col(dim_id).asc_nulls_last()], name="_pos")
    return numbered.select((offset + F.col("_pos")).alias(key), *[c for c in _COLUMNS[dim] if c != key])


def load_increment(store: TableStore, lines: DataFrame, load_id: int) -> None:
    """Add typed staging ``lines`` to the stored star as load ``load_id``. Without lines
    nothing is written."""
    spark = lines.sparkSession
    if lines.isEmpty():
        return
    for dim in ("dimcustomer", "dimproduct"):
        _write(store, dim, _new_members(lines, _existing(spark, store, dim, load_id), dim), load_id)
    dates = calendar_rows(lines.select(F.col("order_date").alias("fulldate")).distinct())
    old_dates = _existing(spark, store, "dimdate", load_id)
    if old_dates is not None:
        dates = dates.join(old_dates.select("datekey"), "datekey", "left_anti")
    _write(store, "dimdate", dates, load_id)

    cust = _all_loads(store, "dimcustomer").where(F.col(LOAD_ID) <= load_id).select("customerid", "customerkey")
    prod = _all_loads(store, "dimproduct").where(F.col(LOAD_ID) <= load_id).select("productid", "productkey")
    old_fact = _existing(spark, store, "factsales", load_id)
    base = F.lit(0).cast("long")
    if old_fact is not None:
        base = F.coalesce(old_fact.select(F.max("saleskey") + 1).scalar(), F.lit(0)).cast("long")
    stamped = lines.withColumn("_id", F.monotonically_increasing_id())
    joined = (stamped.join(cust, stamped["customer_id"].eqNullSafe(cust["customerid"]), "left")
              .join(prod, stamped["product_id"].eqNullSafe(prod["productid"]), "left"))
    fact = joined.select(
        (base + F.col("_id")).alias("saleskey"),
        (F.year("order_date") * 10000 + F.month("order_date") * 100
         + F.dayofmonth("order_date")).cast("int").alias("datekey"),
        "customerkey", "productkey", F.col("order_id").alias("orderid"),
        F.col("sales").alias("totalsales"), F.lit(None).cast("int").alias("quantitysold"),
        F.lit(None).cast("decimal(18,2)").alias("unitprice"),
        F.lit(None).cast("decimal(4,2)").alias("discount"),
        F.lit(None).cast("decimal(18,2)").alias("totalprofit"))
    _write(store, "factsales", fact, load_id)


def read_table(store: TableStore, name: str) -> DataFrame:
    return _all_loads(store, name).select(*_COLUMNS[name])
