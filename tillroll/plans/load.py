"""Full warehouse load: validate every line, rebuild the star, switch the stored tables to it,
and report row counts.

Validation runs before anything is written, and the new tables become current together in one step after all
are written: bad input or a load that stops leaves the stored tables as they were. Row counts are observed
while the tables are written (no extra pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import extract
from tillroll.plans.staging import STAGING_COLUMNS, staging_lines, validate_lines
from tillroll.plans.rfm import SCORES, stored_scores
from tillroll.plans.star import Star, dim_customer, dim_date, dim_product, fact_sales
from tillroll.session import checkpoint_dir
from tillroll.sources.store import WHOLE, TableStore

AUDIT_SCHEMA = "table_name string, row_count bigint"


def write_observed(store: TableStore, name: str, df: DataFrame) -> tuple[int, int]:
    """Write a new version of ``name``; return the version and its number of rows."""
    obs = Observation(f"rows_{name}")
    version = store.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return version, int(obs.get["rows"])


def audit_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """The load audit: one row per table with its row count."""
    return spark.createDataFrame(counts, AUDIT_SCHEMA)


def load_star(store: TableStore, lines: DataFrame, order: str = "row_id") -> list[tuple[str, int]]:
    """Build the star from typed ``lines`` and replace the four stored tables at once. Where customer scores
    are stored for published views, they are renewed in the same step.

    Returns (table_name, row_count) for staging and each table."""
    staged = Observation("rows_staging")
    observed = lines.observe(staged, F.count(F.lit(1)).alias("rows"))
    written = {"dimdate": write_observed(store, "dimdate", dim_date(lines)),
               "dimcustomer": write_observed(store, "dimcustomer", dim_customer(lines, order)),
               "dimproduct": write_observed(store, "dimproduct", dim_product(lines, order))}
    # Keys come from the written dimensions, so the fact matches them.
    fact = fact_sales(observed, *[store.read_version(n, written[n][0]) for n in ("dimcustomer", "dimproduct")])
    written["factsales"] = write_observed(store, "factsales", fact)
    versions = {name: {WHOLE: version} for name, (version, _) in written.items()}
    if store.exists(SCORES):
        as_of = store.read(SCORES).agg(F.max("as_of")).first()[0]
        star = Star(**{name: store.read_version(name, version) for name, (version, _) in written.items()})
        versions[SCORES] = {WHOLE: store.write(SCORES, stored_scores(star, as_of))}
    store.commit(versions)
    return [("staging", int(staged.get["rows"]))] + [(name, rows) for name, (_, rows) in written.items()]


def warehouse_load(spark: SparkSession, order_lines: DataFrame, store: TableStore) -> DataFrame:
    """Validate, rebuild and store the star from landed order lines; return the audit."""
    validate_lines(order_lines)
    return audit_frame(spark, load_star(store, staging_lines(order_lines)))


def csv_extract_load(spark: SparkSession, extract_lines: DataFrame, store: TableStore) -> DataFrame:
    """Whole load from raw CSV deliveries.

    Validates every file first and writes the rejected files with their reasons to the
    ``quarantine`` table; accepted files are parsed into the ``staging`` table (written once,
    so the dimensions and the fact read parsed rows instead of re-parsing text), and the
    star is rebuilt from it with (file_name, line_no) as source order. A rejected file
    contributes nothing and never blocks the others."""
    checkpoint_dir(spark)
    parsed = extract.parsed_lines(extract_lines).checkpoint()
    store.overwrite("quarantine", extract.extract_validation(extract_lines, parsed))
    quarantined = store.read("quarantine")
    store.overwrite("staging", extract.with_source_order(extract.extract_staging(extract_lines, parsed)))
    counts = load_star(store, store.read("staging"), order=extract.SOURCE_ORDER)
    rejected = quarantined.select("file_name").distinct().count()
    return audit_frame(spark, counts + [("rejected_files", int(rejected))])


def load_outcome(extract_lines: DataFrame, store: TableStore) -> DataFrame:
    """What the last ``csv_extract_load`` of these lines did with each file: file_name, accepted, loaded_lines,
    revenue, first_order_date and last_order_date."""
    files = extract_lines.where(F.col("line_no") == 1).select("file_name")
    rejected = store.read("quarantine").select("file_name").distinct().withColumn("accepted", F.lit(False))
    loaded = store.read("staging").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded_lines"), F.sum("sales").cast("decimal(28,2)").alias("revenue"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return files.join(rejected, "file_name", "left").join(loaded, "file_name", "left").select(
        "file_name", F.coalesce("accepted", F.lit(True)).alias("accepted"), F.coalesce("loaded_lines", F.lit(0)).alias("loaded_lines"),
        "revenue", "first_order_date", "last_order_date").orderBy("file_name")


def combined_load(store: TableStore, landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Load typed lines of two sources into one star; return each line with its customer and product members.

    The landed lines replace the stored source lines, then the delivered ones are appended by column name. In source order
    all landed lines come first, so a delivery shapes only members that no landed line has."""
    def tagged(lines: DataFrame, source: str, number: int, row_id, file_name, line_no) -> DataFrame:
        place = F.struct(F.lit(number).alias("source"), row_id.cast("long").alias("row_id"),
                         file_name.cast("string").alias("file_name"), line_no.cast("long").alias("line_no"))
        return lines.select(*STAGING_COLUMNS, F.lit(source).alias("source"), place.alias(extract.SOURCE_ORDER))

    none = F.lit(None)
    store.overwrite("source_lines", tagged(landed, "landed", 0, F.col("row_id"), none, none))
    store.append("source_lines", tagged(delivered, "delivery", 1, none, F.col("file_name"), F.col("line_no")), part="deliveries")
    lines = store.read("source_lines")
    load_star(store, lines, order=extract.SOURCE_ORDER)
    customers = store.read("dimcustomer").select("customerid", "customername", "segment", "region")
    products = store.read("dimproduct").select("productid", "productname", "category", "subcategory")
    own = lines.select("source", F.col("order_id").alias("orderid"), F.col("order_date").alias("fulldate"),
                       "customer_id", "product_id", F.col("sales").alias("totalsales"))
    return own.join(customers, F.col("customer_id").eqNullSafe(F.col("customerid"))).join(
        products, F.col("product_id").eqNullSafe(F.col("productid"))).select(
        "source", "orderid", "fulldate", *customers.columns, *products.columns, "totalsales")
