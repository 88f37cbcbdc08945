"""One entry point per named job. Each takes (spark, data_dir), where data_dir holds the
landed tables (order_lines, line_corrections, extract_files as Parquet), and returns a
DataFrame. Jobs that store tables write under the warehouse root of that landing area
(``sources.store.default_root``)."""

from __future__ import annotations

import hashlib
import os
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first

from tillroll.plans import (approx, baskets, corrections, extract, forecast, history, incremental, load, publish,
                            quality, reconcile, repurchase, reports, rfm, seasonal, star)
from tillroll.plans.staging import STAGING_COLUMNS
from tillroll.plans.staging import staging_lines as _staging
from tillroll.plans.staging import validate_lines
from tillroll.plans.star import Star, build_star, line_star
from tillroll.sources import landed
from tillroll.sources.csv_export import write_csv
from tillroll.sources.csv_folder import read_csv_lines
from tillroll.sources.store import TableStore, default_root

# Report parameters: the RFM reference date and the first year of the published
# month-over-month view.
AS_OF = "2023-01-01"
START_YEAR = 2020
# From this date on, the chance of buying again is predicted.
SCORE_DATE = date(2022, 7, 1)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(landed.order_lines(spark, data_dir))


def _star(spark: SparkSession, data_dir: str) -> Star:
    """What reports read; they need no stored keys."""
    return line_star(_lines(spark, data_dir))


def store_for(spark: SparkSession, data_dir: str, suffix: str = "") -> TableStore:
    """The warehouse of a landing area, named after its folder and its whole path, so that
    equal-named folders do not share one."""
    path = os.path.normpath(data_dir)
    digest = hashlib.sha256(path.encode()).hexdigest()[:10]
    return TableStore(spark, default_root(spark, f"{os.path.basename(path)}-{digest}{suffix}"))


def staging_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category(_star(spark, data_dir))


def revenue_by_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category(_star(spark, data_dir), count_order_ids=True,
                                       with_profit=False)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_star(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_region(_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_star(spark, data_dir))


def mom_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mom_revenue(_star(spark, data_dir))


def mom_revenue_from_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mom_revenue(_star(spark, data_dir), start_year=START_YEAR)


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_revenue(_star(spark, data_dir))


def subcategory_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subcategory_contribution(_star(spark, data_dir))


def region_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_contribution(_star(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_revenue(_star(spark, data_dir))


def weekend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_revenue(_star(spark, data_dir))


def yoy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_revenue(_star(spark, data_dir))


def mom_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mom_growth_by_category(_star(spark, data_dir))


def cumulative_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_revenue_by_region(_star(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_category(_star(spark, data_dir))


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_region(_star(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_segment(_star(spark, data_dir))


def category_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_region_revenue(_star(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_cohorts(_star(spark, data_dir))


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_value_by_month(_star(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_summary(_star(spark, data_dir))


def revenue_by_line_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revenue_by_line_region(_lines(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    mom = reports.mom_revenue(_star(spark, data_dir), start_year=START_YEAR)
    return seasonal.seasonal_profile(mom, fill_zero=True)


def seasonal_profile_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    mom = reports.mom_revenue(_star(spark, data_dir), start_year=START_YEAR)
    return seasonal.seasonal_profile(mom, fill_zero=False)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_star(spark, data_dir), AS_OF)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(_star(spark, data_dir), AS_OF)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(_star(spark, data_dir), AS_OF)


def rfm_segments_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments_aligned(_star(spark, data_dir), AS_OF)


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_counts(rfm.rfm_segments(_star(spark, data_dir), AS_OF))


def rfm_segment_counts_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_counts(rfm.rfm_segments_aligned(_star(spark, data_dir), AS_OF))


def rfm_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_by_region(_star(spark, data_dir), AS_OF)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    before = line_star(lines.where(F.col("order_date") <= F.lit("2021-12-31").cast("date")))
    return rfm.rfm_segment_migration(before, "2022-01-01", line_star(lines), AS_OF)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_lines(landed.order_lines(spark, data_dir).select("row_id"))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_attribute_conflicts(landed.order_lines(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_name_conflicts(landed.order_lines(spark, data_dir))


def shared_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_customer_names(landed.order_lines(spark, data_dir))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = landed.order_lines(spark, data_dir)
    typed = raw.select(parse_day_first("order_date").alias("order_date"), "ingested_at")
    return quality.late_arrivals_by_month(typed)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_lines(spark, data_dir))


def approx_rfm_quartile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = rfm.rfm_metrics(_star(spark, data_dir), AS_OF)
    return approx.approx_quartile_bounds(metrics, ["recency_days", "frequency", "monetary"])


def approx_median_line_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_line_value_by_category(_star(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.warehouse_load(spark, landed.order_lines(spark, data_dir), store_for(spark, data_dir))


def _store_one(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = store_for(spark, data_dir)
    store.overwrite(name, df)
    return store.read(name)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "dimdate", star.dim_date(_lines(spark, data_dir)))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "dimcustomer", star.dim_customer(_lines(spark, data_dir)))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "dimproduct", star.dim_product(_lines(spark, data_dir)))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_one(spark, data_dir, "factsales", build_star(_lines(spark, data_dir)).factsales)


def sales_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sales_time_series(_star(spark, data_dir))


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_sales_series(_star(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per category, also written as a headed CSV file in the warehouse exports."""
    result = forecast.sales_forecast(_star(spark, data_dir))
    path = store_for(spark, data_dir).path("exports/sales_forecast")
    write_csv(result, path)
    return result


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.seasonal_naive_forecast(_star(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(_star(spark, data_dir))


def product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_forecast(_star(spark, data_dir))


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.smoothed_forecast(_star(spark, data_dir))


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_header_check(landed.extract_files(spark, data_dir))


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems per delivery file; the rejected files and reasons are also written to the
    quarantine table of the warehouse."""
    problems = extract.extract_validation(landed.extract_files(spark, data_dir))
    return _store_one(spark, data_dir, "quarantine", problems)


def extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_staging(landed.extract_files(spark, data_dir))


def csv_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star of the CSV deliveries into its own warehouse (suffix ``_csv``)."""
    return load.csv_extract_load(spark, landed.extract_files(spark, data_dir), store_for(spark, data_dir, "_csv"))


def csv_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV files below ``folder`` into a star of their own and report the outcome for each file."""
    store = store_for(spark, folder, "_files")
    lines = read_csv_lines(spark, folder).checkpoint()
    load.csv_extract_load(spark, lines, store)
    return load.load_outcome(lines, store)


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.corrections_merge(_lines(spark, data_dir),
                                         landed.line_corrections(spark, data_dir))


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the lines, stored as the ``current_lines`` table."""
    merged = _merged(spark, data_dir).select(*corrections.MERGED_COLUMNS)
    return _store_one(spark, data_dir, "current_lines", merged)


def corrected_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category(line_star(_merged(spark, data_dir)))


def revenue_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_report_history(landed.order_lines(spark, data_dir), landed.line_corrections(spark, data_dir))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address periods, stored as the ``customer_addresses`` table."""
    return _store_one(spark, data_dir, "customer_addresses", history.customer_address_history(_lines(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_lines(spark, data_dir))


def repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, store it as the ``repurchase_model`` table, and score every customer with what is stored."""
    lines = _lines(spark, data_dir)
    model = _store_one(spark, data_dir, "repurchase_model", repurchase.fit(lines, SCORE_DATE))
    return repurchase.predict(lines, model, SCORE_DATE)


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.monthly_revenue_bridge(_lines(spark, data_dir), landed.line_corrections(spark, data_dir))


def extract_vs_landed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.extract_vs_landed(extract_staging(spark, data_dir), landed.landed_deliveries(spark, data_dir))


def combined_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines and accepted CSV deliveries into one star and return the joined sales lines."""
    store = store_for(spark, data_dir, "_combined")
    return load.combined_load(store, _lines(spark, data_dir), extract_staging(spark, data_dir))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load, then write the five load-time reports as CSV files."""
    store = store_for(spark, data_dir)
    load.warehouse_load(spark, landed.order_lines(spark, data_dir), store)
    return publish.report_export(spark, star.read_star(store), store.path("exports/load"))


def analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six analysis datasets (with their missing-value fills) as CSV files."""
    store = store_for(spark, data_dir)
    load.warehouse_load(spark, landed.order_lines(spark, data_dir), store)
    return publish.analysis_export(spark, star.read_star(store), store.path("exports/analysis"),
                                   AS_OF, START_YEAR)


def analytic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load, then publish the three analytic views."""
    store = store_for(spark, data_dir)
    load.warehouse_load(spark, landed.order_lines(spark, data_dir), store)
    publish.publish_views(store, AS_OF, START_YEAR)
    return publish.view_totals(spark).select("view_name", "row_count")


def corrected_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star and publish the views over it once, then load the corrected lines. Returns
    what another session reads from the views afterwards."""
    store = store_for(spark, data_dir, "_corrected")
    database = re.sub("[^a-z0-9]+", "_", os.path.basename(store.root).lower())
    raw = landed.order_lines(spark, data_dir)
    load.warehouse_load(spark, raw, store)
    publish.publish_views(store, AS_OF, START_YEAR, database)
    corrected = corrections.corrections_merge(_staging(raw), landed.line_corrections(spark, data_dir))
    load.load_star(store, corrected.select(*STAGING_COLUMNS))
    return publish.view_totals(spark.newSession(), database)


# Lines that landed before this instant form the first load; later lines the increment.
INCREMENT_CUTOFF = "2022-01-01 00:00:00"


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: lines landed before the cutoff; increment: lines at or after it.
    Returns the final customer dimension."""
    store = store_for(spark, data_dir, "_incremental")
    raw = landed.order_lines(spark, data_dir)
    validate_lines(raw)
    cutoff = F.lit(INCREMENT_CUTOFF).cast("timestamp_ntz")
    lines = _staging(raw.where(F.col("ingested_at") < cutoff))
    later = _staging(raw.where(F.col("ingested_at") >= cutoff))
    incremental.load_increment(store, lines, 0)
    incremental.load_increment(store, later, 1)
    return incremental.read_table(store, "dimcustomer").orderBy("customerkey")
