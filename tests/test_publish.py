"""CSV exports round-trip exactly; views and the CSV load report consistent counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import publish
from tillroll.plans.star import read_star
from tillroll.sources.csv_export import CSV_OPTIONS


def _read_back(spark, path, schema):
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def test_report_files_round_trip_in_order(spark, sf001):
    counts = {r.report_name: r.row_count for r in jobs.report_export(spark, sf001).collect()}
    store = jobs.store_for(spark, sf001)
    expected = publish.load_time_reports(read_star(store))
    assert set(counts) == set(expected)
    for name, df in expected.items():
        want = [tuple(r) for r in df.collect()]
        got = [tuple(r) for r in _read_back(spark, store.path(f"exports/load/{name}"), df.schema).collect()]
        assert got == want, name
        assert counts[name] == len(want)


def test_analysis_files_have_fills(spark, sf001):
    counts = {r.report_name: r.row_count for r in jobs.analysis_export(spark, sf001).collect()}
    assert counts["report_rfm_segments"] == jobs.rfm_metrics(spark, sf001).count()
    store = jobs.store_for(spark, sf001)
    mom = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(
        store.path("exports/analysis/report_mom_revenue"))
    assert mom.where(F.col("mom_growth_pct").isNull() | (F.col("mom_growth_pct") == "")).count() == 0
    assert mom.where(F.col("prev_month_revenue").isNull()).count() == 1


def test_views_follow_the_stored_star(spark, sf001):
    views = {r.view_name: r.row_count for r in jobs.analytic_views(spark, sf001).collect()}
    assert views["vw_mom_revenue"] == jobs.mom_revenue_from_year(spark, sf001).count()
    assert views["vw_cumulative_revenue"] == jobs.cumulative_revenue(spark, sf001).count()
    got = {tuple(r) for r in spark.table("default.vw_mom_revenue").collect()}
    want = {tuple(r) for r in jobs.mom_revenue_from_year(spark, sf001).collect()}
    assert got == want


def test_csv_load_counts(spark, sf001):
    audit = {r.table_name: r.row_count for r in jobs.csv_extract_load(spark, sf001).collect()}
    staged = jobs.extract_staging(spark, sf001).count()
    assert audit["staging"] == audit["factsales"] == staged
    assert audit["rejected_files"] == jobs.extract_validation(spark, sf001).select("file_name").distinct().count()
