"""Publishing the warehouse: CSV report files and named analytic views.

Reports are written as headed CSV files (one file each, rows in the report's order; the
reports are small aggregates). Row counts are observed while writing, not by a second pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import growth_pct_sql
from tillroll.plans import reports, rfm
from tillroll.plans.star import Star, read_star
from tillroll.sources.csv_export import write_csv
from tillroll.sources.store import TableStore

COUNT_SCHEMA = "report_name string, row_count bigint"


def _export(reports_by_name: dict[str, DataFrame], folder: str) -> list[tuple[str, int]]:
    counts = []
    for name, df in reports_by_name.items():
        obs = Observation(f"rows_{name}")
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return counts


def load_time_reports(star: Star) -> dict[str, DataFrame]:
    """The five reports of the load, in their published column layouts."""
    trend = reports.monthly_trend(star).select("year", "monthname", "monthofyear", "monthly_revenue")
    return {
        "report_revenue_by_category": reports.revenue_by_category(star, count_order_ids=True,
                                                                  with_profit=False),
        "report_monthly_trend": trend,
        "report_top_customers": reports.top_customers(star),
        "report_by_region": reports.revenue_by_region(star),
        "report_top_products": reports.top_products(star),
    }


def report_export(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the five load-time reports under ``folder``; return rows written per report."""
    return spark.createDataFrame(_export(load_time_reports(star), folder), COUNT_SCHEMA)


def _zero(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)


def analysis_datasets(star: Star, as_of: str, start_year: int) -> dict[str, DataFrame]:
    """The six analysis datasets with their missing-value fills."""
    category = reports.revenue_by_category(star, with_profit=False).select(
        "category", _zero("total_revenue"), _zero("total_orders"))
    trend = reports.monthly_trend(star).select(
        "year", "monthofyear", "monthname", _zero("monthly_revenue"), "period")
    region = reports.revenue_by_region(star).select("region", _zero("total_revenue"))
    mom = reports.mom_revenue(star, start_year).select(
        "year", "monthofyear", "monthname", _zero("revenue"), "prev_month_revenue",
        _zero("mom_growth_pct"))
    cumulative = reports.cumulative_revenue(star).select(
        "fulldate", _zero("daily_revenue"), _zero("cumulative_revenue"))
    return {
        "report_revenue_by_category": category,
        "report_monthly_trend": trend,
        "report_by_region": region,
        "report_mom_revenue": mom,
        "report_cumulative_revenue": cumulative,
        "report_rfm_segments": rfm.rfm_segments(star, as_of),
    }


def analysis_export(spark: SparkSession, star: Star, folder: str, as_of: str,
                    start_year: int) -> DataFrame:
    """Write the six analysis datasets under ``folder``; return rows written per dataset."""
    return spark.createDataFrame(_export(analysis_datasets(star, as_of, start_year), folder),
                                 COUNT_SCHEMA)


MOM_VIEW_SQL = """
WITH monthly AS (
    SELECT d.year, d.monthofyear, d.monthname, CAST(sum(f.totalsales) AS DECIMAL(28,2)) AS revenue
    FROM {factsales} f JOIN {dimdate} d ON f.datekey = d.datekey
    WHERE d.year >= {start_year}
    GROUP BY d.year, d.monthofyear, d.monthname
)
SELECT year, monthofyear, monthname, revenue,
       lag(revenue) OVER (ORDER BY year, monthofyear) AS prev_month_revenue
FROM monthly
"""

CUMULATIVE_VIEW_SQL = """
WITH daily AS (
    SELECT d.fulldate, CAST(sum(f.totalsales) AS DECIMAL(28,2)) AS daily_revenue
    FROM {factsales} f JOIN {dimdate} d ON f.datekey = d.datekey
    GROUP BY d.fulldate
)
SELECT fulldate, daily_revenue,
       CAST(sum(daily_revenue) OVER (ORDER BY fulldate
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM daily
"""


VIEWS = {"vw_mom_revenue": "revenue", "vw_cumulative_revenue": "daily_revenue", "vw_rfm_segments": "monetary"}


def publish_views(store: TableStore, as_of: str, start_year: int, database: str = "default") -> None:
    """Publish vw_mom_revenue, vw_cumulative_revenue and vw_rfm_segments in the catalog.

    The views outlast the session and look up the current tables in every query, so they follow each
    later load without being published again. The third reads stored customer scores, which
    loads renew from now on."""
    spark = store.spark
    store.overwrite(rfm.SCORES, rfm.stored_scores(read_star(store), as_of))
    tables = {name: store.current_sql(name) for name in ("factsales", "dimdate", rfm.SCORES)}
    growth = growth_pct_sql("revenue", "prev_month_revenue")
    bodies = {
        "vw_mom_revenue": f"SELECT *, {growth} AS mom_growth_pct FROM ({MOM_VIEW_SQL.format(start_year=int(start_year), **tables)})",
        "vw_cumulative_revenue": CUMULATIVE_VIEW_SQL.format(**tables),
        "vw_rfm_segments": f"SELECT {', '.join(rfm.SCORE_COLUMNS)} FROM {tables[rfm.SCORES]}"}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, body in bodies.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {body}")


def view_totals(spark: SparkSession, database: str = "default") -> DataFrame:
    """view_name, row_count and total (the sum of the view's amounts) of each published view."""
    rows = [spark.table(f"{database}.{view}").agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast("decimal(38,2)").alias("total"))
            .select(F.lit(view).alias("view_name"), "*") for view, amount in VIEWS.items()]
    return reduce(DataFrame.unionByName, rows)
