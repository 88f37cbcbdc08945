"""tillroll: a retail sales warehouse and its analytics, written as Spark DataFrame jobs.

The package turns landed order lines (or raw CSV deliveries) into a star schema of date,
customer and product dimensions around a sales fact, and computes the reports a retail
analytics team reads from it: revenue by category, region and month, top customers and
products, growth and running totals, RFM customer segments and per-series forecasts.

Layout:
    functions/  column expressions (date parsing and calendar parts, money, labels, headers)
    operators/  reusable distributed building blocks (keep-first, global ranks and tiles,
                top-k, gap-free series, trend fitting)
    sources/    readers and writers (landed tables, CSV deliveries, stored tables, CSV export)
    plans/      the warehouse jobs and reports themselves
    streaming/  Structured Streaming versions of the ingest, fact append and merge jobs
    jobs.py     one entry point per named job, each taking (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
