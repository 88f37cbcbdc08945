"""Reading, loading and reconciling real CSV files."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import jobs


def test_combined_load(spark, sf001):
    for _ in range(2):  # the second run adds nothing
        rows = jobs.combined_source_load(spark, sf001)
        sources = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}
        assert sources == {"landed": jobs.staging_lines(spark, sf001).count(), "delivery": jobs.extract_staging(spark, sf001).count()}
    # Members keep what their first landed line says.
    first = {r.customerid: r.customername for r in jobs.dim_customer(spark, sf001).collect()}
    got = rows.select("customerid", "customername").distinct().collect()
    assert all(first.get(r.customerid, r.customername) == r.customername for r in got)
    assert len(got) == len({r.customerid for r in got})
