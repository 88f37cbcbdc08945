"""What reports read: plans that must not grow joins or scans they do not need."""

from __future__ import annotations

import os

import pytest

from tillroll import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_trend", "cumulative_revenue", "quarterly_revenue", "revenue_by_category",
                                  "revenue_by_region", "top_customers", "top_products"])
def test_one_scan_and_no_join(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "Join" not in text and text.count("Relation [") == 1, text
