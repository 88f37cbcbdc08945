"""Predictions of repurchases against what customers did later."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tillroll.plans import repurchase
from tillroll.plans.staging import staging_lines
from tillroll.sources import landed

DAY = date(2022, 7, 1)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_beats_the_true_average_by_a_tenth(spark, data_root, size):
    lines = staging_lines(landed.order_lines(spark, os.path.join(data_root, size)))
    model = repurchase.fit(lines, DAY)
    scores = {r.customer_id: r.buy_probability for r in repurchase.predict(lines, model, DAY).collect()}
    known = lines.where("customer_id IS NOT NULL").select("customer_id", "order_date").distinct().collect()
    assert set(scores) == {c for c, d in known if d < DAY}
    assert all(0 <= p <= 1 for p in scores.values())
    later = {c for c, d in known if DAY <= d <= date(2022, 12, 31)}
    mean = sum(c in later for c in scores) / len(scores)
    error = sum((p - (c in later)) ** 2 for c, p in scores.items()) / len(scores)
    assert error <= 0.9 * mean * (1 - mean)


def test_later_lines_teach_nothing(spark, sf001):
    lines = staging_lines(landed.order_lines(spark, sf001))
    whole, past = (repurchase.fit(df, DAY).collect() for df in (lines, lines.where("order_date < '2022-07-01'")))
    assert [r.weight for r in whole] == pytest.approx([r.weight for r in past], rel=1e-6, abs=1e-6)


def test_customers_without_an_earlier_outcome(spark):
    """Made-up lines: one new customer, one without an id, then none at all."""
    schema = "customer_id string, order_date date, sales decimal(18,2)"
    lines = spark.createDataFrame([("a", date(2022, 6, 30), None), (None, date(2022, 6, 1), None)], schema)
    (row,) = repurchase.predict(lines, repurchase.fit(lines, DAY), DAY).collect()
    assert row.customer_id == "a" and 0 <= row.buy_probability <= 1
    assert repurchase.predict(lines.limit(0), repurchase.fit(lines.limit(0), DAY), DAY).count() == 0
