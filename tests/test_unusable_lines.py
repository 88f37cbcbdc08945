"""Lines that cannot be used fail every job, and odd corrections and loads are handled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import parse_amount
from tillroll.plans.corrections import normalized_corrections
from tillroll.plans.staging import staging_lines
from tillroll.sources.landed import order_lines


def test_bad_date_fails_a_job_that_ignores_dates(spark, sf001):
    lines = order_lines(spark, sf001).limit(5).withColumn("order_date", F.lit("31/02/2021"))
    with pytest.raises(Exception, match="order_date|date"):
        staging_lines(lines).select("customer_id").collect()


def test_too_large_amount_fails(spark):
    rows = spark.createDataFrame([("12345678901234567.00",)], ["sales"])
    with pytest.raises(Exception, match="invalid sales"):
        rows.select(parse_amount("sales")).collect()


def test_operation_is_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([(1, 1, "\tDelete \n", None, None)],
                                 "correction_id long, row_id long, op string, sales string, changed_at timestamp")
    assert normalized_corrections(rows).first()["op"] == "delete"
