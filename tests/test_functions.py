"""Column expressions: exact growth, amount and date parsing, RFM labels."""

from __future__ import annotations

import decimal
import itertools

from pyspark.sql import functions as F

from tillroll.functions.dates import try_parse_day_first
from tillroll.functions.labels import SEGMENT_ORDER, rfm_label
from tillroll.functions.money import growth_pct, try_parse_amount


def test_growth_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [("11951.40", "18066.96", "-33.85"), ("32339.32", "11951.40", "170.59"),
            ("100004999.99", "100000000.00", "0.00"), ("100005000.00", "100000000.00", "0.01"),
            ("0.00", "300.00", "-100.00"), ("100.00", "0.00", None), (None, "1.00", None)]
    df = spark.createDataFrame(rows, "cur string, prev string, want string")
    got = df.select(growth_pct(F.col("cur").cast("decimal(28,2)"),
                               F.col("prev").cast("decimal(28,2)")).alias("g"), "want").collect()
    for r in got:
        assert (r.g is None and r.want is None) or r.g == decimal.Decimal(r.want)


def test_amounts_round_half_away_from_zero_and_missing_tokens(spark):
    df = spark.createDataFrame([("100.005",), ("1.0049",), ("NA",), ("",), (None,), ("x1",),
                                ("-2.345",)], "s string")
    got = [r[0] for r in df.select(try_parse_amount("s")).collect()]
    assert got == [decimal.Decimal("100.01"), decimal.Decimal("1.00"), None, None, None, None,
                   decimal.Decimal("-2.35")]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("3/7/2021",), ("03/07/2021",), ("31/02/2021",), ("2021-07-03",),
                                ("",), (None,)], "d string")
    got = [str(r[0]) if r[0] else None for r in df.select(try_parse_day_first("d")).collect()]
    assert got == ["2021-07-03", "2021-07-03", None, None, None, None]


def test_all_64_score_triples_get_the_first_matching_label(spark):
    triples = list(itertools.product(range(1, 5), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = {(r.r, r.f, r.m): r.label for r in
           df.select("r", "f", "m", rfm_label(F.col("r"), F.col("f"), F.col("m")).alias("label")).collect()}

    def expected(r, f, m):
        if r >= 3 and f >= 3 and m >= 3:
            return SEGMENT_ORDER[0]
        if r >= 3 and f >= 2:
            return SEGMENT_ORDER[1]
        if r >= 3:
            return SEGMENT_ORDER[2]
        if f >= 3:
            return SEGMENT_ORDER[3]
        return SEGMENT_ORDER[4]

    assert all(got[t] == expected(*t) for t in triples)
    counts = {label: sum(1 for t in triples if got[t] == label) for label in SEGMENT_ORDER}
    assert counts == {"Champions": 8, "Loyal Customers": 16, "Potential Loyalists": 8,
                      "At Risk": 16, "Lost / Inactive": 16}
