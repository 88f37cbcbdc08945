"""Distributed positions and tiles equal Spark's one-partition window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import dense_keys, with_tile


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 101, 1000])
def test_tiles_match_builtin_ntile(spark, n):
    rnd = random.Random(n)
    rows = [(i, rnd.randint(0, 5), rnd.choice(["a", "b", None])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v int, g string")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.tile for r in with_tile(df, order, 4, "tile").collect()}
    want = {r.id: r.tile for r in df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("tile")).collect()}
    assert got == want
    got_g = {r.id: r.tile for r in with_tile(df, order, 4, "tile", ["g"]).collect()}
    want_g = {r.id: r.tile for r in df.select(
        "id", F.ntile(4).over(Window.partitionBy("g").orderBy(*order)).alias("tile")).collect()}
    assert got_g == want_g


def test_dense_keys_follow_byte_order_with_null_last(spark):
    ids = ["b", "B", "a ", "a", None, "ä", "10", "9"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.k for r in dense_keys(df, "id", "k").collect()}
    ordered = sorted([i for i in ids if i is not None], key=lambda s: s.encode("utf-8")) + [None]
    assert got == {i: pos + 1 for pos, i in enumerate(ordered)}
