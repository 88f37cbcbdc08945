"""Versions of stored tables: readers and stopped loads leave whole tables behind, and appends repeat safely."""

from __future__ import annotations

import os

import pytest

from tests.test_warehouse import COLUMNS, ROWS
from tillroll.plans import load, publish
from tillroll.plans.star import STAR_TABLES
from tillroll.plans.staging import staging_lines
from tillroll.sources.store import TableStore


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, "warehouse"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reader_keeps_its_version(spark, store):
    store.overwrite("t", spark.range(3))
    before = store.read("t")
    store.overwrite("t", spark.range(5))
    assert before.count() == 3 and store.read("t").count() == 5
    assert len(store.superseded()) == 1


def test_stopped_load_changes_nothing(spark, store, monkeypatch):
    lines = staging_lines(spark.createDataFrame(ROWS, COLUMNS))
    load.load_star(store, lines)
    before = {t: _rows(store.read(t)) for t in STAR_TABLES}
    write = TableStore.write

    def stop(self, name, df):
        if name == "factsales":
            raise KeyboardInterrupt
        return write(self, name, df)

    monkeypatch.setattr(TableStore, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        load.load_star(store, lines.where("row_id < 3"))
    assert {t: _rows(store.read(t)) for t in STAR_TABLES} == before


def test_unfinished_commit_is_passed_over(spark, store):
    store.overwrite("t", spark.range(3))
    with open(os.path.join(store.root, "commits", f"{2:012d}.json"), "w") as file:
        file.write('{"commit": 2')
    assert store.read("t").count() == 3
    store.overwrite("t", spark.range(4))
    assert store.read("t").count() == 4


def test_append_matches_names_and_repeats_safely(spark, store):
    store.overwrite("t", spark.createDataFrame([("a", 1)], "name string, n int"))
    more = spark.createDataFrame([(2, "b")], "n int, name string")
    for _ in range(2):
        store.append("t", more, part="more")
        assert _rows(store.read("t")) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError):
        store.append("t", more.withColumnRenamed("n", "m"), part="other")


def test_views_follow_later_loads(spark, store):
    lines = staging_lines(spark.createDataFrame(ROWS, COLUMNS))
    load.load_star(store, lines)
    publish.publish_views(store, "2023-01-01", 2020, "views_test")
    first = {r.view_name: r for r in publish.view_totals(spark, "views_test").collect()}
    load.load_star(store, lines.where("row_id > 5"))
    second = {r.view_name: r for r in publish.view_totals(spark.newSession(), "views_test").collect()}
    assert set(first) == set(second) == set(publish.VIEWS)
    for rows, kept in ((first, lines), (second, lines.where("row_id > 5"))):
        total = kept.selectExpr("sum(sales)").first()[0]
        assert rows["vw_cumulative_revenue"].total == rows["vw_rfm_segments"].total == total
        assert rows["vw_cumulative_revenue"].row_count == kept.select("order_date").distinct().count()
    assert first["vw_rfm_segments"].total != second["vw_rfm_segments"].total
