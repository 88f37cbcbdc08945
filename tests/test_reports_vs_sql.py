"""Every report with reference SQL matches DuckDB on the smallest landing area."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tillroll import jobs
from tillroll.plans.reference_sql import available, reference_sql


def _duck(folder):
    con = duckdb.connect()
    for t in ["order_lines", "line_corrections", "extract_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, data_root):
    """The smallest landing area, and a copy of it with NULLs, repeated rows and keys."""
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} not present")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, landing, name):
    folder, duck = landing
    expected = duck.execute(reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert len(got) == len(expected)
    assert_same_rows(got, expected)
