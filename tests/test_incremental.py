"""Incremental load: stable keys, new members after the old ones, rerun-safe."""

from __future__ import annotations

import os

from tillroll.plans import incremental
from tillroll.plans.staging import staging_lines
from tillroll.sources.store import TableStore
from tests.test_warehouse import COLUMNS, ROWS


def _snapshot(store):
    return {n: sorted(map(tuple, incremental.read_table(store, n).collect()), key=str)
            for n in ("dimdate", "dimcustomer", "dimproduct", "factsales")}


def test_increment_keeps_keys_and_reruns_cleanly(spark, scratch_dir):
    lines = staging_lines(spark.createDataFrame(ROWS, COLUMNS))
    first, later = lines.where("row_id <= 5"), lines.where("row_id > 5")
    store = TableStore(spark, os.path.join(scratch_dir, "inc"))
    incremental.load_increment(store, first, 0)
    before = {r.customerid: r.customerkey for r in incremental.read_table(store, "dimcustomer").collect()}
    incremental.load_increment(store, later, 1)
    once = _snapshot(store)
    incremental.load_increment(store, later, 1)
    assert _snapshot(store) == once
    after = {r.customerid: r.customerkey for r in incremental.read_table(store, "dimcustomer").collect()}
    assert all(after[c] == k for c, k in before.items())
    assert after["C4"] == max(before.values()) + 1 and after["C5"] == max(before.values()) + 2
    assert len(once["factsales"]) == 10
    assert len({r[0] for r in once["factsales"]}) == 10
