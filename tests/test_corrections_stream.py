"""Buckets of the stored lines that a batch of corrections empties."""

from __future__ import annotations

from tests.test_warehouse import COLUMNS, ROWS
from tillroll.plans.staging import staging_lines
from tillroll.streaming import corrections_merge


def test_deleted_lines_stay_away(spark, scratch_dir):
    lines = staging_lines(spark.createDataFrame(ROWS, COLUMNS))
    tables = [f"{scratch_dir}/{t}" for t in ("lines", "state", "current")]
    corrections_merge.initialize(lines, *tables)
    ids = sorted({r.row_id for r in lines.collect()})
    # Made-up corrections: all lines but one are deleted, so that most buckets end up empty.
    batch = spark.createDataFrame([(i, i, "delete", None) for i in ids[1:]], "correction_id long, row_id long, op string, sales string"
                                  ).selectExpr("*", "TIMESTAMP_NTZ '2022-01-01 00:00:00' AS changed_at")
    for _ in range(2):
        corrections_merge.merge_batch(batch, *tables)
        assert {r.row_id for r in corrections_merge.read_current(spark, tables[2]).collect()} == {ids[0]}
