"""Headed CSV export of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV dialect of every export: comma separated, quotes doubled inside quoted fields, NULL as
# an empty field, values written exactly as they are (no whitespace trimming).
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "",
    "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV under ``path`` (replacing it).

    A report is written as one file in its row order (``single_file``); reports are small
    aggregates. Large outputs should pass ``single_file=False`` to write in parallel."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
