"""RFM segment labels as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels in the order their rules are tried (also the report order).
SEGMENT_ORDER = ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk",
                 "Lost / Inactive"]


def rfm_label(r: Column, f: Column, m: Column) -> Column:
    """First matching rule on (r, f, m), where high scores are read as good.

    r>=3, f>=3, m>=3: Champions; r>=3, f>=2: Loyal Customers; r>=3: Potential Loyalists;
    f>=3: At Risk; otherwise Lost / Inactive.
    """
    return (F.when((r >= 3) & (f >= 3) & (m >= 3), F.lit(SEGMENT_ORDER[0]))
            .when((r >= 3) & (f >= 2), F.lit(SEGMENT_ORDER[1]))
            .when(r >= 3, F.lit(SEGMENT_ORDER[2]))
            .when(f >= 3, F.lit(SEGMENT_ORDER[3]))
            .otherwise(F.lit(SEGMENT_ORDER[4])))


def segment_position(label: str | Column) -> Column:
    """1-based position of a label in SEGMENT_ORDER, for sorting."""
    c = F.col(label) if isinstance(label, str) else label
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), c)
