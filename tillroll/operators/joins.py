"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 null_safe: bool = True) -> DataFrame:
    """Equi-join on same-named ``keys`` (NULL matching NULL when ``null_safe``), keeping one
    copy of each key column. Still a hash or sort-merge join: Spark plans a null-safe
    equality as an equi-join."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [(F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}"))
            for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"_r_{k}" for k in keys])
