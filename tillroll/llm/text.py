"""Column expressions over raw text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text``, in order; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
