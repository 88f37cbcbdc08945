"""Exact money handling: amount text parsing, growth percentages and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction (no exponent, no spaces).
AMOUNT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Tokens that mean "no amount".
MISSING_TOKENS = ["", "NA"]

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_is_missing(text: str | Column) -> Column:
    t = _col(text)
    return t.isNull() | t.isin(*MISSING_TOKENS)


def amount_is_valid(text: str | Column) -> Column:
    """True when the text is missing, or a decimal number that the money type can hold."""
    t = _col(text)
    return amount_is_missing(t) | try_parse_amount(t).isNotNull()


def try_parse_amount(text: str | Column) -> Column:
    """decimal(18,2) rounded half away from zero; NULL when missing or not a number."""
    t = _col(text)
    exact = F.when(t.rlike(AMOUNT_PATTERN), t).try_cast("decimal(38,12)")
    return F.round(exact, 2).try_cast(MONEY)


def parse_amount(text: str | Column, what: str = "sales") -> Column:
    """Like try_parse_amount, but fails the running job on text that is no number or too large."""
    t = _col(text)
    return F.when(amount_is_missing(t), F.lit(None).cast(MONEY)).when(
        try_parse_amount(t).isNotNull(), try_parse_amount(t)).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), t)).cast(MONEY))


def growth_pct(cur: str | Column, prev: str | Column) -> Column:
    """(cur - prev) / prev x 100, exact, rounded half away from zero to 2 places.

    Worked in whole cents so no intermediate quotient is rounded: the result in hundredths of
    a percent is floor((|cur - prev| x 20000 + |prev|) / (2 |prev|)) with the sign restored,
    and the floor is taken exactly as (a - a mod b) / b. NULL when either value is NULL or
    prev is 0.
    """
    c, p = _col(cur), _col(prev)
    diff_cents = F.abs((c - p) * 100).cast("decimal(38,0)")
    prev_cents = F.abs(p * 100).cast("decimal(38,0)")
    a = (diff_cents * 20000 + prev_cents).cast("decimal(38,0)")
    b = (prev_cents * 2).cast("decimal(38,0)")
    hundredths = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(c < p, -hundredths).otherwise(hundredths)
    return F.when(p.isNull() | c.isNull() | (p == 0), F.lit(None).cast("decimal(38,2)")).otherwise(
        (signed / 100).cast("decimal(38,2)"))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as a double; NULL when either is NULL or whole is 0."""
    a, b = _col(part), _col(whole)
    return F.when(b.isNull() | (b == 0) | a.isNull(), F.lit(None).cast("double")).otherwise(
        a.cast("double") * 100.0 / b.cast("double"))


def growth_pct_sql(cur: str, prev: str) -> str:
    """SQL text of growth_pct for two column names, for use in SQL views."""
    diff_cents = f"CAST(abs(({cur} - {prev}) * 100) AS DECIMAL(38,0))"
    prev_cents = f"CAST(abs({prev} * 100) AS DECIMAL(38,0))"
    a = f"CAST({diff_cents} * 20000 + {prev_cents} AS DECIMAL(38,0))"
    b = f"CAST({prev_cents} * 2 AS DECIMAL(38,0))"
    hundredths = f"CAST(({a} - {a} % {b}) / {b} AS DECIMAL(38,0))"
    return (f"CASE WHEN {prev} IS NULL OR {cur} IS NULL OR {prev} = 0 THEN CAST(NULL AS DECIMAL(38,2)) "
            f"ELSE CAST((CASE WHEN {cur} < {prev} THEN -{hundredths} ELSE {hundredths} END) / 100 "
            f"AS DECIMAL(38,2)) END")
