"""Numeric expressions: money types, plain-number tests, guarded ratios and
formatted amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and volumes inside the warehouse; wide enough for order totals.
MONEY = "decimal(18,5)"
# Money totals reported by queries.
TOTAL = "decimal(38,2)"

# A plain decimal number: digits with at most one decimal point.
PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: str | Column) -> Column:
    """True for text such as 750 or 1.75; false for null, 750ml or 1.75 L."""
    return F.coalesce(_col(c).rlike(PLAIN_NUMBER), F.lit(False))


def total(c: str | Column) -> Column:
    """Sum of a money column as a two-decimal total."""
    return F.sum(_col(c)).cast(TOTAL)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    num, den = _col(numerator).cast("double"), _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; 0 when the denominator is 0."""
    den = _col(denominator).cast("double")
    return F.when(den == 0, F.lit(0.0)).otherwise(_col(numerator).cast("double") / den)


def format_amount(c: str | Column) -> Column:
    """Text such as 1,234,567.50: rounded half up to cents, comma thousands."""
    return F.format_number(F.round(_col(c).cast(TOTAL), 2), 2)
