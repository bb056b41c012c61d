"""Strict date parsing for the feeds' two text formats.

A value parses only when it has the exact shape of its format and is a real
calendar date; anything else becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feeds' date formats: sales dates as month/day/year (1/5/2016), every
# other date as ISO year-month-day (2016-01-05).
SALES_DATE_FORMAT = "M/d/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Shape each format must have before it is parsed.
DATE_SHAPES = {
    SALES_DATE_FORMAT: r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    ISO_DATE_FORMAT: r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Spanish month abbreviations used on chart axes, January first.
MONTH_LABELS = ("Ene", "Feb", "Mar", "Abr", "May", "Jun",
                "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")


def parse_date(c: str | Column, fmt: str) -> Column:
    """Parse text as a date in ``fmt``; bad shape or impossible date is null.

    An ISO date needs no format, and is several times faster to read without."""
    col = F.col(c) if isinstance(c, str) else c
    if fmt == ISO_DATE_FORMAT:
        return F.when(col.rlike(DATE_SHAPES[fmt]), col.try_cast("date"))
    return F.when(col.rlike(DATE_SHAPES[fmt]), F.try_to_date(col, fmt))


def year_bounds(year: int) -> tuple[str, str]:
    """Half-open ISO bounds of a calendar year, so filters reach the scan."""
    return f"{year}-01-01", f"{year + 1}-01-01"


def in_year(c: str | Column, year: int) -> Column:
    """True when a stored date column falls in ``year``.

    A half-open range, so Parquet row-group statistics can skip data.
    """
    col = F.col(c) if isinstance(c, str) else c
    start, end = year_bounds(year)
    return (col >= F.lit(start).cast("date")) & (col < F.lit(end).cast("date"))


def year_is(c: str | Column, year: int) -> Column:
    """True when a computed date falls in ``year``.

    For dates parsed from text the optimizer copies the parsing into every
    comparison that uses the date; one comparison parses once.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) == F.lit(year)


def month_label(month: str | Column) -> Column:
    """Month number 1-12 to its Spanish abbreviation."""
    col = F.col(month) if isinstance(month, str) else month
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_LABELS]), col.cast("int"))
