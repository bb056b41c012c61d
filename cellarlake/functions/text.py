"""Text cleaning expressions.

Feeds arrive padded with spaces, tabs and no-break spaces, and use textual
placeholders for missing values. These helpers fix both without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as white space at the edges of a value: exactly the
# characters Python's str.isspace() accepts, in code point order.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# The same set as a regular-expression class, for collapsing inner runs.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{c:X}}}" for c in WHITESPACE_CODE_POINTS) + "]"
INNER_WHITESPACE = f"{WHITESPACE_CLASS}+"

# Text with a visible ASCII character at both ends, so without white space to
# strip. Nearly every value is, and this test costs a third of the trimming.
TRIMMED = r"(?s)\A[!-~](?:.*[!-~])?\z"

# Text that stands for a missing value in the feeds: the empty string and
# the placeholders NA, N/A, n/a, NULL, null, NaN, nan and None.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
# Text that says something: not only white space or one of those placeholders.
SOME_TEXT = (rf"(?s)\A{WHITESPACE_CLASS}*+(?!(?:{'|'.join(NULL_TOKENS)}){WHITESPACE_CLASS}*\z).")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITESPACE))


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space; inner spaces and case stay.

    A character-set trim, done only where there may be something to remove, so
    it stays cheap on the largest feeds.
    """
    col = _col(c)
    return F.when(col.rlike(TRIMMED), col).otherwise(_trimmed(col))


def clean_text(c: str | Column) -> Column:
    """Strip, then turn the empty string and null placeholders into null."""
    def known(text: Column) -> Column:
        return F.when(~text.isin(*NULL_TOKENS), text)
    col = _col(c)
    return F.when(col.rlike(TRIMMED), known(col)).otherwise(known(_trimmed(col)))


def is_some_text(c: str | Column) -> Column:
    """Whether ``clean_text`` leaves anything of a value."""
    return F.coalesce(_col(c).rlike(SOME_TEXT), F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    """Strip, and turn only the empty result into null."""
    col = _col(c)
    return F.when(col.rlike(TRIMMED), col).otherwise(F.nullif(_trimmed(col), F.lit("")))


def normalize_name(c: str | Column) -> Column:
    """Comparable form of a name: stripped, inner runs of white space made one
    space, without regard to case (``ß`` equals ``SS``)."""
    return F.lower(F.upper(F.regexp_replace(strip_text(c), INNER_WHITESPACE, " ")))
