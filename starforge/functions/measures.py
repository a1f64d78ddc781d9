"""Turning scraped measure texts into decimals.

A measure is kept only when its trimmed text is a plain decimal number: an
optional sign, digits, and optionally a point followed by digits.  Thousands
commas, percent signs, dashes, letters and numbers that do not fit the target
decimal become NULL (never NaN).  Cleaning happens before de-duplication, so
``2.5`` and ``2.50`` are the same observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.schema import MEASURE_TYPE

# An optional sign, ASCII digits, and an optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from measure texts: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_plain_decimal(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL text."""
    return trim_space(c).rlike(PLAIN_DECIMAL)


def clean_measure(c: str | Column, dtype=MEASURE_TYPE) -> Column:
    """Decimal value of a measure text, or NULL when it is not a plain number in range."""
    trimmed = trim_space(c)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(dtype)).cast(dtype)


def coerce_numeric(df: DataFrame, cols, dtype=MEASURE_TYPE) -> DataFrame:
    """Replace each text column in ``cols`` with its cleaned decimal value."""
    return df.withColumns({c: clean_measure(c, dtype) for c in cols})
