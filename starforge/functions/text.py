"""Text functions that turn a listing row's raw texts into staging fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where the listing site keeps the compliance flag images; the flag is the file name.
IMAGE_PREFIX = "https://listing.example/images/"
IMAGE_SUFFIX = ".png"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_ticker(c: str | Column) -> tuple[Column, Column]:
    """Split link text once at its first space: (short name, rest or NULL)."""
    parts = F.split(_col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def strip_code(c: str | Column) -> Column:
    """Remove every ``(`` and ``)`` from both ends of a code; inner text stays."""
    return F.btrim(_col(c), F.lit("()"))


def flag_from_url(c: str | Column, prefix: str = IMAGE_PREFIX, suffix: str = IMAGE_SUFFIX) -> Column:
    """Shortest non-empty text between ``prefix`` and the next ``suffix``, else NULL.

    The prefix may occur anywhere in the URL; both are matched literally (Java ``\\Q...\\E`` quoting).
    """
    pattern = rf"\Q{prefix}\E(.+?)\Q{suffix}\E"
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit(""))
