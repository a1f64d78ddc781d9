"""Load dates and the calendar attributes the date dimension stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text form of a load timestamp; the fraction of a second is optional.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def load_date(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Calendar date of a load timestamp, as stored (naive local time, no zone shift).

    Text timestamps are parsed first; text that does not parse gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        col = F.try_to_timestamp(col, F.lit(TIMESTAMP_TEXT_FORMAT))
    return F.to_date(col)


def calendar_attributes(df: DataFrame, date_col: str = "loaddate") -> DataFrame:
    """Add day of month, English weekday and month names, quarter and year.

    ``date_format`` always formats names in English, whatever the JVM locale.
    """
    d = F.col(date_col)
    return df.withColumns(
        {
            "day": F.dayofmonth(d),
            "dayofweek": F.date_format(d, "EEEE"),
            "month": F.date_format(d, "MMMM"),
            "quarter": F.quarter(d),
            "year": F.year(d),
        }
    )
