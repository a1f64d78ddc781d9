"""Operators over the staging table: cleaning, latest-load extracts, rejects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import load_date
from starforge.functions.measures import clean_measure
from starforge.schema import MEASURES

REJECT_NO_DATE = "no load date"


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select columns in the given order under new names (old name -> new name); others are dropped."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[F.col(old).alias(new) for old, new in pairs])


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where none of ``cols`` is NULL; empty strings and spaces are values."""
    return df.dropna(how="any", subset=list(cols))


def max_load_time(df: DataFrame, ts_col: str = "loaddatetime", alias: str = "max_loaddatetime") -> DataFrame:
    """One row with the latest load timestamp (NULL when there is none)."""
    return df.agg(F.max(ts_col).alias(alias))


def with_load_date(df: DataFrame, ts_col: str = "loaddatetime", date_col: str = "loaddate") -> DataFrame:
    """Add the calendar date of the load timestamp, unless the table already has it."""
    if date_col in df.columns:
        return df
    return df.withColumn(date_col, load_date(ts_col, df.schema[ts_col].dataType))


def latest_load(df: DataFrame, ts_col: str = "loaddatetime", date_col: str = "loaddate") -> DataFrame:
    """Rows whose load date is the latest one; NULL dates are never returned.

    The latest date is a scalar subquery, so on staging stored partitioned by
    ``date_col`` the filter prunes partitions instead of scanning all of them.
    """
    if date_col in df.columns:
        d = F.col(date_col)
    else:
        d = load_date(ts_col, df.schema[ts_col].dataType)
    latest = df.select(F.max(d)).scalar()
    return df.where(d == latest)


def join_latest_date(df: DataFrame, ts_col: str = "loaddatetime", alias: str = "max_date") -> DataFrame:
    """Left-join every row to the latest timestamp on equal calendar dates.

    All rows are kept; ``max_date`` is set on rows of the latest date and NULL on
    the others.  The right side is one aggregated row, so broadcasting it is free.
    """
    mx = df.agg(F.max(ts_col).alias(alias))
    cond = F.to_date(df[ts_col]) == F.to_date(mx[alias])
    return df.join(F.broadcast(mx), cond, "left")


def split_rejects(staging: DataFrame, ts_col: str = "loaddatetime") -> tuple[DataFrame, DataFrame]:
    """(rows with a load time, rows without one tagged with a reason)."""
    kept = staging.where(F.col(ts_col).isNotNull())
    rejects = staging.where(F.col(ts_col).isNull()).withColumn("reason", F.lit(REJECT_NO_DATE))
    return kept, rejects


def clean_staging(staging: DataFrame, ts_col: str = "loaddatetime", measures: Sequence[str] = MEASURES,
                  date_col: str = "loaddate") -> tuple[DataFrame, DataFrame]:
    """(cleaned rows, rejected rows).

    Cleaned rows have a load date, decimal measures (NULL when not a plain
    number) and every other text exactly as scraped.
    """
    kept, rejects = split_rejects(staging, ts_col)
    kept = with_load_date(kept, ts_col, date_col)
    kept = kept.withColumns({m: clean_measure(m) for m in measures})
    return kept, rejects
