"""First-seen de-duplication and gap-free surrogate keys.

Keys are numbered in a total order given by columns (normally the smallest
staging id that carried a value), so the numbering never depends on how the
input is partitioned or in which order tasks run.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  ``assign_keys`` instead splits the order into buckets at approximate
quantiles of one order column, numbers rows within each bucket in parallel and
adds the count of all rows in earlier buckets.  There is one bucket
per ``rows_per_bucket`` rows, so the per-bucket count table stays far smaller than
the input and its tasks keep their size as the input grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.joins import bounded_broadcast

ROWS_PER_BUCKET = 1_000_000
_ORDER = "__order_number"
_BUCKET = "__order_bucket"
_OFFSET = "__bucket_offset"


def distinct_keep_first(df: DataFrame, cols: Sequence[str], order_col: str = "id",
                        alias: str = "first_id") -> DataFrame:
    """DISTINCT over ``cols`` (NULL is a value) that keeps the smallest ``order_col``."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(alias))


def first_seen_in_period(df: DataFrame, cols: Sequence[str], period: Column | None, order_col: str = "id",
                         period_alias: str = "first_period", alias: str = "first_id") -> DataFrame:
    """DISTINCT over ``cols`` keeping the first period a value appears in and its
    smallest ``order_col`` within that period (a lexicographic minimum).

    Both steps are hash aggregations with partial (map-side) aggregation: the
    smallest id per value and period, then the earliest period per value and
    the id that goes with it.  ``period=None`` means a single period, 0.
    """
    if period is None:
        return df.groupBy(*cols).agg(F.lit(0).alias(period_alias), F.min(order_col).alias(alias))
    per_period = df.groupBy(*cols, period.alias("__p")).agg(F.min(order_col).alias("__o"))
    return per_period.groupBy(*cols).agg(
        F.min("__p").alias(period_alias), F.min_by("__o", "__p").alias(alias)
    )


def union_by_name(existing: DataFrame, incoming: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL matched by column name, existing rows first in plan order."""
    if cols is not None:
        existing, incoming = existing.select(*cols), incoming.select(*cols)
    return existing.unionByName(incoming)


def _order_number(df: DataFrame, col: str) -> Column:
    """A double that never decreases when ``col`` increases (NULLs first)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.TimestampNTZType):
        num = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    elif isinstance(dtype, T.TimestampType):
        num = F.unix_micros(c)
    elif isinstance(dtype, T.DateType):
        num = F.unix_date(c)
    elif isinstance(dtype, T.NumericType):
        num = c
    else:
        raise TypeError(f"cannot bucket on column {col} of type {dtype.simpleString()}")
    return F.coalesce(num.cast("double"), F.lit(float("-inf")))


def prefix_aggregate(
    df: DataFrame,
    order_cols: Sequence[str],
    value: Column,
    how: str,
    out_col: str,
    *,
    groups: Sequence[str] = (),
    known_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the ``how`` ('sum', 'max' or 'min') of ``value`` over all
    rows strictly before each row in the order of ``groups`` then ``order_cols``.

    NULL when there is no earlier row (or only NULL values).  ``groups`` are
    leading order columns with few distinct values; the first of
    ``order_cols`` must be numeric, a date or a timestamp.  Large inputs are
    split at approximate quantiles of that column: each bucket is processed
    in its own task, and a table of per-bucket totals carries what came before
    each bucket.  NULL is a group like any other.
    """
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    combine = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
               "max": F.greatest, "min": F.least}[how]
    order = [F.col(c) for c in (*groups, *order_cols)]
    # A cheap count first (unless the caller counted): most inputs (new
    # dimension members, daily batches) are small enough for one task.
    n = known_rows if known_rows is not None else df.count()

    if n <= rows_per_bucket:
        # The count above bounds this single-task window.
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, agg(value).over(w))

    num = _order_number(df, order_cols[0])
    buckets = math.ceil(n / rows_per_bucket)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(num, probs, max(10_000, 10 * buckets))).first()[0]
    splits = [float("-inf"), *sorted({c for c in cuts if math.isfinite(c)}), float("inf")]
    bucketed = df.withColumn(_ORDER, num).withColumn("__value", value)
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol=_ORDER, outputCol=_BUCKET).transform(bucketed)
    else:
        bucketed = bucketed.withColumn(_BUCKET, F.lit(0.0))
    bucket_key = [*groups, _BUCKET]
    totals = bucketed.groupBy(*bucket_key).agg(agg("__value").alias("__total"))
    # One row per bucket and group value: small enough for one task.
    before_bucket = totals.select(
        *(F.col(c).alias(f"__before_{c}") for c in bucket_key),
        agg("__total").over(Window.orderBy(*bucket_key).rowsBetween(Window.unboundedPreceding, -1)).alias(_OFFSET),
    )
    w = Window.partitionBy(*bucket_key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__before_{c}")) for c in bucket_key))
    out = bucketed.join(bounded_broadcast(before_bucket), same).withColumn("__within", agg("__value").over(w))
    result = combine(F.col(_OFFSET), F.col("__within"))
    if how == "sum":
        result = F.when(F.col(_OFFSET).isNull() & F.col("__within").isNull(), F.lit(None)).otherwise(result)
    return out.withColumn(out_col, result).drop(
        _ORDER, _BUCKET, _OFFSET, "__value", "__within", *(f"__before_{c}" for c in bucket_key)
    )


def assign_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    key_col: str,
    start: int = 0,
    *,
    groups: Sequence[str] = (),
    weight: str | None = None,
    known_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Number rows gap-free in the order of ``groups`` then ``order_cols``, from ``start``.

    ``order_cols`` (with ``groups``) must order the rows totally.  With
    ``weight``, a row takes that many numbers and gets the first of them.  A
    caller that already counted the rows passes ``known_rows``.  Expensive
    inputs should be persisted or checkpointed first: one pass counts the rows
    (and, for large inputs, finds the quantiles), the next numbers them.
    """
    step = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    out = prefix_aggregate(df, order_cols, step, "sum", "__before", groups=groups, known_rows=known_rows,
                           rows_per_bucket=rows_per_bucket)
    key = F.lit(start).cast("long") + F.coalesce(F.col("__before"), F.lit(0).cast("long"))
    return out.withColumn(key_col, key).drop("__before")


def next_key(df: DataFrame, key_col: str) -> int:
    """The first free key after the largest one in ``df`` (0 when it is empty)."""
    top = df.agg(F.max(key_col)).first()[0]
    return 0 if top is None else int(top) + 1

