"""Null-safe natural-key lookups and size-checked broadcasts.

Natural keys compare exactly, with NULL equal to NULL (a missing market is a
member of its own), so every lookup and anti-join uses ``eqNullSafe``.  Spark
plans ``<=>`` conditions as ordinary equi-joins (hash or sort-merge).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_ROWS = 2_000_000


def null_safe_on(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                 right_cols: Sequence[str] | None = None) -> Column:
    """AND of ``left[a] <=> right[b]`` over the column pairs."""
    right_cols = left_cols if right_cols is None else right_cols
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in zip(left_cols, right_cols)])


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The row count is checked (or given by the caller, who counted it); larger
    inputs are left to a shuffle join.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def _prefixed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def lookup_keys(df: DataFrame, dim: DataFrame, on: Sequence[str], key: str, *,
                key_alias: str | None = None, dim_on: Sequence[str] | None = None,
                broadcast_rows: int | None = None, how: str = "left") -> DataFrame:
    """Attach ``dim[key]`` to each row of ``df`` whose ``on`` values equal the dimension's.

    NULL matches NULL.  A value with no member gives a NULL key (left join);
    a value held by several members gives one row per member.
    """
    dim_on = list(on) if dim_on is None else list(dim_on)
    right = _prefixed(dim, [*dim_on, key], "__d_")
    right = bounded_broadcast(right, known_rows=broadcast_rows)
    cond = reduce(lambda a, b: a & b, [df[a].eqNullSafe(right["__d_" + b]) for a, b in zip(on, dim_on)])
    out = df.join(right, cond, how).withColumnRenamed("__d_" + key, key_alias or key)
    return out.drop(*["__d_" + c for c in dim_on])


def anti_join_null_safe(df: DataFrame, other: DataFrame, cols: Sequence[str],
                        other_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal no row of ``other`` (NULL equal to NULL)."""
    other_cols = list(cols) if other_cols is None else list(other_cols)
    right = _prefixed(other, other_cols, "__o_")
    cond = reduce(lambda a, b: a & b, [df[a].eqNullSafe(right["__o_" + b]) for a, b in zip(cols, other_cols)])
    return df.join(right, cond, "left_anti")


def semi_join_null_safe(df: DataFrame, other: DataFrame, cols: Sequence[str],
                        other_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal some row of ``other`` (NULL equal to NULL)."""
    other_cols = list(cols) if other_cols is None else list(other_cols)
    right = _prefixed(other, other_cols, "__o_")
    cond = reduce(lambda a, b: a & b, [df[a].eqNullSafe(right["__o_" + b]) for a, b in zip(cols, other_cols)])
    return df.join(right, cond, "left_semi")
