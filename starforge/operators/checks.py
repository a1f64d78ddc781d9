"""Integrity checks that stand in for the warehouse's declared constraints.

Each check returns the violations as rows, so an empty result means the tables
may be published.  Keys: repeated or NULL primary keys.  Not-null: NULL counts
of required columns.  Foreign keys: non-NULL fact keys with no dimension member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast
from starforge.schema import MARKET_WATCH, StarSchema

REPORT_COLUMNS = ("kind", "table_name", "column_name", "value", "n")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, n) for each key value that is NULL or repeated.

    Rows repeated whole count each time.  Partial aggregation keeps the shuffle
    to one row per key value and task, even for a hot key.
    """
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("key_value").isNull() | (F.col("n") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("long"), "n")
    )


def check_primary_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Violations of every table's key; ``tables`` maps name to (DataFrame, key)."""
    return _union([check_primary_key(df, key, name) for name, (df, key) in tables.items()])


def check_not_null(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, column_name, n): NULL count of each required column, zeros included.

    One aggregation per table counts all its columns in a single pass.
    """
    frames = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))])
        frames.append(
            counts.select(stack.alias("column_name", "n"))
            .select(F.lit(name).alias("table_name"), "column_name", F.col("n").cast("long"))
        )
    return _union(frames)


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH,
                       dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """(id, column_name, key_value) for each non-NULL fact key with no dimension row.

    Each dimension is checked on its own and broadcast when its row count is bounded, so one
    large dimension does not make the keys of the others shuffle.
    """
    frames = []
    for d in star.dimensions:
        members = dims[d.table].select(F.col(d.key).cast("long").alias("key_value"))
        members = bounded_broadcast(members, known_rows=None if dim_rows is None else dim_rows.get(d.table))
        keys = fact.where(F.col(d.fact_key).isNotNull()).select(
            F.col(star.fact_id).alias("id"), F.lit(d.fact_key).alias("column_name"), F.col(d.fact_key).cast("long").alias("key_value")
        )
        frames.append(keys.join(members, "key_value", "left_anti").select("id", "column_name", "key_value"))
    return _union(frames)


def warehouse_key_tables(tables: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH
                         ) -> dict[str, tuple[DataFrame, str]]:
    out = {d.table: (tables[d.table], d.key) for d in star.dimensions}
    out[star.fact] = (tables[star.fact], star.fact_id)
    return out


def warehouse_not_null_tables(tables: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH
                              ) -> dict[str, tuple[DataFrame, Sequence[str]]]:
    return {d.table: (tables[d.table], d.not_null) for d in star.dimensions if d.not_null}


def integrity_report(tables: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH,
                     fact: DataFrame | None = None, dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """All violations as (kind, table_name, column_name, value, n); empty means publishable.

    ``fact`` may restrict the fact-side checks to some fact rows (the rows a
    refresh adds to an already checked version).  Keys of all six tables are
    counted in one aggregation.
    """
    fact = tables[star.fact] if fact is None else fact
    key_tables = warehouse_key_tables(tables, star)
    key_tables[star.fact] = (fact, star.fact_id)
    keys = _union([
        df.select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                  F.col(key).cast("long").alias("key_value"))
        for name, (df, key) in key_tables.items()
    ])
    pk = (
        keys.groupBy("table_name", "column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("key_value").isNull() | (F.col("n") > 1))
        .select(F.lit("pk").alias("kind"), "table_name", "column_name",
                F.col("key_value").cast("string").alias("value"), "n")
    )
    nn = check_not_null(warehouse_not_null_tables(tables, star)).where(F.col("n") > 0).select(
        F.lit("not_null").alias("kind"), "table_name", "column_name", F.lit(None).cast("string").alias("value"), "n"
    )
    fk = (
        check_foreign_keys(fact, tables, star, dim_rows)
        .groupBy("column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit("fk").alias("kind"), F.lit(star.fact).alias("table_name"), "column_name",
            F.col("key_value").cast("string").alias("value"), "n",
        )
    )
    return pk.unionByName(nn).unionByName(fk)


class IntegrityError(RuntimeError):
    """Raised when a version fails its checks; nothing is published."""
