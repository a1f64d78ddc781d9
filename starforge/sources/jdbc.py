"""Relational databases over JDBC: parallel scans, batched appends, ordered reloads.

Staging and the warehouse may live in different databases; each call takes its
own URL and connection properties (user, password, driver).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge.schema import MARKET_WATCH, StarSchema
from starforge.sources.store import WarehouseStore

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    return spark.read.format("jdbc").option("url", url).options(**(properties or {}))


def id_bounds(spark: SparkSession, url: str, source: str, column: str,
              properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """(min, max) of ``column`` in ``source`` (a table or a parenthesized query), computed by the database."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source} bounds_src"
    row = _reader(spark, url, properties).option("query", query).load().first()
    return row[0], row[1]


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, *, query: str | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              lower: int | None = None, upper: int | None = None,
              properties: Mapping[str, str] | None = None, fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Read a table, or the result of ``query``, split into ``num_partitions`` ranges of a numeric column.

    Ranges only decide which task reads which rows: every row is read exactly
    once, including rows outside the bounds.  Bounds default to the column's
    minimum and maximum.  Filters and column selections on the result are
    pushed into the database's SQL.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query})"
    reader = _reader(spark, url, properties).option("fetchsize", fetch_size).option("dbtable", f"{source} src"
                                                                                    if query else source)
    if partition_column is None:
        return reader.load()
    if lower is None or upper is None:
        lo, hi = id_bounds(spark, url, source, partition_column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None or upper <= lower:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", int(lower))
        .option("upperBound", int(upper) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def bulk_insert(df: DataFrame, url: str, table: str, *, batch_size: int = DEFAULT_BATCH_SIZE,
                properties: Mapping[str, str] | None = None, atomic: bool = False,
                num_partitions: int | None = None) -> None:
    """Append ``df`` to an existing table, columns matched by name, in batched INSERTs.

    Any failed batch fails the Spark job, and the error is raised to the caller.
    Each task commits its own rows; with ``atomic`` the rows are written by one
    task in one transaction, so a failure leaves the table unchanged.
    """
    out = df.coalesce(1) if atomic else (df.repartition(num_partitions) if num_partitions else df)
    (out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())


def replace_tables(tables: Mapping[str, DataFrame], url: str, order: Sequence[str], *,
                   properties: Mapping[str, str] | None = None, batch_size: int = DEFAULT_BATCH_SIZE,
                   cascade: bool = True) -> None:
    """Empty and reload tables in ``order`` (referenced tables first).

    Each table is truncated (with CASCADE, which also empties tables that
    reference it, such as the fact) and reloaded.  A failure raises and stops
    the reload; the source version stays intact in the store, so it can be
    exported again.
    """
    for name in order:
        (tables[name].write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", name)
         .option("truncate", "true").option("cascadeTruncate", str(cascade).lower())
         .option("batchsize", batch_size).options(**(properties or {})).save())


def export_version(store: WarehouseStore, url: str, *, version: dict | None = None,
                   properties: Mapping[str, str] | None = None, star: StarSchema | None = None) -> dict:
    """Reload the database tables from a complete, checked version of the store."""
    star = star or store.star or MARKET_WATCH
    version = store.latest() if version is None else version
    if version is None or not version["checked"]:
        raise ValueError("only a complete, checked version is exported")
    tables = store.read(version).tables
    replace_tables(tables, url, star.load_order, properties=properties)
    return version
