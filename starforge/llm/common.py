"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_path

#: Rows of fixed-width columns that may be sent to every executor: about 30 MB.
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Rows reach Python in batches of this many bytes, so that long texts don't fill its memory.
BATCH_BYTES = 4_000_000


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs that run inside; the earlier ones return afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once under the shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, and read only the
    columns they need.  ``options`` are those of the Parquet writer.
    """
    path = scratch_path(df.sparkSession, label)
    with settings(df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
        df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes that the column of varying width may add to that.
BROADCAST_BYTES = 32_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS, varying: Column | None = None) -> DataFrame:
    """Mark a stored table for broadcasting when its size is within bounds.

    Meant for tables of a few fixed-width columns, where ``rows`` bounds the size, and of
    one more, whose bytes ``varying`` tells for each row.  Larger tables are joined by shuffling,
    with the same result.
    """
    count, size = table.agg(F.count("*"), F.sum(F.lit(0) if varying is None else varying)).first()
    return F.broadcast(table) if count <= rows and (size or 0) <= BROADCAST_BYTES else table


def join_classes(rows: DataFrame, classes: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join every row with its class; ``classes`` has one row for each value of ``keys``.

    ``size`` counts the rows of a class.  A class with over half a per cent of all rows would
    fill one task of a shuffle.  There are fewer than 200 of them, so they are broadcast and
    only the other rows are shuffled.
    """
    total = classes.agg(F.sum(size)).first()[0] or 0
    hot = classes.filter(F.col(size) * 200 > total)
    if total < BROADCAST_ROWS or hot.isEmpty():
        return rows.join(classes, keys)
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(rest.join(classes, keys))


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """``names`` with as many leading underscores as it takes to differ from all columns of ``table``."""
    taken = {column.lower() for column in table.columns}
    while any(name.lower() in taken for name in names):
        names = tuple(f"_{name}" for name in names)
    return list(names)


def text_hash(text: str) -> Column:
    """Tells apart rows that share a ``doc_id`` but not their text."""
    return F.xxhash64(F.col(text))
