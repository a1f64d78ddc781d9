"""The staging table, stored as Parquet partitioned by load date.

Rows that a crawl appended also carry the page and row they were read from.  Readers of
the staging columns don't see these; crawls use them to recognise pages they have stored.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.warehouse import conform
from starforge.schema import STAGING_COLUMNS, STAGING_SCHEMA
from starforge.functions.dates import load_date

PARTITION = "loaddate"
CRAWLED_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("row_pos", T.IntegerType()), *STAGING_SCHEMA.fields])


def append_staging(df: DataFrame, path: str, schema: T.StructType = STAGING_SCHEMA) -> None:
    """Append staging rows, repeats kept, into ``loaddate`` partitions.

    Only new files are written (a NULL load time lands in Spark's default
    partition).  Files appear one by one when the job commits, so a stop can leave some
    of them: whoever repeats an append must look for the rows already there.
    """
    rows = conform(df, schema).withColumn(PARTITION, load_date("loaddatetime"))
    # Rebalance on the partition column: few files per day, and adaptive
    # execution splits a day too large for one task.
    rows.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(path)


def read_staging_store(spark: SparkSession, path: str, with_date: bool = True) -> DataFrame | None:
    """Staging rows from the store (with the ``loaddate`` partition column), or None if empty."""
    schema = T.StructType([*STAGING_SCHEMA.fields, T.StructField(PARTITION, T.DateType())])
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
    return df if with_date else df.select(*STAGING_COLUMNS)


def read_crawled_rows(spark: SparkSession, path: str, dates: Collection[date] | None = None) -> DataFrame | None:
    """Stored rows that came from crawled pages, with page id and row position, or None if empty.

    With ``dates`` only the partitions of these load dates are read.
    """
    schema = T.StructType([*CRAWLED_SCHEMA.fields, T.StructField(PARTITION, T.DateType())])
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
    if dates is not None:
        rows = rows.where(F.col(PARTITION).isin(list(dates)))
    return rows.where(F.col("page_id").isNotNull()).select(*CRAWLED_SCHEMA.fieldNames())
