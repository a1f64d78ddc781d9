"""Small daily summaries from which questions about any span of dates are answered."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.staging import with_load_date

#: Logarithm of a summary's size: counts are right to within one per cent, about.
PRECISION = 14


def store_company_summaries(staging: DataFrame, path: str) -> None:
    """Store one summary of the stock codes seen on each load date that has none yet.

    A summary is a HyperLogLog sketch of a few kilobytes, however many rows the date has.
    Summaries stored before stay as they are.
    """
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull()))
    stored = read_company_summaries(staging.sparkSession, path)
    if stored is not None:
        rows = rows.join(F.broadcast(stored.select("loaddate")), "loaddate", "left_anti")  # a row for each date
    daily = rows.groupBy("loaddate").agg(F.hll_sketch_agg("stockcode", PRECISION).alias("companies"))
    daily.write.mode("append").partitionBy("loaddate").parquet(path)


def read_company_summaries(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored summaries (``loaddate``, ``companies``), or None if there are none."""
    try:
        return spark.read.schema("companies binary, loaddate date").parquet(path)
    except AnalysisException:
        return None


def distinct_companies_by_range(summaries: DataFrame) -> DataFrame:
    """How many companies were seen from each load date to each later one, both included.

    Summaries merge without the rows behind them: going on from a first date, each further
    date's summary is added to what was merged before.
    """
    dates = [row.loaddate for row in summaries.select("loaddate").orderBy("loaddate").collect()]  # the calendar's length
    starts = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda start: start <= F.col("loaddate"))
    spans = summaries.select(F.explode(starts).alias("from_date"), F.col("loaddate").alias("to_date"), "companies")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("companies").over(so_far))
    return spans.select("from_date", "to_date", merged.cast("double").alias("companies"))
