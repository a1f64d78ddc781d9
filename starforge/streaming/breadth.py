"""Daily counts of rising and falling stocks, kept current from a staging stream.

Each micro-batch is reduced to one close per stock code and date, and only the stocks it
touches are looked at again: the batch adds to every date by how much its counts change.
Reading the counts sums these changes and never goes back to the prices.  Late rows need
no watermark, since a close of any age corrects its own date and the stock's next one.

All of it lies in one folder, with the stream's progress.  A micro-batch that runs again after
a failure appends the same closes and changes once more; both are read so that repeats don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.measures import clean_measure
from starforge.operators.joins import bounded_broadcast
from starforge.operators.staging import with_load_date
from starforge.schema import STAGING_SCHEMA
from starforge.session import checkpoint_root

COUNTS = ("rising", "falling", "unchanged", "first_seen")
_CLOSE = "struct<loaddatetime:timestamp_ntz,id:bigint,price:decimal(18,6)>"
_CLOSES_SCHEMA = f"stockcode string, loaddate date, close {_CLOSE}, batch long"
_CHANGES_SCHEMA = f"batch long, loaddate date, {', '.join(f'{c} long' for c in COUNTS)}"


def _counted(price: Column, history: Window) -> dict[str, Column]:
    """1 in the count that a close belongs to, 0 in the others; 0 in all without a close."""
    earlier = F.last(price, ignorenulls=True).over(history)
    kinds = dict(zip(COUNTS, (price > earlier, price < earlier, price == earlier, price.isNotNull() & earlier.isNull())))
    return {name: F.coalesce(kind, F.lit(False)).cast("long") for name, kind in kinds.items()}


def add_batch(rows: DataFrame, batch: int, path: str) -> None:
    """Add one micro-batch of staging rows to the closes and the counts under ``path``."""
    spark = rows.sparkSession
    rows = with_load_date(rows.where(F.col("loaddatetime").isNotNull())).withColumn("price", clean_measure("lastprice"))
    close = F.max(F.struct("loaddatetime", "id", "price")).cast(_CLOSE).alias("close")
    closes = rows.where(F.col("price").isNotNull()).groupBy("stockcode", "loaddate").agg(close)
    closes.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{path}/closes")

    stored = spark.read.schema(_CLOSES_SCHEMA).parquet(f"{path}/closes").where(F.col("batch") <= batch)
    touched = bounded_broadcast(stored.where(F.col("batch") == batch).select(F.col("stockcode").alias("touched")).distinct())
    both = stored.join(touched, F.col("stockcode").eqNullSafe(F.col("touched")), "left_semi").groupBy("stockcode", "loaddate").agg(
        F.max("close")["price"].alias("now"), F.max(F.when(F.col("batch") < batch, F.col("close")))["price"].alias("before")
    )
    history = Window.partitionBy("stockcode").orderBy("loaddate").rowsBetween(Window.unboundedPreceding, -1)
    now, before = _counted(F.col("now"), history), _counted(F.col("before"), history)
    changes = both.select("loaddate", *((now[c] - before[c]).alias(c) for c in COUNTS))
    changes = changes.groupBy("loaddate").agg(*(F.sum(c).alias(c) for c in COUNTS)).where(" or ".join(f"{c} <> 0" for c in COUNTS))
    # At most one row a date: a single file, which readers see whole or not at all.
    changes = changes.select(F.lit(batch).cast("long").alias("batch"), "loaddate", *COUNTS)
    changes.coalesce(1).write.mode("append").parquet(f"{path}/changes")


def read_market_breadth(spark: SparkSession, path: str) -> DataFrame:
    """The counts so far: per load date, stocks whose close rose, fell or stayed, and those without an earlier one."""
    changes = spark.read.schema(_CHANGES_SCHEMA).parquet(f"{path}/changes").distinct()
    return changes.groupBy("loaddate").agg(*(F.sum(c).alias(c) for c in COUNTS))


def start_market_breadth(spark: SparkSession, source: str, path: str, *, available_now: bool = True,
                         base_path: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the counts under ``path`` current with the staging files at ``source`` (a folder or glob).

    Starting again with the same ``path`` goes on where the stream stopped.
    """
    checkpoint_root(spark)
    for name, schema in (("closes", _CLOSES_SCHEMA), ("changes", _CHANGES_SCHEMA)):  # readable before the first batch
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(lambda rows, batch: add_batch(rows, batch, path))
    writer = writer.option("checkpointLocation", f"{path}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
