"""Crawl ingestion: stored listing pages to new staging rows.

Pages are selected and parsed, rows are split into accepted and rejected, and
accepted rows get serial staging ids continuing after the largest stored id in
the order (fetch time, page id, row position).  Ids are reproducible: a retry
over the same inputs computes the same ids.  Numbering never gathers a page's
rows in one task: pages get a base position from a running total of page
sizes, and rows are numbered over their global position in parallel buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.dates import load_date
from starforge.operators.extract import listing_fields, listing_table_rows, select_listing_pages
from starforge.operators.joins import anti_join_null_safe, bounded_broadcast
from starforge.operators.keys import assign_keys
from starforge.schema import STAGING_COLUMNS
from starforge.session import checkpoint_root
from starforge.sources.staging import CRAWLED_SCHEMA, append_staging, read_crawled_rows, read_staging_store

REJECT_NO_FETCH_TIME = "no fetch time"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
#: What extraction keeps of a row until it is stamped.
_EXTRACTED = ("page_id", "row_pos", "fetched_at", "reason", *(c for c in STAGING_COLUMNS if c not in ("id", "loaddatetime")))


def extract_listing(pages: DataFrame) -> DataFrame:
    """Fields and reject reason of every company row of the selected listing pages."""
    selected = select_listing_pages(pages)
    rows = listing_table_rows(selected)
    # Page-level metadata, broadcast after a size check so a large page's rows never shuffle.
    meta = bounded_broadcast(selected.select("page_id", "fetched_at", "listing_key"))
    return listing_fields(rows).join(meta, "page_id")


def stamp_rows(accepted: DataFrame, start: int) -> DataFrame:
    """Add ``id`` from ``start`` in (fetched_at, page_id, row_pos) order, and ``loaddatetime``.

    ``accepted`` rows must all have a fetch time.  Each page gets a base: the
    running total of the sizes of the pages before it.  ``base + row_pos`` is
    then a number that orders rows exactly like (fetched_at, page_id, row_pos),
    and ids are assigned over it in quantile buckets, so even a page holding
    a large share of all rows is numbered by many tasks.
    """
    per_page = accepted.groupBy("page_id", "fetched_at").agg((F.max("row_pos") + 1).cast("long").alias("size"))
    bases = assign_keys(per_page, ["fetched_at", "page_id"], "page_base", 0, weight="size")
    bases = bounded_broadcast(bases.select("page_id", "page_base"))
    positioned = accepted.join(bases, "page_id").withColumn("__position", F.col("page_base") + F.col("row_pos"))
    return (
        assign_keys(positioned, ["__position"], "id", start)
        .withColumn("loaddatetime", F.col("fetched_at"))
        .drop("page_base", "__position")
    )


@dataclass
class CrawlResult:
    rows: DataFrame  # accepted rows: page_id, row_pos and the staging columns
    quarantine: DataFrame  # page_id, row_pos, reason


def crawl_rows(pages: DataFrame, start: int, known_rows: DataFrame | None = None) -> CrawlResult:
    """Accepted rows stamped with ids from ``start``, and the quarantined rows.

    Accepted rows among ``known_rows`` (page id and row position) are left out and take no ids.
    """
    fields = extract_listing(pages)
    fields = fields.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("fetched_at").isNull(), F.lit(REJECT_NO_FETCH_TIME))
        .otherwise(F.col("reason")),
    ).select(*_EXTRACTED).checkpoint()
    accepted = fields.where(F.col("reason").isNull())
    if known_rows is not None:
        accepted = accepted.join(known_rows, ["page_id", "row_pos"], "left_anti")
    stamped = stamp_rows(accepted, start)
    rows = stamped.select("page_id", "row_pos", *STAGING_COLUMNS)
    quarantine = fields.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
    return CrawlResult(rows, quarantine)


def next_staging_id(staging: DataFrame | None) -> int:
    if staging is None:
        return 1
    top = staging.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def _read_quarantine(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def crawl_to_staging(pages: DataFrame, staging_path: str, quarantine_path: str, first_id: int = 1) -> DataFrame:
    """Extract new staging rows from ``pages`` and append them to the staging store.

    Rejected rows go to ``quarantine_path`` with their page id, row position and reason.
    Ids start after the largest stored one, at ``first_id`` or later.  Returns the rows
    appended, with page id and row position.

    All accepted rows are stored by one write, along with the pages they come from, and the
    quarantine by another.  Each skips the rows it holds already, by page and position.  A
    run that stopped anywhere can be repeated, even where part of a page was stored: it appends
    what is missing and nothing twice.  Equal rows of different pages all stay.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    days = [r[0] for r in pages.select(load_date("fetched_at")).distinct().dropna().collect()]
    stored = read_crawled_rows(spark, staging_path, days)
    start = max(next_staging_id(read_staging_store(spark, staging_path)), first_id)
    result = crawl_rows(pages, start, None if stored is None else stored.select("page_id", "row_pos"))
    append_staging(result.rows, staging_path, CRAWLED_SCHEMA)

    quarantine = result.quarantine
    held = _read_quarantine(spark, quarantine_path)
    if held is not None:
        quarantine = anti_join_null_safe(quarantine, held, ["page_id", "row_pos"])
    quarantine.write.mode("append").parquet(quarantine_path)
    return read_crawled_rows(spark, staging_path, days).where(F.col("id") >= start)
