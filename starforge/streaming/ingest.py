"""Continuous ingestion of listing pages into staging.

Pages are read as a file stream, and each micro-batch is ingested like a batch crawl
(:func:`starforge.plans.crawl.crawl_to_staging`).  The stream's checkpoint records which
files were consumed; a micro-batch that runs again after a failure appends only what is
missing, so a restart neither loses nor repeats a page.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.crawl import crawl_to_staging
from starforge.schema import PAGES_SCHEMA
from starforge.session import checkpoint_root

def start_page_ingest(spark: SparkSession, source: str, staging_path: str, quarantine_path: str,
                      checkpoint_location: str, *, first_id: int = 1,
                      available_now: bool = True, base_path: str | None = None) -> StreamingQuery:
    """Start the ingest stream over the page files at ``source`` (a folder or glob).

    ``first_id`` is the smallest id new rows may take (one past the largest id
    of a staging table kept elsewhere).  With ``available_now`` the stream
    processes what has landed and stops; otherwise it keeps running.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    pages = reader.parquet(source)
    writer = (
        pages.writeStream.foreachBatch(
            lambda df, _: crawl_to_staging(df, staging_path, quarantine_path, first_id)
        )
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
