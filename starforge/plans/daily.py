"""The whole daily flow as one job: crawl, append, refresh, check, publish.

New staging rows are extracted from the stored pages and appended to the
staging store; then the warehouse is refreshed from all staging rows, checked
and published as one new version.  Both halves are idempotent (the append
skips pages already stored, the refresh adds nothing already present), so a
rerun after a stop appends and publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.plans.crawl import crawl_to_staging
from starforge.plans.refresh import refresh_and_publish
from starforge.sources.staging import read_staging_store
from starforge.sources.store import WarehouseStore


def daily_run(pages: DataFrame, staging_path: str, store: WarehouseStore, quarantine_path: str,
              label: str = "daily") -> dict:
    """Run the daily flow; returns the published version's log row."""
    spark = pages.sparkSession
    crawl_to_staging(pages, staging_path, quarantine_path)
    staging = read_staging_store(spark, staging_path, with_date=False)
    return refresh_and_publish(staging, store, label=label)
