"""Jobs that hand tables over as files and publish warehouse versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.refresh import new_store
from starforge.plans.snapshots import SNAPSHOT, publish_with_snapshot
from starforge.schema import MARKET_WATCH, STAGING_SCHEMA
from starforge.session import scratch_path
from starforge.sources.csv import read_csv, write_csv
from starforge.sources.tables import read_staging, read_warehouse


def write_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staging rows written as CSV hand-off files, as read back."""
    path = scratch_path(spark, "handoff")
    write_csv(read_staging(spark, data_dir), path)
    return read_csv(spark, path, STAGING_SCHEMA)


def publish_warehouse_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six stored tables as a new version; its fact as read back."""
    store, base = new_store(spark, data_dir)
    tables = read_warehouse(spark, data_dir).tables
    store.publish(tables, base=base, label="publish")
    return store.read().tables[MARKET_WATCH.fact]


def daily_snapshot_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse with a daily snapshot of every stock's latest values; the snapshot as read back."""
    store, _ = new_store(spark, data_dir)
    publish_with_snapshot(store)
    return store.derived(SNAPSHOT)


DAILY_SNAPSHOT_FACT_SQL = """
WITH days AS (SELECT loaddate, min(date_key) AS loaddate_key FROM dim_date GROUP BY loaddate),
observed AS (
  SELECT c.stockcode, d.loaddate AS observed_on, f.*
  FROM fact_marketwatch f JOIN dim_bursacomp c ON c.company_key = f.company_key JOIN dim_date d ON d.date_key = f.loaddate_key
  WHERE c.stockcode IS NOT NULL
), stocks AS (SELECT stockcode, min(observed_on) AS first_on FROM observed GROUP BY stockcode)
SELECT o.stockcode, d.loaddate, o.observed_on, o.id AS fact_id, o.company_key, o.market_key, o.shariah_key, o.sector_key,
       o.marketcap, o.lastprice, o.priceearningratio, o.dividentyield, o.returnonequity, d.loaddate_key
FROM stocks s JOIN days d ON d.loaddate >= s.first_on JOIN observed o ON o.stockcode = s.stockcode AND o.observed_on <= d.loaddate
QUALIFY row_number() OVER (PARTITION BY o.stockcode, d.loaddate ORDER BY o.observed_on DESC, o.id DESC) = 1
"""
WRITE_CSV_HANDOFF_SQL = "SELECT * FROM scrapcomp"
PUBLISH_WAREHOUSE_VERSION_SQL = "SELECT * FROM fact_marketwatch"
