"""Data-quality jobs over the stored staging and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.reports import DAILY_PRICE_BARS_SQL
from starforge.jobs.staging import clean_measure_sql
from starforge.jobs.warehouse import market_watch_sql
from starforge.plans import quality, summaries
from starforge.schema import COMPANY, MARKET_WATCH
from starforge.session import scratch_path
from starforge.sources.tables import read_staging, read_table, read_warehouse

UNUSUAL_PRICES_SQL = f"""
WITH bars AS ({DAILY_PRICE_BARS_SQL}), level AS (
  SELECT stockcode, loaddate, list(close_price) OVER (
    PARTITION BY stockcode ORDER BY loaddate ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS closes FROM bars
), usual AS (
  SELECT stockcode, loaddate, closes, list_sort(closes)[11] AS usual_price FROM level WHERE len(closes) = 21
), judged AS (
  SELECT stockcode, loaddate, usual_price, (
    SELECT quantile_disc(abs(c - usual_price), 0.5) FROM unnest(closes) AS t(c)) AS usual_deviation FROM usual
), priced AS (
  SELECT DISTINCT id, stockcode, CAST(loaddatetime AS DATE) AS loaddate, {clean_measure_sql("lastprice")} AS price
  FROM scrapcomp WHERE loaddatetime IS NOT NULL
)
SELECT id, stockcode, loaddate, price, usual_price, usual_deviation FROM priced JOIN judged USING (stockcode, loaddate)
WHERE abs(price - usual_price) > 10 * usual_deviation AND abs(price - usual_price) * 10 > abs(usual_price)
"""


def unusual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped prices to check before they reach the warehouse: far from the stock's recent level."""
    return quality.unusual_prices(read_staging(spark, data_dir))


MISSING_TRADING_DAYS_SQL = """
WITH seen AS (SELECT DISTINCT stockcode, CAST(loaddatetime AS DATE) AS loaddate FROM scrapcomp WHERE loaddatetime IS NOT NULL),
trading AS (SELECT loaddate, row_number() OVER (ORDER BY loaddate) AS nth FROM (SELECT DISTINCT loaddate FROM seen WHERE isodow(loaddate) < 6)),
missed AS (
  SELECT s.stockcode, t.loaddate, t.nth, t.nth - row_number() OVER (PARTITION BY s.stockcode ORDER BY t.nth) AS run
  FROM (SELECT stockcode, min(loaddate) AS first FROM seen GROUP BY stockcode) s JOIN trading t ON t.loaddate > s.first
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.stockcode = s.stockcode AND x.loaddate = t.loaddate)
)
SELECT stockcode, min(loaddate) AS missing_from, max(loaddate) AS missing_to, count(*) AS missing_days,
       max(nth) = (SELECT max(nth) FROM trading) AS still_missing
FROM missed GROUP BY stockcode, run
"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading days without data for a stock: failed crawls, suspensions and delistings."""
    return quality.missing_trading_days(read_staging(spark, data_dir))


_SAME = " AND ".join(f"r.{c} IS NOT DISTINCT FROM v.{c}" for c in quality.PROFILE)
FACTS_WITH_VALID_PROFILE_SQL = f"""
WITH recorded AS ({market_watch_sql("id")}), days AS (
  SELECT stockcode, CAST(loaddatetime AS DATE) AS valid_on, {", ".join(quality.PROFILE)} FROM scrapcomp WHERE loaddatetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stockcode, CAST(loaddatetime AS DATE) ORDER BY loaddatetime DESC, id DESC) = 1
)
SELECT r.id, r.stockcode, r.loaddate, {", ".join(f"v.{c} AS valid_{c}" for c in quality.PROFILE)},
       CASE WHEN v.valid_on IS NOT NULL THEN {_SAME} END AS agrees
FROM recorded r ASOF LEFT JOIN days v ON r.stockcode = v.stockcode AND r.loaddate >= v.valid_on
"""


def facts_with_valid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact beside the profile valid on its day, to find facts that old loads recorded wrongly."""
    wh = read_warehouse(spark, data_dir)
    return quality.facts_with_valid_profile(read_staging(spark, data_dir), wh[MARKET_WATCH.fact], wh.tables)


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names one typing error apart, which may be one company loaded twice."""
    return quality.similar_company_names(read_table(spark, data_dir, COMPANY.table, COMPANY.schema))


DISTINCT_COMPANIES_BY_RANGE_SQL = """
WITH seen AS (SELECT DISTINCT stockcode, CAST(loaddatetime AS DATE) AS d FROM scrapcomp WHERE loaddatetime IS NOT NULL),
dates AS (SELECT DISTINCT d FROM seen)
SELECT a.d AS from_date, b.d AS to_date, CAST(count(DISTINCT s.stockcode) AS DOUBLE) AS companies
FROM dates a JOIN dates b ON a.d <= b.d JOIN seen s ON s.d BETWEEN a.d AND b.d GROUP BY ALL
"""


def distinct_companies_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies seen in any span of load dates, from one stored summary a date."""
    path = scratch_path(spark, "company-summaries")
    summaries.store_company_summaries(read_staging(spark, data_dir), path)
    return summaries.distinct_companies_by_range(summaries.read_company_summaries(spark, path))
