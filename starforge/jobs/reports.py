"""Report jobs over the stored warehouse and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.staging import clean_measure_sql
from starforge.jobs.warehouse import DENORMALIZED_MARKET_WATCH_SQL, market_watch_sql
from starforge.plans import indices, reports
from starforge.schema import COMPANY, MARKET_WATCH, MEASURES, NATURAL_COLUMNS
from starforge.sources.tables import read_staging, read_table, read_warehouse

# The stock code whose history ``company_price_history`` charts: the most watched ticker.
WATCHED_STOCKCODE = "9888"

MARKET_WATCH_LATEST_DAY_SQL = f"""
WITH mw AS ({DENORMALIZED_MARKET_WATCH_SQL})
SELECT * FROM mw WHERE loaddate = (SELECT max(loaddate) FROM mw)
"""


def market_watch_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market watch of the latest load date in the warehouse."""
    wh = read_warehouse(spark, data_dir)
    return reports.market_watch_latest_day(wh[MARKET_WATCH.fact], wh.tables)


COMPANY_PRICE_HISTORY_SQL = f"{market_watch_sql(MARKET_WATCH.fact_id)}\nWHERE stockcode = '{WATCHED_STOCKCODE}'"


def company_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation of the watched stock code across renames, oldest first."""
    wh = read_warehouse(spark, data_dir)
    return reports.company_price_history(wh[MARKET_WATCH.fact], wh.tables, WATCHED_STOCKCODE)


RENAMED_COMPANIES_SQL = """
SELECT stockcode, count(*) AS n,
       list_sort(list_distinct(list(companyfullname) FILTER (WHERE companyfullname IS NOT NULL))) AS names,
       min(company_key) AS first_key
FROM dim_bursacomp GROUP BY stockcode HAVING count(*) >= 2
"""


def renamed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes the company dimension holds under more than one member."""
    return reports.renamed_companies(read_table(spark, data_dir, COMPANY.table, COMPANY.schema))


MEASURE_PARSE_FAILURES_SQL = "\nUNION\n".join(
    f"SELECT id, '{m}' AS column_name, {m} AS text FROM scrapcomp WHERE {m} IS NOT NULL "
    f"AND NOT regexp_matches(regexp_replace({m}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
    f"AND regexp_replace({m}, '^\\s+|\\s+$', '', 'g') <> '-'"
    for m in MEASURES
)


def measure_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging measure texts that become NULL though the page showed no dash."""
    return reports.measure_parse_failures(read_staging(spark, data_dir))


LATE_STAGING_ROWS_SQL = """
SELECT id, loaddate, prior_max_date FROM (
  SELECT id, loaddate, max(loaddate) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prior_max_date
  FROM (SELECT DISTINCT id, CAST(loaddatetime AS DATE) AS loaddate FROM scrapcomp WHERE loaddatetime IS NOT NULL)
) WHERE prior_max_date > loaddate
"""


def late_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows stamped earlier than rows appended before them."""
    return reports.late_staging_rows(read_staging(spark, data_dir))


LOAD_DATE_RECONCILIATION_SQL = f"""
WITH c AS (
  SELECT id, companyfullname, stockshortname, stockcode, marketname, shariah, sector, marketcap,
         {", ".join(clean_measure_sql(m) + " AS " + m for m in MEASURES)},
         CAST(loaddatetime AS DATE) AS loaddate
  FROM scrapcomp WHERE loaddatetime IS NOT NULL
), o AS (SELECT DISTINCT {", ".join(NATURAL_COLUMNS)} FROM c),
mw AS ({DENORMALIZED_MARKET_WATCH_SQL}),
h AS (SELECT o.loaddate, EXISTS (SELECT 1 FROM mw WHERE {" AND ".join(f"mw.{x} IS NOT DISTINCT FROM o.{x}" for x in NATURAL_COLUMNS)}) AS hit FROM o)
SELECT s.loaddate, s.staged_rows, o.observations, o.already_loaded, o.observations - o.already_loaded AS new_facts
FROM (SELECT loaddate, count(*) AS staged_rows FROM c GROUP BY loaddate) s
JOIN (SELECT loaddate, count(*) AS observations, count(*) FILTER (WHERE hit) AS already_loaded FROM h GROUP BY loaddate) o
  ON o.loaddate = s.loaddate
"""


def load_date_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: staged rows, distinct observations, already loaded, new facts."""
    wh = read_warehouse(spark, data_dir)
    return reports.load_date_reconciliation(read_staging(spark, data_dir), wh[MARKET_WATCH.fact], wh.tables)


SECTOR_DAILY_SUMMARY_SQL = f"""
WITH mw AS (
  SELECT fm.company_key, ds.sector, fm.lastprice, dd.loaddate
  FROM fact_marketwatch fm
  LEFT JOIN dim_sector ds ON ds.sector_key = fm.sector_key
  LEFT JOIN dim_date dd ON dd.date_key = fm.loaddate_key
)
SELECT loaddate, sector, count(*) AS observations, count(DISTINCT company_key) AS companies,
       min(lastprice) AS min_lastprice, max(lastprice) AS max_lastprice
FROM mw GROUP BY loaddate, sector
"""


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date and sector: observations, companies and the range of last prices."""
    wh = read_warehouse(spark, data_dir)
    return reports.sector_daily_summary(wh[MARKET_WATCH.fact], wh.tables)


SECTOR_DAILY_MEDIAN_SQL = """
WITH prices AS (
  SELECT loaddate, sector, lastprice,
         row_number() OVER (PARTITION BY loaddate, sector ORDER BY lastprice NULLS LAST) AS nth,
         count(lastprice) OVER (PARTITION BY loaddate, sector) AS n
  FROM fact_marketwatch f
  JOIN dim_date d ON d.date_key = f.loaddate_key
  LEFT JOIN dim_sector s ON s.sector_key = f.sector_key
  WHERE loaddate IS NOT NULL
)
SELECT loaddate, sector,
       CAST(CAST(min(lastprice) FILTER (WHERE nth = (n + 1) // 2) + min(lastprice) FILTER (WHERE nth = n // 2 + 1)
                 AS DECIMAL(20, 7)) * CAST(0.5 AS DECIMAL(2, 1)) AS DECIMAL(19, 7)) AS median_lastprice
FROM prices GROUP BY loaddate, sector
"""


def sector_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact median last price of every sector on every load date."""
    wh = read_warehouse(spark, data_dir)
    return reports.sector_daily_median(wh[MARKET_WATCH.fact], wh.tables)


DAILY_PRICE_BARS_SQL = f"""
WITH priced AS (
  SELECT DISTINCT id, stockcode, loaddatetime, CAST(loaddatetime AS DATE) AS loaddate, {clean_measure_sql("lastprice")} AS price
  FROM scrapcomp WHERE loaddatetime IS NOT NULL
), bars AS (
  SELECT stockcode, loaddate, first(price ORDER BY loaddatetime, id) AS open_price, max(price) AS high_price,
         min(price) AS low_price, last(price ORDER BY loaddatetime, id) AS close_price, count(*) AS prices
  FROM priced WHERE price IS NOT NULL GROUP BY stockcode, loaddate
)
SELECT stockcode, loaddate, open_price, high_price, low_price, close_price,
       lag(close_price) OVER (PARTITION BY stockcode ORDER BY loaddate) AS previous_close, prices
FROM bars
"""


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price per stock code and day, for charts."""
    return reports.daily_price_bars(read_staging(spark, data_dir))


COMPANY_PROFILE_PERIODS_SQL = """
WITH ranked AS (
  SELECT stockcode, CAST(loaddatetime AS DATE) AS loaddate,
         {'a': companyfullname, 'b': stockshortname, 'c': marketname, 'd': shariah, 'e': sector} AS profile,
         row_number() OVER (PARTITION BY stockcode, CAST(loaddatetime AS DATE) ORDER BY loaddatetime DESC, id DESC) AS nth
  FROM scrapcomp WHERE loaddatetime IS NOT NULL
), changes AS (
  SELECT *, lag(profile) OVER w AS before, row_number() OVER w AS day
  FROM ranked WHERE nth = 1 WINDOW w AS (PARTITION BY stockcode ORDER BY loaddate)
)
SELECT stockcode, loaddate AS valid_from,
       CAST(lead(loaddate) OVER (PARTITION BY stockcode ORDER BY loaddate) - 1 AS DATE) AS valid_to,
       profile.a AS companyfullname, profile.b AS stockshortname, profile.c AS marketname, profile.d AS shariah, profile.e AS sector
FROM changes WHERE day = 1 OR profile IS DISTINCT FROM before
"""


def company_profile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stock code was called and how it was classed, with the dates this was valid."""
    return reports.company_profile_periods(read_staging(spark, data_dir))


COMPANY_RENAME_TIMELINE_SQL = """
WITH shared AS (SELECT stockcode FROM dim_bursacomp GROUP BY stockcode HAVING count(*) > 1),
spans AS (
  SELECT f.company_key, min(d.loaddate) AS first_loaddate, max(d.loaddate) AS last_loaddate
  FROM fact_marketwatch f JOIN dim_date d ON d.date_key = f.loaddate_key GROUP BY f.company_key
)
SELECT c.stockcode, c.company_key, c.companyfullname, c.stockshortname, s.first_loaddate, s.last_loaddate
FROM dim_bursacomp c
LEFT JOIN spans s ON s.company_key = c.company_key
WHERE EXISTS (SELECT 1 FROM shared x WHERE x.stockcode IS NOT DISTINCT FROM c.stockcode)
"""


def company_rename_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of stock codes held more than once, with the dates each was observed."""
    wh = read_warehouse(spark, data_dir)
    return reports.company_rename_timeline(wh[MARKET_WATCH.fact], wh.tables)


SECTOR_INDEX_SQL = r"""
WITH texts AS (
  SELECT *, CAST(loaddatetime AS DATE) AS loaddate, regexp_replace(lastprice, '^\s+|\s+$', '', 'g') AS last_text,
         regexp_extract(regexp_replace(marketcap, '^\s+|\s+$', '', 'g'), '^([0-9]+(\.[0-9]+)?)([mMbB])$', ['n', 'f', 'unit']) AS cap
  FROM scrapcomp WHERE loaddatetime IS NOT NULL
), closes AS (
  SELECT stockcode, loaddate, sector, CAST(last_text AS DOUBLE) AS price,
         CAST(cap.n AS DOUBLE) * CASE WHEN lower(cap.unit) = 'b' THEN 1000 ELSE 1 END AS weight
  FROM texts WHERE regexp_matches(last_text, '^[0-9]+(\.[0-9]+)?$') AND TRY_CAST(last_text AS DOUBLE) > 0 AND TRY_CAST(cap.n AS DOUBLE) > 0
  QUALIFY row_number() OVER (PARTITION BY stockcode, loaddate ORDER BY loaddatetime DESC, id DESC) = 1
), followed AS (
  SELECT *, lead(loaddate) OVER s AS next_date, lead(price) OVER s AS next_price
  FROM closes WINDOW s AS (PARTITION BY stockcode ORDER BY loaddate)
), changes AS (
  SELECT d.loaddate, sector, count(*) AS members,
         sum(weight * CASE WHEN d.loaddate = next_date THEN next_price / price ELSE 1 END) / sum(weight) AS change
  FROM (SELECT DISTINCT loaddate FROM closes) d
  JOIN followed f ON f.loaddate < d.loaddate AND (next_date IS NULL OR d.loaddate <= next_date)
  GROUP BY d.loaddate, sector
)
SELECT loaddate, sector, members, 100 * product(change) OVER (PARTITION BY sector ORDER BY loaddate) AS index_value FROM changes
"""


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price index per sector, weighted by market capitalisation, to compare sectors over time."""
    return indices.sector_index(read_staging(spark, data_dir))
