"""Jobs over the staging table: extracts, cleaning, load dates, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_attributes as add_calendar
from starforge.functions.dates import load_date
from starforge.functions.measures import clean_measure
from starforge.operators.staging import (
    clean_staging,
    drop_incomplete,
    join_latest_date as join_latest,
    latest_load,
    max_load_time as max_time,
    split_rejects,
)
from starforge.schema import MEASURES, NATURAL_COLUMNS, STAGING_COLUMNS
from starforge.sources.tables import read_staging

# SQL building blocks shared by the reference queries below (DuckDB dialect).
CLEAN_MEASURE_TEMPLATE = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,6)) END"
)


def clean_measure_sql(c: str) -> str:
    return CLEAN_MEASURE_TEMPLATE.format(c=c)


STAGING_COLUMN_LIST = ", ".join(STAGING_COLUMNS)

MAX_LOAD_TIME_SQL = "SELECT max(loaddatetime) AS max_loaddatetime FROM scrapcomp"


def max_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest load timestamp in staging (one row; NULL when there is none)."""
    return max_time(read_staging(spark, data_dir))


LATEST_LOAD_ROWS_SQL = f"""
SELECT {STAGING_COLUMN_LIST} FROM scrapcomp
WHERE CAST(loaddatetime AS DATE) = (SELECT max(CAST(loaddatetime AS DATE)) FROM scrapcomp)
"""


def latest_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of the latest load date: the intended extract of an incremental run."""
    return latest_load(read_staging(spark, data_dir))


JOIN_LATEST_DATE_SQL = f"""
SELECT {", ".join("s." + c for c in STAGING_COLUMNS)}, b.max_date
FROM scrapcomp s
LEFT JOIN (SELECT max(loaddatetime) AS max_date FROM scrapcomp) b
  ON CAST(s.loaddatetime AS DATE) = CAST(b.max_date AS DATE)
"""


def join_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original extract: every staging row, with the latest timestamp on rows of its date."""
    return join_latest(read_staging(spark, data_dir))


DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT {STAGING_COLUMN_LIST} FROM scrapcomp WHERE marketname IS NOT NULL AND loaddatetime IS NOT NULL
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with neither a NULL market name nor a NULL load time."""
    return drop_incomplete(read_staging(spark, data_dir), ["marketname", "loaddatetime"])


STAGING_REJECTS_SQL = f"""
SELECT {STAGING_COLUMN_LIST}, 'no load date' AS reason FROM scrapcomp WHERE loaddatetime IS NULL
"""


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows a refresh sets aside because they carry no load time."""
    return split_rejects(read_staging(spark, data_dir))[1]


PARSE_LOAD_DATE_SQL = "SELECT DISTINCT id, CAST(loaddatetime AS DATE) AS loaddate FROM scrapcomp"


def parse_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load date of each staging id (rows sharing an id are copies)."""
    s = read_staging(spark, data_dir)
    return s.select("id", load_date("loaddatetime").alias("loaddate")).distinct()


CALENDAR_ATTRIBUTES_SQL = """
SELECT d AS loaddate, CAST(day(d) AS INTEGER) AS day, dayname(d) AS dayofweek, monthname(d) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT DISTINCT CAST(loaddatetime AS DATE) AS d FROM scrapcomp WHERE loaddatetime IS NOT NULL)
"""


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each distinct load date, computed after de-duplication."""
    s = read_staging(spark, data_dir)
    dates = s.where(F.col("loaddatetime").isNotNull()).select(load_date("loaddatetime").alias("loaddate")).distinct()
    return add_calendar(dates, "loaddate")


CLEAN_STAGING_MEASURES_SQL = f"""
SELECT DISTINCT id, {", ".join(clean_measure_sql(m) + " AS " + m for m in MEASURES)} FROM scrapcomp
"""


def clean_staging_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measure texts of each staging id as decimals; unparseable text gives NULL."""
    s = read_staging(spark, data_dir)
    return s.select("id", *[clean_measure(m).alias(m) for m in MEASURES]).distinct()


DISTINCT_STAGING_OBSERVATIONS_SQL = f"""
SELECT {", ".join(NATURAL_COLUMNS)}, min(id) AS first_id, count(*) AS n
FROM (
  SELECT id, companyfullname, stockshortname, stockcode, marketname, shariah, sector, marketcap,
         {", ".join(clean_measure_sql(m) + " AS " + m for m in MEASURES)},
         CAST(loaddatetime AS DATE) AS loaddate
  FROM scrapcomp WHERE loaddatetime IS NOT NULL
)
GROUP BY ALL
"""


def distinct_staging_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned observations with their first staging id and row count."""
    clean, _ = clean_staging(read_staging(spark, data_dir))
    return clean.groupBy(*NATURAL_COLUMNS).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )

