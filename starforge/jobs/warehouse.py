"""Jobs that merge staging into the warehouse, look keys up and check constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.checks import (
    check_foreign_keys as fk_violations,
    check_not_null as not_null_counts,
    check_primary_keys as pk_violations,
    integrity_report,
    warehouse_key_tables,
    warehouse_not_null_tables,
)
from starforge.operators.joins import lookup_keys
from starforge.operators.keys import assign_keys, distinct_keep_first, union_by_name
from starforge.operators.staging import project_rename, with_load_date
from starforge.operators.warehouse import (
    FIRST_ID,
    FIRST_PERIOD,
    date_attributes,
    denormalize,
    merge_dimension,
)
from starforge.schema import COMPANY, DATE, MARKET, MARKET_WATCH, SECTOR, SHARIAH, Dimension
from starforge.sources.tables import read_staging, read_table, read_warehouse



def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with a load time, with load date and the ordering columns a merge reads."""
    s = read_staging(spark, data_dir).where(F.col("loaddatetime").isNotNull())
    return with_load_date(s).withColumn(FIRST_PERIOD, F.lit(0)).withColumnRenamed("id", FIRST_ID)


def _merge_one(spark: SparkSession, data_dir: str, dim: Dimension) -> DataFrame:
    existing = read_table(spark, data_dir, dim.table, dim.schema)
    merged, _ = merge_dimension(existing, _batch(spark, data_dir), dim,
                                attributes=date_attributes(dim, MARKET_WATCH))
    return merged


def _merge_sql(dim: Dimension, value_sql: str = "") -> str:
    nat = list(dim.natural)
    values = value_sql or ", ".join(nat)
    cond = " AND ".join(f"d.{c} IS NOT DISTINCT FROM v.{c}" for c in nat)
    return f"""
WITH v AS (
  SELECT {", ".join(nat)}, min(id) AS first_id
  FROM (SELECT id, {values} FROM scrapcomp WHERE loaddatetime IS NOT NULL) GROUP BY ALL
), n AS (
  SELECT v.* FROM v WHERE NOT EXISTS (SELECT 1 FROM {dim.table} d WHERE {cond})
)
SELECT {dim.key}, {", ".join(nat)} FROM {dim.table}
UNION ALL
SELECT CAST((SELECT coalesce(max({dim.key}), -1) FROM {dim.table}) + row_number() OVER (ORDER BY first_id) AS BIGINT),
       {", ".join(nat)}
FROM n
"""


MERGE_SHARIAH_DIMENSION_SQL = _merge_sql(SHARIAH)
MERGE_SECTOR_DIMENSION_SQL = _merge_sql(SECTOR)
MERGE_MARKET_DIMENSION_SQL = _merge_sql(MARKET)
MERGE_COMPANY_DIMENSION_SQL = _merge_sql(COMPANY)
MERGE_DATE_DIMENSION_SQL = f"""
WITH m AS ({_merge_sql(DATE, "CAST(loaddatetime AS DATE) AS loaddate")})
SELECT m.date_key, m.loaddate,
       coalesce(d.day, CAST(day(m.loaddate) AS INTEGER)) AS day,
       coalesce(d.dayofweek, dayname(m.loaddate)) AS dayofweek,
       coalesce(d.month, monthname(m.loaddate)) AS month,
       coalesce(d.quarter, CAST(quarter(m.loaddate) AS INTEGER)) AS quarter,
       coalesce(d.year, CAST(year(m.loaddate) AS INTEGER)) AS year
FROM m LEFT JOIN dim_date d ON d.date_key = m.date_key
"""


def merge_shariah_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shariah dimension grown with unseen flags of staging; existing keys kept."""
    return _merge_one(spark, data_dir, SHARIAH)


def merge_sector_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector dimension grown with unseen sectors of staging; existing keys kept."""
    return _merge_one(spark, data_dir, SECTOR)


def merge_market_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market dimension grown with unseen market names, a missing market included."""
    return _merge_one(spark, data_dir, MARKET)


def merge_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dimension grown on (full name, short name, code); a rename adds a member."""
    return _merge_one(spark, data_dir, COMPANY)


def merge_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension grown with the load dates of staging and their calendar attributes."""
    return _merge_one(spark, data_dir, DATE)


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_id) - 1 AS BIGINT) AS company_key,
       companyfullname, stockshortname, stockcode, first_id
FROM (SELECT companyfullname, stockshortname, stockcode, min(id) AS first_id FROM scrapcomp GROUP BY ALL)
"""


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct companies of all staging, numbered from 0 in first-seen order."""
    firsts = distinct_keep_first(read_staging(spark, data_dir), COMPANY.natural, "id", "first_id")
    keyed = assign_keys(firsts, ["first_id"], "company_key", 0)
    return keyed.select("company_key", *COMPANY.natural, "first_id")


UNION_DIMENSION_MEMBERS_SQL = """
SELECT 'existing' AS origin, sector_key AS seq, sector FROM dim_sector
UNION ALL
SELECT 'batch' AS origin, id AS seq, sector FROM scrapcomp
"""


def union_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing sector members then staging sector values, stacked by column name."""
    existing = read_table(spark, data_dir, SECTOR.table, SECTOR.schema).select(
        F.lit("existing").alias("origin"), F.col("sector_key").alias("seq"), "sector"
    )
    batch = read_staging(spark, data_dir).select(
        F.col("sector"), F.col("id").alias("seq"), F.lit("batch").alias("origin")
    )
    return union_by_name(existing, batch)


LOOKUP_COMPANY_KEYS_SQL = """
SELECT s.id, d.company_key FROM scrapcomp s LEFT JOIN dim_bursacomp d
  ON s.companyfullname IS NOT DISTINCT FROM d.companyfullname
 AND s.stockshortname IS NOT DISTINCT FROM d.stockshortname
 AND s.stockcode IS NOT DISTINCT FROM d.stockcode
"""


def lookup_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staging row's company key on the full natural key (NULL when unknown)."""
    s = read_staging(spark, data_dir)
    dim = read_table(spark, data_dir, COMPANY.table, COMPANY.schema)
    return lookup_keys(s, dim, COMPANY.natural, COMPANY.key).select("id", "company_key")


LOOKUP_COMPANY_BY_CODE_SQL = """
SELECT s.id, s.stockcode, d.company_key FROM scrapcomp s LEFT JOIN dim_bursacomp d
  ON s.stockcode IS NOT DISTINCT FROM d.stockcode
"""


def lookup_company_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original lookup on stock code alone; a renamed company multiplies rows."""
    s = read_staging(spark, data_dir)
    dim = read_table(spark, data_dir, COMPANY.table, COMPANY.schema)
    return lookup_keys(s, dim, ["stockcode"], COMPANY.key).select("id", "stockcode", "company_key")


CODE_LOOKUP_FANOUT_REPORT_SQL = """
SELECT s.id, s.stockcode, d.n
FROM (SELECT DISTINCT id, stockcode FROM scrapcomp) s
JOIN (SELECT stockcode, count(*) AS n FROM dim_bursacomp GROUP BY stockcode HAVING count(*) > 1) d
  ON s.stockcode IS NOT DISTINCT FROM d.stockcode
"""


def code_lookup_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging ids that a code-only company lookup would repeat, with the match count.

    Codes held by several members are found on the (small) dimension first, so
    no row is multiplied to count matches.
    """
    dim = read_table(spark, data_dir, COMPANY.table, COMPANY.schema)
    shared = dim.groupBy("stockcode").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Matching first keeps only affected rows for the de-duplication shuffle.
    s = read_staging(spark, data_dir).select("id", "stockcode")
    hits = lookup_keys(s, shared, ["stockcode"], "n", how="inner")
    return hits.select("id", "stockcode", "n").distinct()


LOOKUP_ALL_KEYS_SQL = """
SELECT s.id, c.company_key, m.market_key, h.shariah_key, e.sector_key, d.date_key AS loaddate_key
FROM (SELECT DISTINCT * FROM scrapcomp WHERE loaddatetime IS NOT NULL) s
LEFT JOIN dim_bursacomp c ON s.companyfullname IS NOT DISTINCT FROM c.companyfullname
  AND s.stockshortname IS NOT DISTINCT FROM c.stockshortname AND s.stockcode IS NOT DISTINCT FROM c.stockcode
LEFT JOIN dim_market m ON s.marketname IS NOT DISTINCT FROM m.marketname
LEFT JOIN dim_shariahcompliance h ON s.shariah IS NOT DISTINCT FROM h.shariah
LEFT JOIN dim_sector e ON s.sector IS NOT DISTINCT FROM e.sector
LEFT JOIN dim_date d ON CAST(s.loaddatetime AS DATE) = d.loaddate
"""


def lookup_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five surrogate keys of each staging id, one row per matching combination."""
    s = read_staging(spark, data_dir).where(F.col("loaddatetime").isNotNull()).dropDuplicates(["id"])
    s = with_load_date(s)
    wh = read_warehouse(spark, data_dir)
    for dim in MARKET_WATCH.dimensions:
        s = lookup_keys(s, wh[dim.table], dim.natural, dim.key, key_alias=dim.fact_key)
    return s.select("id", *(d.fact_key for d in MARKET_WATCH.dimensions if d.table != "dim_date"),
                    DATE.fact_key)


def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n FROM {table} "
            f"GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    [_pk_sql("scrapcomp", "id")]
    + [_pk_sql(d.table, d.key) for d in MARKET_WATCH.dimensions]
    + [_pk_sql(MARKET_WATCH.fact, "id")]
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL keys in staging and every warehouse table."""
    wh = read_warehouse(spark, data_dir)
    tables = {"scrapcomp": (read_staging(spark, data_dir), "id"), **warehouse_key_tables(wh.tables)}
    return pk_violations(tables)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n "
    f"FROM {d.table}"
    for d in MARKET_WATCH.dimensions
    for c in d.not_null
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each column the warehouse declares NOT NULL (zeros included)."""
    wh = read_warehouse(spark, data_dir)
    return not_null_counts(warehouse_not_null_tables(wh.tables))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT f.id, '{d.fact_key}' AS column_name, f.{d.fact_key} AS key_value FROM fact_marketwatch f "
    f"WHERE f.{d.fact_key} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {d.table} x WHERE x.{d.key} = f.{d.fact_key})"
    for d in MARKET_WATCH.dimensions
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys (non-NULL) that point at no dimension member."""
    wh = read_warehouse(spark, data_dir)
    return fk_violations(wh[MARKET_WATCH.fact], wh.tables)


WAREHOUSE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'pk' AS kind, '{t}' AS table_name, '{k}' AS column_name, CAST({k} AS VARCHAR) AS value, "
        f"count(*) AS n FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
        for t, k in [(d.table, d.key) for d in MARKET_WATCH.dimensions] + [(MARKET_WATCH.fact, "id")]
    ]
    + [
        f"SELECT 'not_null', '{d.table}', '{c}', NULL, count(*) FROM {d.table} WHERE {c} IS NULL "
        f"HAVING count(*) > 0"
        for d in MARKET_WATCH.dimensions
        for c in d.not_null
    ]
    + [
        f"SELECT 'fk', 'fact_marketwatch', '{d.fact_key}', CAST(f.{d.fact_key} AS VARCHAR), count(*) "
        f"FROM fact_marketwatch f WHERE f.{d.fact_key} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {d.table} x WHERE x.{d.key} = f.{d.fact_key}) GROUP BY f.{d.fact_key}"
        for d in MARKET_WATCH.dimensions
    ]
)


def warehouse_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every primary-key, not-null and foreign-key violation of the six warehouse tables."""
    wh = read_warehouse(spark, data_dir)
    return integrity_report(wh.tables)


RENAME_DATE_KEY_SQL = "SELECT date_key AS loaddate_key, loaddate FROM dim_date"


def rename_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension in the fact's naming: (loaddate_key, loaddate)."""
    d = read_table(spark, data_dir, DATE.table, DATE.schema)
    return project_rename(d, {"date_key": "loaddate_key", "loaddate": "loaddate"})


def market_watch_sql(*more_columns: str) -> str:
    """SQL for the facts with the natural columns of their dimension members, NULL where there is none."""
    home = {c: d.table for d in MARKET_WATCH.dimensions for c in d.natural}
    columns = (*more_columns, *MARKET_WATCH.natural_columns)
    selected = ", ".join(f"{home.get(c, MARKET_WATCH.fact)}.{c}" for c in columns)
    members = "".join(
        f"\nLEFT JOIN {d.table} ON {d.table}.{d.key} = {MARKET_WATCH.fact}.{d.fact_key}" for d in MARKET_WATCH.dimensions
    )
    return f"SELECT {selected}\nFROM {MARKET_WATCH.fact}{members}"


DENORMALIZED_MARKET_WATCH_SQL = market_watch_sql()


def denormalized_market_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market watch: every fact row with the natural columns of its five dimensions."""
    wh = read_warehouse(spark, data_dir)
    return denormalize(wh[MARKET_WATCH.fact], wh.tables)
