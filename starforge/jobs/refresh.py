"""Jobs that refresh the warehouse from staging and publish new versions.

Each job starts a fresh store under the session's checkpoint folder, logs the
given warehouse tables there as the first version (without copying them) and
publishes what it computes next to it.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.staging import clean_measure_sql
from starforge.jobs.warehouse import DENORMALIZED_MARKET_WATCH_SQL, market_watch_sql
from starforge.operators.warehouse import denormalize
from starforge.plans.cleanup import merge_and_publish
from starforge.plans.refresh import refresh_and_publish, refresh_warehouse, replay_periods
from starforge.plans.restate import restate_period
from starforge.plans.versions import version_changes
from starforge.schema import MARKET_WATCH, MEASURES, NATURAL_COLUMNS
from starforge.session import scratch_path, table_path
from starforge.sources.store import WarehouseStore
from starforge.sources.tables import read_staging, read_warehouse

# Refreshes split their batch at this date in ``refresh_two_batches``.
TWO_BATCH_SPLIT_DATE = "2024-02-15"


def new_store(spark: SparkSession, data_dir: str | None, label: str = "warehouse") -> tuple[WarehouseStore, dict | None]:
    """A fresh store whose first version is the warehouse stored under ``data_dir`` (if any)."""
    store = WarehouseStore(spark, scratch_path(spark, label))
    if data_dir is None:
        return store, None
    base = store.adopt({t: table_path(data_dir, t) for t in MARKET_WATCH.tables}, label="given")
    return store, base


# The cleaned, distinct observations of a refresh, as SQL; ``period`` is an
# expression over ``loaddate`` that splits the batch into successive runs.
_OBS_SQL = f"""
obs AS (
  SELECT companyfullname, stockshortname, stockcode, marketname, shariah, sector, marketcap,
         {", ".join(m for m in MEASURES)}, loaddate, {{period}} AS period, min(id) AS first_id
  FROM (
    SELECT id, companyfullname, stockshortname, stockcode, marketname, shariah, sector, marketcap,
           {", ".join(clean_measure_sql(m) + " AS " + m for m in MEASURES)},
           CAST(loaddatetime AS DATE) AS loaddate
    FROM scrapcomp WHERE loaddatetime IS NOT NULL {{batch_filter}}
  ) GROUP BY ALL
)"""

_DIMENSIONS_SQL = [
    ("dim_bursacomp", "company_key", ["companyfullname", "stockshortname", "stockcode"]),
    ("dim_market", "market_key", ["marketname"]),
    ("dim_shariahcompliance", "shariah_key", ["shariah"]),
    ("dim_sector", "sector_key", ["sector"]),
    ("dim_date", "date_key", ["loaddate"]),
]


def _dim_sql(table: str, key: str, cols: list[str], source: str) -> str:
    nat = ", ".join(cols)
    cond = " AND ".join(f"d.{c} IS NOT DISTINCT FROM v.{c}" for c in cols)
    return f"""
{table}_new AS (
  SELECT {nat}, min({{'p': period, 'i': first_id}}) AS f FROM obs GROUP BY ALL
), {table}_m AS (
  SELECT {key}, {nat} FROM {source}
  UNION ALL
  SELECT (SELECT coalesce(max({key}), -1) FROM {source}) + row_number() OVER (ORDER BY f.p, f.i), {nat}
  FROM {table}_new v WHERE NOT EXISTS (SELECT 1 FROM {source} d WHERE {cond})
), {table}_k AS (
  SELECT {nat}, min({key}) AS {key} FROM {table}_m GROUP BY ALL
)"""


def _refresh_sql(batch_filter: str = "", period: str = "0", empty: bool = False) -> str:
    """New fact rows of a refresh: each distinct observation not yet in the fact,
    keyed against the merged dimensions, ids in (period, first staging id) order."""
    src = {t: (f"(SELECT * FROM {t} WHERE false)" if empty else t) for t, _, _ in _DIMENSIONS_SQL}
    fact = "(SELECT * FROM fact_marketwatch WHERE false)" if empty else "fact_marketwatch"
    ctes = [_OBS_SQL.format(batch_filter=batch_filter, period=period)]
    ctes += [_dim_sql(t, k, c, src[t]) for t, k, c in _DIMENSIONS_SQL]
    joins = "\n".join(
        f"LEFT JOIN {t}_k ON " + " AND ".join(f"o.{c} IS NOT DISTINCT FROM {t}_k.{c}" for c in cols)
        for t, _, cols in _DIMENSIONS_SQL
    )
    keyed = f"""
keyed AS (
  SELECT o.period, o.first_id, dim_bursacomp_k.company_key, dim_market_k.market_key,
         dim_shariahcompliance_k.shariah_key, dim_sector_k.sector_key, o.marketcap,
         {", ".join("o." + m for m in MEASURES)}, dim_date_k.date_key AS loaddate_key
  FROM obs o
  {joins}
), existing AS (
  SELECT f.* REPLACE (
    coalesce((SELECT min(c.company_key) FROM {src["dim_bursacomp"]} m JOIN {src["dim_bursacomp"]} c
              ON m.companyfullname IS NOT DISTINCT FROM c.companyfullname
             AND m.stockshortname IS NOT DISTINCT FROM c.stockshortname
             AND m.stockcode IS NOT DISTINCT FROM c.stockcode WHERE m.company_key = f.company_key), f.company_key)
      AS company_key,
    coalesce((SELECT min(c.date_key) FROM {src["dim_date"]} m JOIN {src["dim_date"]} c ON m.loaddate = c.loaddate
              WHERE m.date_key = f.loaddate_key), f.loaddate_key) AS loaddate_key)
  FROM {fact} f
), fresh AS (
  SELECT k.* FROM keyed k WHERE NOT EXISTS (
    SELECT 1 FROM existing e WHERE
    {" AND ".join(f"e.{c} IS NOT DISTINCT FROM k.{c}" for c in MARKET_WATCH.keyed_columns)})
)"""
    fact_cols = ", ".join(MARKET_WATCH.keyed_columns)
    return "WITH " + ",".join(ctes) + "," + keyed + f"""
SELECT CAST((SELECT coalesce(max(id), -1) FROM {fact}) + row_number() OVER (ORDER BY period, first_id) AS BIGINT)
       AS id, {fact_cols}
FROM fresh"""


MERGE_FACT_NEW_ROWS_SQL = _refresh_sql()
REFRESH_WAREHOUSE_FULL_SQL = f"SELECT * FROM fact_marketwatch UNION ALL ({MERGE_FACT_NEW_ROWS_SQL})"
REFRESH_WAREHOUSE_LATEST_SQL = (
    "SELECT * FROM fact_marketwatch UNION ALL ("
    + _refresh_sql("AND CAST(loaddatetime AS DATE) = (SELECT max(CAST(loaddatetime AS DATE)) FROM scrapcomp)")
    + ")"
)
INITIAL_WAREHOUSE_LOAD_SQL = _refresh_sql(empty=True)
REFRESH_TWO_BATCHES_SQL = (
    "SELECT * FROM fact_marketwatch UNION ALL ("
    + _refresh_sql(period=f"CASE WHEN loaddate <= DATE '{TWO_BATCH_SPLIT_DATE}' THEN 0 ELSE 1 END")
    + ")"
)
DAILY_BACKFILL_REPLAY_SQL = "SELECT * FROM fact_marketwatch UNION ALL (" + _refresh_sql(period="loaddate") + ")"
RESUME_REFRESH_AFTER_STOP_SQL = REFRESH_WAREHOUSE_FULL_SQL


def merge_fact_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the fact rows a full refresh adds, keyed against the merged dimensions."""
    staging = read_staging(spark, data_dir)
    result = refresh_warehouse(staging, read_warehouse(spark, data_dir))
    return result.new_facts


def _published_fact(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    store, _ = new_store(spark, data_dir)
    refresh_and_publish(read_staging(spark, data_dir), store, scope=scope, label=f"refresh-{scope}")
    return store.read().tables[MARKET_WATCH.fact]


def refresh_warehouse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every staging row into the given warehouse, check, publish; the new fact."""
    return _published_fact(spark, data_dir, "all")


def refresh_warehouse_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the latest load date's staging rows, check, publish; the new fact."""
    return _published_fact(spark, data_dir, "latest")


REFRESHED_MARKET_WATCH_SQL = f"""
WITH prev AS ({DENORMALIZED_MARKET_WATCH_SQL}), {_OBS_SQL.format(batch_filter="", period="0")}
SELECT * FROM prev
UNION ALL
SELECT {", ".join(NATURAL_COLUMNS)} FROM obs o WHERE NOT EXISTS (
  SELECT 1 FROM prev p WHERE {" AND ".join(f"p.{c} IS NOT DISTINCT FROM o.{c}" for c in NATURAL_COLUMNS)})
"""


def refreshed_market_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalized market watch of the version a full refresh publishes."""
    store, _ = new_store(spark, data_dir)
    refresh_and_publish(read_staging(spark, data_dir), store, label="refresh-all")
    wh = store.read()
    return denormalize(wh[MARKET_WATCH.fact], wh.tables)


def initial_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from staging alone, as a first run does; the fact."""
    store, _ = new_store(spark, None, "initial")
    refresh_and_publish(read_staging(spark, data_dir), store, label="initial")
    return store.read().tables[MARKET_WATCH.fact]


def refresh_two_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two scheduled refreshes split at a date, each publishing a version; the final fact."""
    store, _ = new_store(spark, data_dir)
    split = F.lit(TWO_BATCH_SPLIT_DATE).cast("date")
    replay_periods(read_staging(spark, data_dir), store,
                   lambda df: F.when(F.col("loaddate") <= split, 0).otherwise(1), label="batch", at_once=1)
    return store.read().tables[MARKET_WATCH.fact]


def daily_backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging one load date at a time, oldest first, publishing after each day."""
    store, _ = new_store(spark, data_dir)
    replay_periods(read_staging(spark, data_dir), store, lambda df: F.col("loaddate"), label="day")
    return store.read().tables[MARKET_WATCH.fact]


def refresh_rerun_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same staging twice; per table, rows differing between the two versions."""
    store, _ = new_store(spark, data_dir)
    staging = read_staging(spark, data_dir)
    first = refresh_and_publish(staging, store, label="first")
    second = refresh_and_publish(staging, store, label="second")
    a, b = store.read(first), store.read(second)
    frames = [
        spark.range(1).select(
            F.lit(t).alias("table_name"),
            F.lit(a[t].exceptAll(b[t]).count() + b[t].exceptAll(a[t]).count()).cast("long").alias("n"),
        )
        for t in MARKET_WATCH.tables
    ]
    return reduce(lambda x, y: x.unionByName(y), frames)



def legacy_refresh_reproduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as the original refresh rebuilds it: renumbered, companies found by code alone."""
    from starforge.plans.legacy import legacy_refresh

    tables = legacy_refresh(read_staging(spark, data_dir), read_warehouse(spark, data_dir))
    return tables[MARKET_WATCH.fact]


REFRESH_RERUN_UNCHANGED_SQL = "SELECT table_name, CAST(0 AS BIGINT) AS n FROM (VALUES " + ", ".join(
    f"('{t}')" for t in MARKET_WATCH.tables
) + ") AS t(table_name)"


def _replaced_keys_sql(table: str, key: str, cols: list[str]) -> str:
    """Each member's key with the smallest key among the members equal to it."""
    outer = "' ' || chr(9) || chr(10) || chr(13) || chr(160)"
    values = ", ".join(c if c == "loaddate" else f"lower(trim({c}, {outer}))" for c in cols)
    return f"""{table}_r AS (
  SELECT {key}, min(kept) AS kept FROM (SELECT {key}, min({key}) OVER (PARTITION BY {values}) AS kept FROM {table}) GROUP BY 1
)"""


_FACT_KEYS = {d.table: d.fact_key for d in MARKET_WATCH.dimensions}
MERGE_EQUAL_MEMBERS_SQL = f"""
WITH {", ".join(_replaced_keys_sql(*d) for d in _DIMENSIONS_SQL)}, pointed AS (
  SELECT f.* REPLACE ({", ".join(f"coalesce({t}_r.kept, f.{_FACT_KEYS[t]}) AS {_FACT_KEYS[t]}" for t, _, _ in _DIMENSIONS_SQL)})
  FROM fact_marketwatch f
  {" ".join(f"LEFT JOIN {t}_r ON f.{_FACT_KEYS[t]} = {t}_r.{key}" for t, key, _ in _DIMENSIONS_SQL)}
)
SELECT min(id) AS id, {", ".join(MARKET_WATCH.keyed_columns)} FROM pointed GROUP BY ALL
"""


def merge_equal_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge members that differ only by case or outer white space, publish; the cleaned fact."""
    store, _ = new_store(spark, data_dir)
    merge_and_publish(store)
    return store.read().tables[MARKET_WATCH.fact]


#: The period that ``restate_load_period`` restates.
RESTATED = (date(2024, 1, 2), date(2024, 3, 29))


def _restated_sql() -> str:
    """Facts outside the period, those in it that equal an observation, and the missing observations."""
    equal = " AND ".join(f"m.{c} IS NOT DISTINCT FROM o.{c}" for c in NATURAL_COLUMNS)
    inside = f"BETWEEN DATE '{RESTATED[0]}' AND DATE '{RESTATED[1]}'"
    joins = "\n".join(
        f"LEFT JOIN {t}_k ON " + " AND ".join(f"o.{c} IS NOT DISTINCT FROM {t}_k.{c}" for c in cols) for t, _, cols in _DIMENSIONS_SQL
    )
    keys = ", ".join(f"{t}_k.{key} AS {_FACT_KEYS[t]}" for t, key, _ in _DIMENSIONS_SQL if t != "dim_date")
    return f"""
WITH {_OBS_SQL.format(batch_filter=f"AND CAST(loaddatetime AS DATE) {inside}", period="0")},
{", ".join(_dim_sql(t, k, c, t) for t, k, c in _DIMENSIONS_SQL)}, mw AS ({market_watch_sql("id")})
SELECT f.* FROM fact_marketwatch f JOIN mw m ON m.id = f.id
WHERE m.loaddate IS NULL OR m.loaddate NOT {inside} OR EXISTS (SELECT 1 FROM obs o WHERE {equal})
UNION ALL
SELECT (SELECT max(id) FROM fact_marketwatch) + row_number() OVER (ORDER BY o.first_id), {keys}, o.marketcap,
       {", ".join("o." + m for m in MEASURES)}, dim_date_k.date_key
FROM obs o {joins}
WHERE NOT EXISTS (SELECT 1 FROM mw m WHERE {equal})
"""


RESTATE_LOAD_PERIOD_SQL = _restated_sql()


def restate_load_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the facts of the first quarter by what staging holds for it, publish; the new fact."""
    store, _ = new_store(spark, data_dir)
    restate_period(read_staging(spark, data_dir), store, *RESTATED)
    return store.read().tables[MARKET_WATCH.fact]


def warehouse_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that a full refresh followed by a merge of equal members changed."""
    store, given = new_store(spark, data_dir)
    refresh_and_publish(read_staging(spark, data_dir), store)
    return version_changes(store, given, merge_and_publish(store))
