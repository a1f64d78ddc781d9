"""Reports over the warehouse and staging: latest market watch, company history,
renamed companies, measure audits, late rows and per-day reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.measures import clean_measure, is_plain_decimal, trim_space
from starforge.operators.joins import bounded_broadcast, semi_join_null_safe
from starforge.operators.keys import prefix_aggregate
from starforge.operators.staging import clean_staging, with_load_date
from starforge.operators.warehouse import denormalize, facts_on_dates
from starforge.schema import COMPANY, MARKET_WATCH, MEASURES, StarSchema


def market_watch_latest_day(fact: DataFrame, dims: Mapping[str, DataFrame],
                            star: StarSchema = MARKET_WATCH) -> DataFrame:
    """The market watch of the latest load date that any fact carries.

    The latest date comes from the date keys the fact uses (a small
    distinct set), and only that date's facts are joined to the dimensions.
    """
    date_dim = star.dimension(star.date_dimension)
    dates = dims[star.date_dimension]
    used = fact.select(F.col(date_dim.fact_key).alias(date_dim.key)).distinct()
    latest = dates.join(used, date_dim.key, "left_semi").select(F.max(star.date_column)).scalar()
    day = dates.where(F.col(star.date_column) == latest).select(star.date_column)
    return denormalize(facts_on_dates(fact, day, dates, star), dims, star)


def company_price_history(fact: DataFrame, dims: Mapping[str, DataFrame], stockcode: str,
                          star: StarSchema = MARKET_WATCH) -> DataFrame:
    """Every fact of the members holding ``stockcode`` (any name), oldest first."""
    members = dims[COMPANY.table].where(F.col("stockcode") == F.lit(stockcode)).select(
        F.col(COMPANY.key).alias("__ck")
    )
    mine = fact.join(bounded_broadcast(members), fact[COMPANY.fact_key] == F.col("__ck"), "left_semi")
    return denormalize(mine, dims, star, keep=(star.fact_id,)).orderBy(star.date_column, star.fact_id)


def renamed_companies(companies: DataFrame) -> DataFrame:
    """Stock codes held by two or more company members, with their distinct names."""
    return (
        companies.groupBy("stockcode")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_set("companyfullname")).alias("names"),
            F.min(COMPANY.key).alias("first_key"),
        )
        .where(F.col("n") >= 2)
    )


def measure_parse_failures(staging: DataFrame, measures=MEASURES) -> DataFrame:
    """(id, column_name, text) for measure texts that are neither a plain number nor a dash."""
    stack = F.stack(F.lit(len(measures)), *[x for m in measures for x in (F.lit(m), F.col(m))])
    texts = staging.select("id", stack.alias("column_name", "text"))
    failing = texts.where(
        F.col("text").isNotNull() & ~is_plain_decimal("text") & (trim_space("text") != F.lit("-"))
    )
    # Rows sharing an id are copies: de-duplicate only the (few) failing texts.
    return failing.distinct()


def late_staging_rows(staging: DataFrame) -> DataFrame:
    """Staging ids stamped on an earlier date than some row with a smaller id.

    ``prior_max_date`` is the latest date among smaller ids: a running maximum
    in id order, computed bucket by bucket rather than in one task.
    """
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull())).select("id", "loaddate").distinct()
    rows = prefix_aggregate(rows, ["id"], F.col("loaddate"), "max", "prior_max_date")
    return rows.where(F.col("prior_max_date") > F.col("loaddate")).select("id", "loaddate", "prior_max_date")


def load_date_reconciliation(staging: DataFrame, fact: DataFrame, dims: Mapping[str, DataFrame],
                             star: StarSchema = MARKET_WATCH) -> DataFrame:
    """Per load date: staged rows, distinct observations, those already loaded, and new ones.

    Staged rows and loaded facts are grouped together by their natural columns, which finds
    the distinct observations and matches them with the facts in one aggregation.
    """
    clean, _ = clean_staging(staging)
    dates = clean.select(star.date_column).distinct()
    loaded = denormalize(facts_on_dates(fact, dates, dims[star.date_dimension], star), dims, star)
    cols = star.natural_columns
    rows = clean.select(*cols, F.lit(1).alias("staged"), F.lit(0).alias("loaded")).unionByName(
        loaded.select(*cols, F.lit(0).alias("staged"), F.lit(1).alias("loaded"))
    )
    seen = rows.groupBy(*cols).agg(F.sum("staged").alias("staged"), F.max("loaded").alias("loaded"))
    return seen.where(F.col("staged") > 0).groupBy(star.date_column).agg(
        F.sum("staged").alias("staged_rows"),
        F.count(F.lit(1)).alias("observations"),
        F.sum("loaded").cast("long").alias("already_loaded"),
        F.count_if(F.col("loaded") == 0).alias("new_facts"),
    )


def sector_daily_summary(fact: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH
                         ) -> DataFrame:
    """Per load date and sector: observations, distinct companies, lowest and highest last price.

    The dimensions are joined by key (broadcast after a size check) and the
    grouping is partially aggregated before its shuffle.
    """
    rows = denormalize(fact, dims, star, keep=(COMPANY.fact_key,))
    return rows.groupBy(star.date_column, "sector").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(COMPANY.fact_key).alias("companies"),
        F.min("lastprice").alias("min_lastprice"),
        F.max("lastprice").alias("max_lastprice"),
    )


def sector_daily_median(fact: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH
                        ) -> DataFrame:
    """The exact median last price of each sector on each load date; NULL without any price.

    Facts are first counted by date, sector and price.  The median is where the running
    total of these counts passes the middle, so a group is as large as its different prices.
    """
    rows = denormalize(fact, dims, star).where(F.col(star.date_column).isNotNull())
    group = [star.date_column, "sector"]
    prices = rows.groupBy(*group, "lastprice").agg(F.count("lastprice").alias("n"))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("lastprice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = prices.select(*group, "lastprice", F.sum("n").over(upto).alias("upto"), F.sum("n").over(whole).alias("total"))
    # With an odd number both are the middle price, else the two beside the middle.
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("lastprice")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("lastprice")))
    return prices.groupBy(*group).agg(((lower + upper) * F.lit(Decimal("0.5"))).cast("decimal(19,7)").alias("median_lastprice"))


def daily_price_bars(staging: DataFrame) -> DataFrame:
    """First, highest, lowest and last price per stock code and load date, and the close before.

    Only texts that are plain numbers count as prices, and repeated rows of one id count once.
    ``previous_close`` comes from the nearest earlier date on which the code has a price.
    """
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull()))
    rows = rows.select("id", "stockcode", "loaddate", "loaddatetime", clean_measure("lastprice").alias("price"))
    moment = F.struct("loaddatetime", "id")
    bars = rows.where(F.col("price").isNotNull()).groupBy("stockcode", "loaddate").agg(
        F.min_by("price", moment).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", moment).alias("close_price"),
        F.count_distinct("id").alias("prices"),
    )
    before = F.lag("close_price").over(Window.partitionBy("stockcode").orderBy("loaddate"))
    return bars.withColumn("previous_close", before).select(
        "stockcode", "loaddate", "open_price", "high_price", "low_price", "close_price", "previous_close", "prices"
    )


def company_profile_periods(staging: DataFrame) -> DataFrame:
    """Each stock code's names, market, compliance and sector with the dates they were valid.

    A date's profile is that of its last row.  Successive dates with equal profiles form one
    period; it ends the day before the next begins, and the last one is open (NULL).
    """
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull()))
    profile = F.struct("companyfullname", "stockshortname", "marketname", "shariah", "sector")
    days = rows.groupBy("stockcode", "loaddate").agg(F.max_by(profile, F.struct("loaddatetime", "id")).alias("profile"))
    by_date = Window.partitionBy("stockcode").orderBy("loaddate")
    periods = days.withColumn("before", F.lag("profile").over(by_date)).where(~F.col("profile").eqNullSafe(F.col("before")))
    return periods.select(
        "stockcode", F.col("loaddate").alias("valid_from"),
        F.date_sub(F.lead("loaddate").over(by_date), 1).alias("valid_to"), "profile.*",
    )


def company_rename_timeline(fact: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH
                            ) -> DataFrame:
    """For stock codes held by several company members: each member's first and last load date."""
    companies = dims[COMPANY.table]
    shared = companies.groupBy("stockcode").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = semi_join_null_safe(companies, shared, ["stockcode"])
    date_dim = star.dimension(star.date_dimension)
    dated = fact.select(COMPANY.fact_key, date_dim.fact_key).join(
        bounded_broadcast(dims[star.date_dimension].select(
            F.col(date_dim.key).alias(date_dim.fact_key), star.date_column)),
        date_dim.fact_key,
    )
    spans = dated.groupBy(COMPANY.fact_key).agg(
        F.min(star.date_column).alias("first_loaddate"), F.max(star.date_column).alias("last_loaddate")
    )
    return members.join(spans, COMPANY.key, "left").select(
        "stockcode", COMPANY.key, "companyfullname", "stockshortname", "first_loaddate", "last_loaddate"
    )
