"""Checks of scraped and loaded data: odd prices, missing days, misspelt names, outdated profiles.

One watched stock can hold a tenth of all rows.  Each check therefore first reduces rows to one
per stock code and date, so that what a window orders for one stock is as long as its history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.measures import clean_measure
from starforge.operators.joins import bounded_broadcast
from starforge.operators.staging import with_load_date
from starforge.operators.warehouse import denormalize
from starforge.plans.reports import daily_price_bars
from starforge.schema import COMPANY, MARKET_WATCH, StarSchema

#: What a stock is called and how it is classed.
PROFILE = ("companyfullname", "stockshortname", "marketname", "shariah", "sector")
#: Closes that make a stock's usual level; an odd number has a middle one.
LEVEL_DAYS = 21


def unusual_prices(staging: DataFrame, days: int = LEVEL_DAYS, deviations: int = 10, percent: int = 10) -> DataFrame:
    """Scraped prices far from the median of the stock's last ``days`` closes (an odd number).

    Far is more than ``deviations`` times the median deviation of these closes, and more than
    ``percent`` per cent of their median.  Only dates before the price's own count, and a price
    with fewer earlier closes is not judged.  Repeated rows of one id count once.
    """
    before = Window.partitionBy("stockcode").orderBy("loaddate").rowsBetween(-days, -1)
    middle = days // 2
    level = daily_price_bars(staging).select("stockcode", "loaddate", F.array_sort(F.collect_list("close_price").over(before)).alias("closes"))
    level = level.where(F.size("closes") == days).withColumn("usual_price", F.get("closes", F.lit(middle)))
    apart = F.array_sort(F.transform("closes", lambda close: F.abs(close - F.col("usual_price"))))
    level = level.select("stockcode", "loaddate", "usual_price", F.get(apart, F.lit(middle)).cast("decimal(18,6)").alias("usual_deviation"))
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull()))
    prices = rows.select("id", "stockcode", "loaddate", clean_measure("lastprice").alias("price")).where(F.col("price").isNotNull())
    off = F.abs(F.col("price") - F.col("usual_price"))
    far = (off > F.col("usual_deviation") * deviations) & (off * 100 > F.abs("usual_price") * percent)
    return prices.join(level, ["stockcode", "loaddate"]).where(far).distinct().select(
        "id", "stockcode", "loaddate", "price", "usual_price", "usual_deviation"
    )


def missing_trading_days(staging: DataFrame) -> DataFrame:
    """Each unbroken run of trading days on which a stock code has no row after its first one.

    A trading day is a weekday on which any stock has a row.  Days are numbered, so a run is a
    jump between the numbers of a stock's successive days; the last one is open when it
    reaches the last trading day (``still_missing``).
    """
    seen = with_load_date(staging.where(F.col("loaddatetime").isNotNull())).select("stockcode", "loaddate").distinct()
    weekday = F.weekday("loaddate") < 5
    # As many rows as the calendar has dates; a weekend date has the number of the trading day before it.
    calendar = seen.select("loaddate").distinct().select("loaddate", F.sum(weekday.cast("int")).over(Window.orderBy("loaddate")).alias("day")).checkpoint()
    last = calendar.agg(F.coalesce(F.max("day"), F.lit(0))).first()[0]
    dated = calendar.where(weekday)
    of_stock = Window.partitionBy("stockcode")
    numbered = seen.join(bounded_broadcast(calendar), "loaddate").withColumn("first", F.min("loaddate").over(of_stock))
    numbered = numbered.where(weekday | (F.col("loaddate") == F.col("first")))
    following = F.lead("day").over(of_stock.orderBy("loaddate"))
    runs = numbered.select(
        "stockcode", (F.col("day") + 1).alias("from_day"), (F.coalesce(following, F.lit(last + 1)) - 1).alias("to_day"),
        following.isNull().alias("still_missing"),
    ).where("to_day >= from_day")
    for end in ("from", "to"):
        named = dated.select(F.col("day").alias(f"{end}_day"), F.col("loaddate").alias(f"missing_{end}"))
        runs = runs.join(bounded_broadcast(named), f"{end}_day")
    missing = (F.col("to_day") - F.col("from_day") + 1).cast("long").alias("missing_days")
    return runs.select("stockcode", "missing_from", "missing_to", missing, "still_missing")


def facts_with_valid_profile(staging: DataFrame, fact: DataFrame, dims: Mapping[str, DataFrame],
                             star: StarSchema = MARKET_WATCH) -> DataFrame:
    """Each fact beside the profile that its stock code had on its date, by the staging rows up to then.

    ``agrees`` tells whether the fact's own dimension members say the same, NULL equal to NULL.
    Facts without a stock code or date, or from before the code's first row, get NULL.

    The dates that facts ask for are sorted among those of the staging rows, and each takes the
    last profile before it: an equi-join on code and date then serves all facts.
    """
    profile = F.struct(*PROFILE)
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull()))
    known = rows.groupBy("stockcode", "loaddate").agg(F.max_by(profile, F.struct("loaddatetime", "id")).alias("profile"))
    recorded = denormalize(fact, dims, star, keep=(star.fact_id,))
    asked = recorded.select("stockcode", "loaddate").dropna().distinct()
    days = known.join(asked, ["stockcode", "loaddate"], "full")
    so_far = Window.partitionBy("stockcode").orderBy("loaddate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = days.select("stockcode", "loaddate", F.last("profile", ignorenulls=True).over(so_far).alias("valid"))
    agrees = F.when(F.col("valid").isNotNull(), F.col("valid").eqNullSafe(profile))
    return recorded.join(valid, ["stockcode", "loaddate"], "left").select(
        star.fact_id, "stockcode", "loaddate", *(F.col(f"valid.{c}").alias(f"valid_{c}") for c in PROFILE), agrees.alias("agrees")
    )


def _without(name: Column, at: Column) -> Column:
    """``name`` without the character at a position."""
    return F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name)))


def _swapped(name: Column, at: Column) -> Column:
    """``name`` with the character at a position and the next one swapped."""
    one = F.lit(1)
    return F.concat(F.substring(name, one, at - 1), F.substring(name, at + 1, one), F.substring(name, at, one), F.substring(name, at + 2, F.length(name)))


def similar_company_names(companies: DataFrame) -> DataFrame:
    """Pairs of company names that one typing error turns into each other.

    An error adds, removes or replaces a character or swaps two neighbours.  Case and white
    space make no difference.  Names so close share a text once a character is left out
    of one or both, so only names with an equal one are compared.
    """
    name = F.btrim(F.regexp_replace(F.lower("companyfullname"), "[ \\t\\n\\u000b\\f\\r\\u00a0]+", " "))
    names = companies.select(name.alias("name"), COMPANY.key, "stockcode").where("name != ''")
    names = names.groupBy("name").agg(F.min(COMPANY.key).alias("key"), F.collect_set("stockcode").alias("codes"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.xxhash64(_without(F.col("name"), at)))
    variants = names.select("name", "key", "codes", F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64("name")))).alias("variant"))
    a, b = (variants.select("variant", *(F.col(c).alias(f"{c}_{side}") for c in ("name", "key", "codes"))) for side in "ab")
    edits = F.levenshtein("name_a", "name_b", 2)
    swap = F.exists(F.sequence(F.lit(1), F.length("name_a") - 1), lambda at: _swapped(F.col("name_a"), at) == F.col("name_b"))
    close = (edits == 1) | F.when((edits == 2) & (F.length("name_a") == F.length("name_b")) & (F.length("name_a") > 1), swap).otherwise(False)
    pairs = a.join(b, "variant").where("name_a < name_b").where(close)
    return pairs.select("name_a", "name_b", "key_a", "key_b", F.arrays_overlap("codes_a", "codes_b").alias("same_code")).distinct()
