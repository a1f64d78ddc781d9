"""Price indices over groups of stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.measures import trim_space
from starforge.operators.joins import bounded_broadcast
from starforge.operators.staging import with_load_date

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def sector_index(staging: DataFrame) -> DataFrame:
    """A price index per sector and load date, weighted by market capitalisation, from 100.

    A stock counts in the sector of its last earlier close, with that close's capitalisation,
    and as unchanged on dates that it misses.  Rows without a positive price and a
    capitalisation in millions or billions are left out.  A date on which a sector has no
    members has no row.

    Stocks are never repeated for every date.  A close enters its sector's sums once and
    leaves them when the next one takes its place, so that the work grows with the closes.
    """
    cap, price = trim_space("marketcap"), trim_space("lastprice")
    number = F.regexp_extract(cap, f"^({_NUMBER})[mMbB]$", 1).try_cast("decimal(24,9)")
    rows = with_load_date(staging.where(F.col("loaddatetime").isNotNull())).select(
        "stockcode", "loaddate", "loaddatetime", "id", "sector",
        F.when(price.rlike(f"^{_NUMBER}$"), price.try_cast("double")).alias("price"),
        (number * F.when(F.lower(F.right(cap, F.lit(1))) == "b", 1000).otherwise(1)).cast("decimal(28,9)").alias("weight"),
    ).where("price > 0 and weight > 0")
    close = F.max_by(F.struct("sector", "price", "weight"), F.struct("loaddatetime", "id")).alias("close")
    closes = rows.groupBy("stockcode", "loaddate").agg(close).select("stockcode", "loaddate", "close.*")

    later = Window.partitionBy("stockcode").orderBy("loaddate")
    closes = closes.withColumns({"next_date": F.lead("loaddate").over(later), "next_price": F.lead("price").over(later)})
    none = F.lit(0).cast("decimal(28,9)")
    enters = F.struct(
        F.col("loaddate").alias("loaddate"), F.lit(1).alias("members"), F.col("weight").alias("weight"),
        none.alias("replaced"), F.lit(0.0).alias("moved"),
    )
    leaves = F.struct(
        F.col("next_date").alias("loaddate"), F.lit(-1).alias("members"), (-F.col("weight")).alias("weight"),
        F.col("weight").alias("replaced"), (F.col("weight").cast("double") * F.col("next_price") / F.col("price")).alias("moved"),
    )
    sums = closes.select("sector", F.inline(F.array(enters, leaves))).where("loaddate is not null")
    sums = sums.groupBy("sector", "loaddate").agg(*(F.sum(c).alias(c) for c in ("members", "weight", "replaced", "moved"))).checkpoint()

    # As many rows as the calendar has dates.
    calendar = sums.select("loaddate").distinct().select("loaddate", F.row_number().over(Window.orderBy("loaddate")).alias("day")).checkpoint()
    days = calendar.count()
    by_date = Window.partitionBy("sector").orderBy("loaddate")
    earlier, so_far = by_date.rowsBetween(Window.unboundedPreceding, -1), by_date.rowsBetween(Window.unboundedPreceding, 0)
    weight = F.sum("weight").over(earlier)
    change = ((weight - F.col("replaced")).cast("double") + F.col("moved")) / F.nullif(weight.cast("double"), F.lit(0.0))
    steps = sums.join(bounded_broadcast(calendar), "loaddate").select(
        "sector", "loaddate", "day", change.alias("change"), F.lead("day", 1, days + 1).over(by_date).alias("next_day"),
        F.sum("members").over(earlier).alias("members"), F.sum("members").over(so_far).alias("members_after"),
    )
    steps = steps.withColumn("index_value", 100 * F.coalesce(F.product("change").over(so_far), F.lit(1.0)))
    # Until the sector's next close, every date repeats the index.
    filled = steps.withColumn("on_day", F.explode(F.sequence("day", F.col("next_day") - 1)))
    members = F.when(F.col("on_day") == F.col("day"), F.col("members")).otherwise(F.col("members_after"))
    filled = filled.select("sector", F.col("on_day").alias("day"), members.alias("members"), "index_value").where("members > 0")
    return filled.join(bounded_broadcast(calendar), "day").select("loaddate", "sector", "members", "index_value")
