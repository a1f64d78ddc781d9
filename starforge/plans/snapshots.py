"""A daily snapshot kept beside the warehouse's observations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast
from starforge.schema import COMPANY, MARKET_WATCH
from starforge.sources.store import WarehouseStore

#: Name under which a version keeps the snapshot.
SNAPSHOT = "daily_snapshot"
_DATE = MARKET_WATCH.dimension(MARKET_WATCH.date_dimension)
_CARRIED = tuple(c for c in MARKET_WATCH.keyed_columns if c != _DATE.fact_key)
COLUMNS = ("stockcode", "loaddate", "observed_on", "fact_id", *_CARRIED, _DATE.fact_key)


def daily_snapshot(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Each stock code's latest fact on every date of the date dimension, from its first fact on.

    A date's latest fact is the one with the largest id, and all values are that fact's: a
    missing measure is not filled from an older one.  Members of one stock code are one
    series.  Facts without a stock code or a date are left out.  A date held under several
    keys is one day with the smallest of them.

    Facts are reduced to one per stock code and date before they are ordered, so that a
    much-watched stock is no longer than the calendar.
    """
    codes = bounded_broadcast(dims[COMPANY.table].select(COMPANY.key, "stockcode").where("stockcode is not null"))
    dates = dims[_DATE.table].select(F.col(_DATE.key).alias(_DATE.fact_key), "loaddate").where("loaddate is not null")
    # As many rows as the calendar has dates.
    calendar = dates.groupBy("loaddate").agg(F.min(_DATE.fact_key).alias(_DATE.fact_key))
    calendar = calendar.withColumn("day", F.row_number().over(Window.orderBy("loaddate"))).checkpoint()
    days = bounded_broadcast(calendar)
    numbered = bounded_broadcast(dates.join(days.select("loaddate", "day"), "loaddate"))

    values = F.struct(F.col("loaddate").alias("observed_on"), F.col(MARKET_WATCH.fact_id).alias("fact_id"), *_CARRIED)
    latest = fact.join(numbered, _DATE.fact_key).join(codes, COMPANY.key).groupBy("stockcode", "day").agg(
        F.max_by(values, MARKET_WATCH.fact_id).alias("latest")
    )
    following = F.lead("day", 1, calendar.count() + 1).over(Window.partitionBy("stockcode").orderBy("day"))
    on_days = latest.withColumn("following", following).select("stockcode", "latest.*", F.explode(F.sequence("day", F.col("following") - 1)).alias("day"))
    return on_days.join(days, "day").select(*COLUMNS)


def publish_with_snapshot(store: WarehouseStore, label: str = "snapshot") -> dict:
    """Publish the newest version's tables together with their daily snapshot, as one version."""
    base = store.latest()
    if base is None:
        raise LookupError(f"no complete version in {store.root}")
    current = store.read(base)
    snapshot = daily_snapshot(current[MARKET_WATCH.fact], current.tables)
    return store.publish({}, base=base, label=label, checked=bool(base["checked"]), derived={SNAPSHOT: snapshot})
