"""Restating a period: its facts become what staging holds for it.

A refresh only adds facts, so a wrong observation stays beside the corrected one.  Restating
replaces the period's date partitions of the fact as a whole; all other partitions stay where
they are, and the version before remains readable.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.checks import integrity_report
from starforge.operators.joins import anti_join_null_safe, semi_join_null_safe
from starforge.operators.keys import assign_keys
from starforge.operators.staging import with_load_date
from starforge.operators.warehouse import FIRST_ID, FIRST_PERIOD, Warehouse, conform, denormalize, merge_dimensions, resolve_keys
from starforge.plans.refresh import RefreshResult, observations, require_clean
from starforge.session import checkpoint_root
from starforge.sources.store import WarehouseStore


def restate_period(staging: DataFrame, store: WarehouseStore, first: date, last: date, label: str = "restate") -> dict:
    """Publish a version whose facts from ``first`` to ``last`` are the observations in ``staging``.

    A fact of the period stays, unchanged, if its twelve natural values equal an observation,
    NULL equal to NULL; otherwise it goes.  Observations without such a fact are added, with
    ids after the largest one in the order of their first staging row.  Dimensions keep their
    members and gain the unseen values.  Facts of other dates and without a date stay.

    The new version is published only if its keys pass all checks.  Restating again changes
    nothing.  Needs a published version.
    """
    star = store.star
    checkpoint_root(store.spark)
    base = store.latest()
    previous = store.read(base)
    dated = with_load_date(staging.where(F.col("loaddatetime").isNotNull()))
    obs, _ = observations(dated.where(F.col("loaddate").between(first, last)).drop("loaddate"), star)
    obs = obs.checkpoint()
    previous.find_high_keys({star.fact: star.fact_id})
    dims = merge_dimensions(obs, previous, star, single_period=True)

    day = star.dimension(star.date_dimension)
    in_period = dims.merged[day.table].where(F.col(star.date_column).between(first, last))
    keys = [r[0] for r in in_period.select(day.key).distinct().orderBy(day.key).collect()]  # as many as the period has dates
    facts = conform(previous[star.fact], star.fact_schema).where(F.col(day.fact_key).isin(keys))
    shown = denormalize(facts.withColumn("__fact", F.struct(*star.fact_columns)), dims.merged, star, keep=("__fact",), dim_rows=dims.rows)
    shown = shown.checkpoint()
    kept = semi_join_null_safe(shown, obs, star.natural_columns).select("__fact.*")
    missing = anti_join_null_safe(obs, shown, star.natural_columns)
    start = previous.next_key(star.fact, star.fact_id)
    keyed = resolve_keys(missing, dims.merged, star, dims.rows, shared=dims.shared).checkpoint()
    count = keyed.count()
    added = assign_keys(keyed, [FIRST_ID], star.fact_id, start, known_rows=count)
    restated = conform(kept, star.fact_schema).unionByName(conform(added, star.fact_schema)).checkpoint()

    high = dims.high | {star.fact: start + count - 1}
    tables = dims.merged | {star.fact: restated}
    report = integrity_report(tables, star, fact=restated, dim_rows=dims.rows)
    require_clean(RefreshResult(Warehouse(tables, high, checked=False), dims.added, None, report, dims.rows, star))
    grown = {t: df.drop(FIRST_PERIOD) for t, df in dims.added.items() if dims.new_counts[t]}
    version = store.publish_restated(grown, day.fact_key, keys, restated, base=base, label=label, high_keys=high,
                                     checked=bool(base["checked"]))
    for df in dims.cached:
        df.unpersist()
    return version
