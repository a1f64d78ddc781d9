"""The original refresh, reproduced for comparison with the incremental one.

The original job re-reads everything on every run: its extract keeps all
staging rows (a left join to the latest timestamp that filters nothing), each
dimension is rebuilt from its old values followed by the batch values,
de-duplicated in first-occurrence order and renumbered from 0, and the fact
is rebuilt from the denormalized old fact plus the batch, renumbered from 0,
with companies looked up on stock code alone.  A renamed company therefore
multiplies its facts and repeats their ids; ``code_lookup_fanout_report``
shows which.  Load dates are real dates on both sides and rows without a load
time are set aside, two faults of the original that are not reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_attributes
from starforge.operators.joins import lookup_keys
from starforge.operators.keys import assign_keys, first_seen_in_period
from starforge.operators.staging import clean_staging, join_latest_date
from starforge.operators.warehouse import Warehouse, conform, denormalize
from starforge.schema import COMPANY, MARKET_WATCH, StarSchema
from starforge.session import scratch_path

_SRC, _SEQ = "__src", "__seq"


def _first_occurrence(values: DataFrame, cols) -> DataFrame:
    """DISTINCT over ``cols`` keeping the first (source, sequence) position (hash aggregations)."""
    return first_seen_in_period(values, cols, F.col(_SRC), _SEQ, period_alias=_SRC, alias=_SEQ)


def legacy_refresh(staging: DataFrame, previous: Warehouse, star: StarSchema = MARKET_WATCH) -> dict[str, DataFrame]:
    """The six tables as the original refresh would rebuild them."""
    extract = join_latest_date(staging).drop("max_date")
    batch, _ = clean_staging(extract)
    dims: dict[str, DataFrame] = {}
    for dim in star.dimensions:
        cols = [f for f in dim.schema.fieldNames() if f != dim.key]
        old = previous[dim.table].select(*cols, F.lit(0).alias(_SRC), F.col(dim.key).cast("long").alias(_SEQ))
        new = batch.select(*dim.natural, F.lit(1).alias(_SRC), F.col("id").alias(_SEQ))
        if dim.table == star.date_dimension:
            new = calendar_attributes(new, star.date_column).select(*cols, _SRC, _SEQ)
            old = old.dropna(subset=cols)
        firsts = _first_occurrence(old.unionByName(new), cols)
        keyed = assign_keys(firsts, [_SEQ], dim.key, 0, groups=[_SRC])
        dims[dim.table] = conform(keyed, dim.schema).persist()
    old_fact = denormalize(previous[star.fact], previous.tables, star, keep=(star.fact_id,))
    old_rows = old_fact.select(*star.natural_columns, F.lit(0).alias(_SRC), F.col(star.fact_id).alias(_SEQ))
    new_rows = batch.select(*star.natural_columns, F.lit(1).alias(_SRC), F.col("id").alias(_SEQ))
    rows = _first_occurrence(old_rows.unionByName(new_rows), star.natural_columns)
    # Numbering reads the rows several times; stored, they are joined and de-duplicated only once.
    path = scratch_path(staging.sparkSession, "legacy-observations")
    rows.write.parquet(path)
    rows = staging.sparkSession.read.schema(rows.schema).parquet(path)
    fact = assign_keys(rows, [_SEQ], star.fact_id, 0, groups=[_SRC])
    for dim in star.dimensions:
        on = ["stockcode"] if dim.table == COMPANY.table else list(dim.natural)
        fact = lookup_keys(fact, dims[dim.table], on, dim.key, key_alias=dim.fact_key)
    return {**dims, star.fact: conform(fact, star.fact_schema)}
