"""Dimension merges, fact merges and the denormalized market watch.

Dimensions only grow.  A batch value that equals no member (exact text, NULL
equal to NULL) becomes a new member; existing keys never change, and new keys
continue from the largest existing key in the order the values were first
seen.  The fact gains each distinct cleaned observation that no existing fact
holds, keyed against the merged dimensions.

Ordering is by (period, smallest staging id).  A plain refresh has one period;
a replay of several batches or days gives each its period, which numbers
members and facts exactly as merging the periods one after another would.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_attributes
from starforge.operators.joins import anti_join_null_safe, bounded_broadcast, lookup_keys
from starforge.operators.keys import assign_keys, first_seen_in_period, next_key
from starforge.schema import MARKET_WATCH, Dimension, StarSchema

FIRST_PERIOD = "first_period"
FIRST_ID = "first_id"


@dataclass
class Warehouse:
    """The tables of one warehouse version.

    ``high_keys`` may carry the largest key of each table when the store knows
    it, which spares a scan of the fact to find where new ids start.
    """

    tables: dict[str, DataFrame]
    high_keys: dict[str, int | None] = field(default_factory=dict)
    checked: bool = False
    # True only for a warehouse known to hold no rows (a first load).
    empty: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def next_key(self, table: str, key: str) -> int:
        if table in self.high_keys:
            top = self.high_keys[table]
            return 0 if top is None else int(top) + 1
        return next_key(self.tables[table], key)

    def find_high_keys(self, keys: Mapping[str, str]) -> None:
        """Fill in the largest key of each table in ``keys`` (table to key column) not known yet.

        All missing maxima come from one job over the key columns only.
        """
        missing = [t for t in keys if t not in self.high_keys]
        if not missing:
            return
        parts = [
            self.tables[t].agg(F.max(keys[t]).cast("long").alias("k")).select(F.lit(t).alias("t"), "k")
            for t in missing
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for row in union.collect():
            self.high_keys[row["t"]] = row["k"]


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns in order (``df`` itself when it already fits)."""
    current = [(f.name, f.dataType) for f in df.schema.fields]
    if current == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def date_attributes(dim: Dimension, star: StarSchema) -> Callable[[DataFrame], DataFrame] | None:
    if dim.table == star.date_dimension:
        return lambda df: calendar_attributes(df, star.date_column)
    return None


def new_members(existing: DataFrame, batch: DataFrame, dim: Dimension, *,
                period_col: str = FIRST_PERIOD, order_col: str = FIRST_ID) -> DataFrame:
    """Distinct batch values of ``dim`` that no member holds, with first period and id.

    ``batch`` holds the dimension's natural columns plus ``period_col`` and
    ``order_col``; repeated values are fine.
    """
    values = first_seen_in_period(batch, dim.natural, F.col(period_col), order_col,
                                  period_alias=FIRST_PERIOD, alias="__o")
    return anti_join_null_safe(values, existing, dim.natural)


def key_members(new: DataFrame, dim: Dimension, start: int, *,
                attributes: Callable[[DataFrame], DataFrame] | None = None,
                known_rows: int | None = None) -> DataFrame:
    """Number new members from ``start`` in first-seen order; add attributes after de-duplication."""
    added = assign_keys(new, ["__o"], dim.key, start, groups=[FIRST_PERIOD], known_rows=known_rows)
    if attributes is not None:
        added = attributes(added)
    return added.select(*[F.col(f.name).cast(f.dataType) for f in dim.schema.fields], FIRST_PERIOD)


def merge_dimension(
    existing: DataFrame,
    batch: DataFrame,
    dim: Dimension,
    *,
    start: int | None = None,
    period_col: str = FIRST_PERIOD,
    order_col: str = FIRST_ID,
    attributes: Callable[[DataFrame], DataFrame] | None = None,
    known_new: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(merged dimension, added members with the period they were first seen in).

    Existing members keep their keys and values; unseen values get keys from
    ``start`` (default: largest existing key + 1).
    """
    new = new_members(existing, batch, dim, period_col=period_col, order_col=order_col)
    start = next_key(existing, dim.key) if start is None else start
    added = key_members(new, dim, start, attributes=attributes, known_rows=known_new)
    return conform(existing, dim.schema).unionByName(conform(added, dim.schema)), added


def key_lookup(dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """One key per natural value: the smallest, when several members share a value."""
    return dim_table.groupBy(*dim.natural).agg(F.min(dim.key).alias(dim.key))


def resolve_keys(obs: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH,
                 dim_rows: Mapping[str, int] | None = None, shared: set[str] | None = None) -> DataFrame:
    """Attach the five surrogate keys to each observation (NULL equal to NULL).

    ``shared`` names the dimensions where some natural value has several
    members (by default, all are assumed to); only those need the smallest
    key per value picked first.
    """
    out = obs
    for dim in star.dimensions:
        rows = None if dim_rows is None else dim_rows.get(dim.table)
        table = dims[dim.table]
        if shared is None or dim.table in shared:
            table = key_lookup(table, dim)
        out = lookup_keys(out, table, dim.natural, dim.key, key_alias=dim.fact_key, broadcast_rows=rows)
    return out


def canonical_fact_keys(fact: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH,
                        dim_rows: Mapping[str, int] | None = None, shared: set[str] | None = None) -> DataFrame:
    """Rewrite each fact key to the key ``resolve_keys`` gives its member's value.

    Members that share a natural value (a date loaded twice) then compare equal.
    NULL keys and keys with no member are kept as they are.  Only dimensions
    in ``shared`` (default: all) can need it.
    """
    out = fact
    for dim in star.dimensions:
        if shared is not None and dim.table not in shared:
            continue
        table = dims[dim.table]
        canon = key_lookup(table, dim)
        mapping = table.alias("m").join(
            canon.alias("c"),
            [F.col(f"m.{c}").eqNullSafe(F.col(f"c.{c}")) for c in dim.natural],
        ).select(F.col(f"m.{dim.key}").alias("__member"), F.col(f"c.{dim.key}").alias("__canon"))
        rows = None if dim_rows is None else dim_rows.get(dim.table)
        mapping = bounded_broadcast(mapping, known_rows=rows)
        out = (
            out.join(mapping, out[dim.fact_key] == mapping["__member"], "left")
            .withColumn(dim.fact_key, F.coalesce(F.col("__canon"), F.col(dim.fact_key)))
            .drop("__member", "__canon")
        )
    return out


# Most date keys a batch may list for partition pruning; more fall back to a join.
MAX_PRUNING_KEYS = 10_000


def facts_on_dates(fact: DataFrame, dates: DataFrame, date_table: DataFrame, star: StarSchema = MARKET_WATCH,
                   date_rows: int | None = None) -> DataFrame:
    """Facts whose date key belongs to one of ``dates`` (a column named as the date).

    Only those facts can equal an observation of the batch, so the anti-join
    never reads the fact's other days.  A batch spans a bounded number of
    days, so its date keys are listed in the filter, which prunes the fact's
    date-key partitions; beyond ``MAX_PRUNING_KEYS`` keys a semi-join is used.
    """
    date_dim = star.dimension(star.date_dimension)
    keys = date_table.join(dates, star.date_column, "left_semi").select(
        F.col(date_dim.key).alias("__date_key")
    ).distinct()
    listed = [r[0] for r in keys.limit(MAX_PRUNING_KEYS + 1).collect()]
    if len(listed) <= MAX_PRUNING_KEYS:
        return fact.where(F.col(date_dim.fact_key).isin(listed))
    keys = bounded_broadcast(keys, known_rows=date_rows)
    return fact.join(keys, fact[date_dim.fact_key] == keys["__date_key"], "left_semi")


def unseen_observations(
    obs_keyed: DataFrame,
    existing_fact: DataFrame,
    dims: Mapping[str, DataFrame],
    star: StarSchema = MARKET_WATCH,
    *,
    dim_rows: Mapping[str, int] | None = None,
    shared: set[str] | None = None,
) -> DataFrame:
    """Keyed observations whose ten keyed columns match no existing fact (NULL equal to NULL)."""
    date_rows = None if dim_rows is None else dim_rows.get(star.date_dimension)
    relevant = facts_on_dates(existing_fact, obs_keyed.select(star.date_column).distinct(),
                              dims[star.date_dimension], star, date_rows)
    relevant = canonical_fact_keys(relevant, dims, star, dim_rows, shared)
    return anti_join_null_safe(obs_keyed, relevant, star.keyed_columns)


def new_facts(
    obs_keyed: DataFrame,
    existing_fact: DataFrame,
    dims: Mapping[str, DataFrame],
    start: int,
    star: StarSchema = MARKET_WATCH,
    *,
    dim_rows: Mapping[str, int] | None = None,
    period_col: str = FIRST_PERIOD,
    order_col: str = FIRST_ID,
    shared: set[str] | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Observations whose ten keyed columns match no existing fact, with new ids.

    Ids continue from ``start`` in the order of (period, smallest staging id).
    """
    fresh = unseen_observations(obs_keyed, existing_fact, dims, star, dim_rows=dim_rows, shared=shared)
    return assign_keys(fresh, [order_col], star.fact_id, start, groups=[period_col], known_rows=known_rows)


def merge_fact(
    existing_fact: DataFrame,
    obs_keyed: DataFrame,
    dims: Mapping[str, DataFrame],
    star: StarSchema = MARKET_WATCH,
    *,
    start: int | None = None,
    dim_rows: Mapping[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(merged fact, added facts): every existing fact unchanged plus the unseen observations.

    ``obs_keyed`` are distinct observations with their keys (``resolve_keys``),
    ``first_period`` and ``first_id``; new ids continue from ``start``
    (default: largest existing id + 1).
    """
    start = next_key(existing_fact, star.fact_id) if start is None else start
    added = conform(new_facts(obs_keyed, existing_fact, dims, start, star, dim_rows=dim_rows), star.fact_schema)
    return conform(existing_fact, star.fact_schema).unionByName(added), added


def denormalize(fact: DataFrame, dims: Mapping[str, DataFrame], star: StarSchema = MARKET_WATCH,
                keep: tuple[str, ...] = (), dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Join the fact to its dimensions by key and return the natural columns.

    A NULL or unmatched key gives NULL attributes; no fact row is lost.
    ``keep`` names fact columns to return in front (such as the id).
    """
    out = fact
    for dim in star.dimensions:
        d = dims[dim.table].select(F.col(dim.key).alias("__k"), *dim.natural)
        rows = None if dim_rows is None else dim_rows.get(dim.table)
        d = bounded_broadcast(d, known_rows=rows)
        out = out.join(d, out[dim.fact_key] == d["__k"], "left").drop("__k")
    return out.select(*keep, *star.natural_columns)


@dataclass
class DimensionMerge:
    """All dimensions merged in one pass: the merged tables, added members and counts."""

    merged: dict[str, DataFrame]
    added: dict[str, DataFrame]
    rows: dict[str, int]
    high: dict[str, int | None]
    shared: set[str]
    new_counts: dict[str, int] = field(default_factory=dict)
    cached: list[DataFrame] = field(default_factory=list)  # to be released once nobody reads the tables


def existing_stats(previous: Warehouse, star: StarSchema = MARKET_WATCH) -> dict[str, dict]:
    """Row count, largest key and distinct natural values per dimension.

    One aggregation over the union of all dimensions, each value written as
    JSON with its NULLs, so a value repeated across members shows as fewer
    distinct values than rows.
    """
    parts = [
        previous[d.table].select(
            F.lit(d.table).alias("t"),
            F.to_json(F.struct(*d.natural), {"ignoreNullFields": "false"}).alias("v"),
            F.col(d.key).cast("long").alias("k"),
        )
        for d in star.dimensions
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.groupBy("t").agg(
        F.count(F.lit(1)).alias("n"), F.max("k").alias("k"), F.count_distinct("v").alias("v")
    ).collect()
    out = {r["t"]: r.asDict() for r in rows}
    # A dimension with no rows has no group.
    for d in star.dimensions:
        out.setdefault(d.table, {"t": d.table, "n": 0, "k": None, "v": 0})
    return out


def merge_dimensions(obs: DataFrame, previous: Warehouse, star: StarSchema = MARKET_WATCH, *,
                     single_period: bool = False, rows_per_task: int = 1_000_000) -> DimensionMerge:
    """Grow every dimension of ``previous`` with the values of ``obs`` in one pass.

    One grouping-sets aggregation finds the first (period, staging id) of each
    value of every dimension; each dimension's unseen values are found by a
    broadcast anti-join with its (size-checked) members; one window partitioned
    by dimension numbers them all, each from its own largest key + 1.  ``obs``
    holds the natural columns, ``first_period`` and ``first_id``.
    """
    dims = list(star.dimensions)
    if previous.empty:
        stats = {d.table: {"t": d.table, "n": 0, "k": None, "v": 0} for d in dims}
    else:
        stats = existing_stats(previous, star)
    natural = list(dict.fromkeys(c for d in dims for c in d.natural))
    if single_period:
        values = obs.groupingSets([list(d.natural) for d in dims], *natural).agg(
            F.grouping_id().alias("__g"), F.min(FIRST_PERIOD).alias("__p"), F.min(FIRST_ID).alias("__o")
        )
    else:
        level = obs.groupingSets([[*d.natural, FIRST_PERIOD] for d in dims], *natural, FIRST_PERIOD).agg(
            F.grouping_id().alias("__g"), F.min(FIRST_ID).alias("__o")
        )
        values = level.groupBy(*natural, "__g").agg(
            F.min(FIRST_PERIOD).alias("__p"), F.min_by("__o", FIRST_PERIOD).alias("__o")
        )
    # grouping_id sets a bit for every grouping column left out of a set.
    cols = [*natural] if single_period else [*natural, FIRST_PERIOD]
    gid = {d.table: sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in d.natural
                        and c != FIRST_PERIOD) for d in dims}
    # Existing members of all dimensions in the same layout as ``values`` (other
    # dimensions' columns NULL), so one null-safe anti-join finds every unseen value.
    index = {gid[d.table]: i for i, d in enumerate(dims)}
    member_parts = [
        previous[d.table].select(
            F.lit(gid[d.table]).cast("long").alias("__g"),
            *[(F.col(c) if c in d.natural else F.lit(None).cast(obs.schema[c].dataType)).alias(c) for c in natural],
        )
        for d in dims
    ]
    members = member_parts[0]
    for p in member_parts[1:]:
        members = members.unionByName(p)
    members = bounded_broadcast(members, known_rows=sum(stats[d.table]["n"] for d in dims))
    fresh = anti_join_null_safe(values.withColumn("__g", F.col("__g").cast("long")), members, ["__g", *natural])
    dim_index = F.lit(None).cast("int")
    for g, i in index.items():
        dim_index = F.when(F.col("__g") == g, F.lit(i)).otherwise(dim_index)
    new = fresh.select(dim_index.alias("__d"), *natural, "__p", "__o")
    # Checkpointed: later plans read the (small) new members, not the plan that found them.
    new = new.checkpoint()
    counts = {r["__d"]: r["n"] for r in new.groupBy("__d").agg(F.count(F.lit(1)).alias("n")).collect()}
    merged, added, rows, high, shared = {}, {}, {}, {}, set()
    starts = {d.table: previous.high_keys.get(d.table, stats[d.table]["k"]) for d in dims}
    if all(counts.get(i, 0) <= rows_per_task for i in range(len(dims))):
        # Counts above bound each dimension's numbering window to one task.
        w = Window.partitionBy("__d").orderBy("__p", "__o")
        # Numbered once for all dimensions, which each read their own part.
        numbered = new.withColumn("__r", F.row_number().over(w) - 1).persist()
    else:
        numbered = None
    for i, d in enumerate(dims):
        start = 0 if starts[d.table] is None else int(starts[d.table]) + 1
        if numbered is not None:
            keyed = numbered.where(F.col("__d") == i).withColumn(d.key, F.lit(start).cast("long") + F.col("__r"))
        else:
            keyed = assign_keys(new.where(F.col("__d") == i), ["__o"], d.key, start, groups=["__p"],
                                known_rows=counts.get(i, 0))
        keyed = keyed.withColumnRenamed("__p", FIRST_PERIOD)
        attrs = date_attributes(d, star)
        if attrs is not None:
            keyed = attrs(keyed)
        added[d.table] = keyed.select(*[F.col(f.name).cast(f.dataType) for f in d.schema.fields], FIRST_PERIOD)
        merged[d.table] = conform(previous[d.table], d.schema).unionByName(conform(added[d.table], d.schema))
        n_new = counts.get(i, 0)
        rows[d.table] = stats[d.table]["n"] + n_new
        high[d.table] = start + n_new - 1 if n_new else starts[d.table]
        if stats[d.table]["v"] < stats[d.table]["n"]:
            shared.add(d.table)
    new_counts = {d.table: counts.get(i, 0) for i, d in enumerate(dims)}
    return DimensionMerge(merged, added, rows, high, shared, new_counts, [] if numbered is None else [numbered])
