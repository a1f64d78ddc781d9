"""A versioned warehouse store with atomic publishes.

Layout under the store's root folder::

    data/<uuid>/<table>/...   table data written by one publish
    _log/                     one Parquet row per complete version

A publish writes every table of the new version into a fresh ``data/<uuid>``
folder and only then appends the version's row to ``_log``; that row is the
completion mark.  Readers follow the newest logged version, so a stopped or
failed publish is never read, and a publish that reads the previous version
never overwrites it.  A version lists, per table, the folders that make it up:
an unchanged table is shared with the previous version, and facts a refresh
adds are one more folder next to the old ones, so a publish writes only what
is new.  One writer per store is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.warehouse import Warehouse, conform
from starforge.schema import MARKET_WATCH, StarSchema, table_schema

# What a version keeps beside its tables has a name with this in front.  The next version doesn't take it over.
BESIDE = "_"
# Name under which a version lists the staging rows it rejected.
REJECTS = f"{BESIDE}rejects"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("manifest", T.StringType()),
        T.StructField("high_keys", T.StringType()),
        T.StructField("checked", T.BooleanType()),
    ]
)


class WarehouseStore:
    """Publish and read complete versions of a star schema under ``root``."""

    def __init__(self, spark: SparkSession, root: str, star: StarSchema = MARKET_WATCH,
                 partition_by: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.star = star
        # The fact is stored by date key, so a refresh reads only the days it touches.
        default = {star.fact: star.dimension(star.date_dimension).fact_key}
        self.partition_by = dict(default if partition_by is None else partition_by)

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self) -> DataFrame | None:
        """All complete versions, or None for an empty store."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def labels(self) -> set[str]:
        """The labels of all complete versions."""
        log = self.log()
        return set() if log is None else {row.label for row in log.select("label").distinct().collect()}

    def latest(self, label_prefix: str | None = None) -> dict | None:
        """The newest complete version's log row as a dict (optionally by label prefix)."""
        log = self.log()
        if log is None:
            return None
        if label_prefix is not None:
            log = log.where(F.col("label").startswith(label_prefix))
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def _read_segment(self, name: str, segment: str | dict) -> DataFrame:
        """One folder of a table: a path, a period-partitioned folder read up to a period,
        or another segment without the rows that a later folder replaces."""
        schema = table_schema(name, self.star)
        if isinstance(segment, dict) and "replaced" in segment:
            column = F.col(segment["column"])  # the partition column, so replaced partitions aren't read
            return self._read_segment(name, segment["segment"]).where(column.isNull() | ~column.isin(segment["replaced"]))
        if isinstance(segment, str):
            return conform(self.spark.read.schema(schema).parquet(segment), schema)
        df = self.spark.read.parquet(segment["path"])
        column, upto = segment["column"], segment["upto"]
        # A filter on the partition column: only the folders up to that period are read.
        df = df.where(F.col(column) <= F.lit(upto).cast(df.schema[column].dataType))
        return conform(df, schema)

    def read(self, version: dict | None = None) -> Warehouse:
        """The tables of ``version`` (default: the newest complete one)."""
        version = self.latest() if version is None else version
        if version is None:
            raise LookupError(f"no complete version in {self.root}")
        manifest = json.loads(version["manifest"])
        tables = {
            name: reduce(lambda a, b: a.unionByName(b), [self._read_segment(name, p) for p in paths])
            for name, paths in manifest.items()
            if not name.startswith(BESIDE)
        }
        high = json.loads(version["high_keys"] or "{}")
        return Warehouse(tables, high, bool(version["checked"]))

    def derived(self, name: str, version: dict | None = None) -> DataFrame | None:
        """The table ``name`` derived from ``version`` (default: the newest), or None if it kept none."""
        version = self.latest() if version is None else version
        paths = json.loads(version["manifest"]).get(f"{BESIDE}{name}") if version else None
        return self.spark.read.parquet(*paths) if paths else None

    def rejects(self, version: dict | None = None) -> DataFrame | None:
        """The staging rows that ``version`` (default: the newest) rejected, or None if it kept none."""
        return self.derived(REJECTS.removeprefix(BESIDE), version)

    def _base_manifest(self, base: dict | None) -> dict:
        """The table folders that a version over ``base`` starts from."""
        tables = {} if base is None else json.loads(base["manifest"])
        return {k: list(v) for k, v in tables.items() if not k.startswith(BESIDE)}

    def _commit(self, manifest: dict, label: str, high_keys: Mapping[str, int | None], checked: bool) -> dict:
        return self._commit_many([(manifest, label, high_keys)], checked)[0]

    def _commit_many(self, entries: Sequence[tuple[dict, str, Mapping[str, int | None]]], checked: bool) -> list[dict]:
        """Append log rows for complete versions, numbered after the newest one, in one write."""
        last = self.latest()
        first = 0 if last is None else last["version"] + 1
        now = datetime.now()
        rows = [
            {
                "version": first + i,
                "label": label,
                "committed_at": now,
                "manifest": json.dumps(manifest, sort_keys=True),
                "high_keys": json.dumps(dict(keys), sort_keys=True),
                "checked": checked,
            }
            for i, (manifest, label, keys) in enumerate(entries)
        ]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return rows

    def _write(self, df: DataFrame, name: str, path: str, extra_partition: str | None = None) -> None:
        parts = [c for c in (extra_partition, self.partition_by.get(name)) if c]
        if parts:
            # Few files per partition value; adaptive execution splits large ones.
            writer = df.hint("rebalance", *parts).write.mode("errorifexists").partitionBy(*parts)
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(path)

    def adopt(self, paths: Mapping[str, str], label: str = "adopted") -> dict:
        """Log existing table folders or files as a version without copying them."""
        return self._commit({k: [v] for k, v in paths.items()}, label, {}, False)

    def publish(
        self,
        replace: Mapping[str, DataFrame],
        append: Mapping[str, DataFrame] | None = None,
        *,
        base: dict | None = None,
        label: str = "publish",
        high_keys: Mapping[str, int | None] | None = None,
        checked: bool = False,
        rejects: DataFrame | None = None,
        derived: Mapping[str, DataFrame] | None = None,
    ) -> dict:
        """Write a new version and mark it complete.

        ``replace`` tables are written whole; ``append`` tables are the rows
        added to the ``base`` version's table; other tables are carried over
        from ``base``.  ``rejects`` and tables ``derived`` from this version are kept beside
        them.  The log row is written last.
        """
        append = append or {}
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        manifest = self._base_manifest(base)
        for name, df in replace.items():
            path = f"{folder}/{name}"
            self._write(conform(df, table_schema(name, self.star)), name, path)
            manifest[name] = [path]
        for name, df in append.items():
            path = f"{folder}/{name}"
            self._write(conform(df, table_schema(name, self.star)), name, path)
            manifest[name] = [*manifest.get(name, []), path]
        beside = dict(derived or {})
        if rejects is not None:
            beside[REJECTS.removeprefix(BESIDE)] = rejects
        for name, df in beside.items():
            manifest[f"{BESIDE}{name}"] = [f"{folder}/{name}"]
            df.write.parquet(f"{folder}/{name}")
        missing = set(self.star.tables) - set(manifest)
        if missing:
            raise ValueError(f"version lacks tables: {sorted(missing)}")
        keys = {} if base is None else json.loads(base["high_keys"] or "{}")
        keys.update(high_keys or {})
        return self._commit(manifest, label, keys, checked)

    def publish_restated(self, append: Mapping[str, DataFrame], column: str, values: Sequence, rows: DataFrame, *,
                         base: dict, label: str, high_keys: Mapping[str, int | None], checked: bool = False) -> dict:
        """Write a version in which ``rows`` are all the fact's rows with ``column`` among ``values``.

        The fact's other rows stay in their folders, which the new version reads without the
        replaced partitions; ``base`` goes on reading them whole.  ``append`` adds rows to
        other tables, as in :meth:`publish`.
        """
        manifest, fact = self._base_manifest(base), self.star.fact
        kept = [{"segment": segment, "column": column, "replaced": list(values)} for segment in manifest[fact]]
        restated = {**base, "manifest": json.dumps({**manifest, fact: kept})}
        return self.publish({}, {**append, fact: rows}, base=restated, label=label, high_keys=high_keys, checked=checked)

    def publish_series(
        self,
        append: Mapping[str, DataFrame],
        periods: Sequence,
        period_col: str,
        *,
        base: dict | None = None,
        label: str = "series",
        high_keys_by_period: Sequence[Mapping[str, int | None]] | None = None,
        checked: bool = False,
    ) -> list[dict]:
        """Publish one version per period, each adding the rows of periods up to it.

        Each table's added rows are written once, partitioned by ``period_col``;
        then a version per period is logged, in order and in one log write,
        listing the base folders plus the period folders up to that period.
        A stop before the log write publishes none of them; a rerun computes the
        same rows again.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        schemas = {name: table_schema(name, self.star) for name in append}
        present: dict[str, set[str]] = {}
        for name, df in append.items():
            cols = [F.col(f.name).cast(f.dataType) for f in schemas[name].fields]
            path = f"{folder}/{name}"
            self._write(df.select(*cols, F.col(period_col)), name, path, extra_partition=period_col)
            # The periods present are the partition folders just written.
            written = self.spark.read.schema(f"`{period_col}` string").parquet(path).distinct()
            present[name] = {r[0] for r in written.collect()}
        manifest = self._base_manifest(base)
        keys = {} if base is None else json.loads(base["high_keys"] or "{}")
        entries = []
        started = {name: False for name in append}
        for i, p in enumerate(periods):
            version = {k: list(v) for k, v in manifest.items()}
            for name in append:
                # Periods ascend, so once a table has rows for a period it has rows up to every later one.
                started[name] = started[name] or str(p) in present[name]
                if started[name]:
                    segment = {"path": f"{folder}/{name}", "column": period_col, "upto": str(p)}
                    version[name] = [*version.get(name, []), segment]
            if high_keys_by_period is not None:
                keys.update(high_keys_by_period[i])
            entries.append((version, f"{label}:{p}", dict(keys)))
        # All periods' data is written; their versions become visible together, in order.
        return self._commit_many(entries, checked)

    def compact(self, tables: Sequence[str] | None = None, label: str = "compact") -> dict:
        """Publish the newest version again with each table rewritten as one folder.

        Refreshes add a folder of new facts per version; compacting bounds the
        number of folders readers list.  The data does not change.
        """
        base = self.latest()
        if base is None:
            raise LookupError(f"no complete version in {self.root}")
        current = self.read(base)
        names = list(tables) if tables is not None else list(self.star.tables)
        return self.publish({t: current[t] for t in names}, base=base, label=label,
                            high_keys=current.high_keys, checked=bool(base["checked"]))
