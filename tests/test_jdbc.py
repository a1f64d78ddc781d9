"""JDBC sources and sinks without a database: argument checks and the export guard."""

from __future__ import annotations

import tempfile

import pytest

from starforge.sources.jdbc import export_version, scan_jdbc
from starforge.sources.store import WarehouseStore


def test_scan_needs_exactly_one_source(spark):
    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none://x")
    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none://x", "t", query="select 1")


def test_export_refuses_an_unchecked_version(spark, sf_small):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.adopt({t: f"{sf_small}/{t}.parquet" for t in store.star.tables})
    with pytest.raises(ValueError):
        export_version(store, "jdbc:none://x")
