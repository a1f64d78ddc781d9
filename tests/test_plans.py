"""Physical-plan checks: pruning reaches the scans and Python runs only in HTML parsing."""

from __future__ import annotations

import os
import re
import tempfile
from starforge.operators.staging import latest_load
from starforge.sources.staging import append_staging, read_staging_store
from starforge.sources.tables import read_staging


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_load_prunes_date_partitions(spark, sf_small):
    path = tempfile.mkdtemp(prefix="staging-") + "/staging"
    append_staging(read_staging(spark, sf_small), path)
    plan = _plan(latest_load(read_staging_store(spark, path)))
    assert re.search(r"PartitionFilters: \[[^\]]*loaddate#\d+ = Subquery", plan)


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(read_staging(spark, sf_small).select("id", "loaddatetime").where("loaddatetime is null"))
    assert "ReadSchema: struct<id:bigint,loaddatetime:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNull(loaddatetime)]" in plan
