"""CSV hand-off round trips."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starforge.schema import STAGING_SCHEMA
from starforge.sources.csv import read_csv, write_csv

# Made-up staging rows with text that CSV handling often damages.
AWKWARD = [
    (1, "", " lead", "0012", None, "Yes", "a,b", '"quoted"', "line\nbreak", "tab\there", "café 中", "NA",
     dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, None, "trail ", "007", "ACE ", "No", "", "\\N", "-", "1,234.50", "", "   ", None),
]


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(AWKWARD, STAGING_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/handoff"
    write_csv(df, path, partitions=2)
    back = read_csv(spark, path, STAGING_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_second_write_replaces_the_first(spark):
    df = spark.createDataFrame(AWKWARD, STAGING_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/handoff"
    write_csv(df, path)
    write_csv(df.where("id = 2"), path)
    assert [r.id for r in read_csv(spark, path, STAGING_SCHEMA).collect()] == [2]


def test_leading_index_column_is_dropped(spark):
    df = spark.createDataFrame(AWKWARD, STAGING_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/indexed"
    df.select(F.col("id").alias(""), "*").write.options(header="true", escape='"').csv(path)
    back = read_csv(spark, path, STAGING_SCHEMA.fromJson(STAGING_SCHEMA.jsonValue()), drop_index=True)
    assert back.columns == STAGING_SCHEMA.fieldNames()
    assert back.select("stockcode").orderBy("stockcode").collect()[0][0] == "0012"


def test_long_tables_are_written_as_several_files(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/handoff"
    write_csv(spark.range(0, 1_100_000, 1, 1), path)
    back = read_csv(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 3
    assert back.distinct().count() == back.count() == 1_100_000
