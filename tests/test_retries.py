"""Retries and restarts: nothing is appended or published twice."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from starforge.plans.crawl import crawl_to_staging
from starforge.sources.staging import CRAWLED_SCHEMA, append_staging, read_crawled_rows, read_staging_store
from starforge.sources.tables import read_pages, read_staging
from starforge.streaming.ingest import start_page_ingest


def assert_frames_equal(one: DataFrame, other: DataFrame) -> None:
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_retried_crawl_appends_nothing_twice(spark, sf_small):
    root = tempfile.mkdtemp(prefix="crawl-")
    staging = f"{root}/staging"
    append_staging(read_staging(spark, sf_small), staging)
    before = read_staging_store(spark, staging).count()
    first = crawl_to_staging(read_pages(spark, sf_small), staging, f"{root}/quarantine").count()
    again = crawl_to_staging(read_pages(spark, sf_small), staging, f"{root}/quarantine").count()
    stored = read_staging_store(spark, staging)
    assert first > 0 and again == 0
    assert stored.count() == before + first
    assert stored.groupBy("id").count().where("count > 1").count() == \
        read_staging(spark, sf_small).groupBy("id").count().where("count > 1").count()


def test_crawl_stopped_between_its_writes_completes_when_repeated(spark, sf_small):
    root = tempfile.mkdtemp(prefix="crawl-")
    pages = read_pages(spark, sf_small)
    whole = crawl_to_staging(pages, f"{root}/whole", f"{root}/whole-quarantine")
    rejected = spark.read.parquet(f"{root}/whole-quarantine").count()
    # A quarantine that can't be written stops the run after its rows are stored.
    with open(f"{root}/file", "w"), pytest.raises(Exception):
        crawl_to_staging(pages, f"{root}/staging", f"{root}/file/quarantine")
    for _ in range(2):
        crawl_to_staging(pages, f"{root}/staging", f"{root}/quarantine")
        assert_frames_equal(read_crawled_rows(spark, f"{root}/staging"), whole)
        assert spark.read.parquet(f"{root}/quarantine").count() == rejected > 0


def test_a_page_stored_in_part_is_completed(spark, sf_small):
    root = tempfile.mkdtemp(prefix="crawl-")
    pages = read_pages(spark, sf_small)
    whole = crawl_to_staging(pages, f"{root}/whole", f"{root}/whole-quarantine")
    part = whole.where("row_pos % 3 = 1 or page_id % 5 = 0")  # what a stopped append might leave
    append_staging(part, f"{root}/staging", CRAWLED_SCHEMA)
    for _ in range(2):
        crawl_to_staging(pages, f"{root}/staging", f"{root}/quarantine")
        stored = read_crawled_rows(spark, f"{root}/staging")
        assert_frames_equal(stored.drop("id"), whole.drop("id"))
        assert stored.select("id").distinct().count() == whole.count() > part.count() > 0


def test_equal_rows_of_two_pages_stay_in_one_run_or_two(spark, sf_small):
    root = tempfile.mkdtemp(prefix="crawl-")
    pages = read_pages(spark, sf_small)
    again = pages.withColumn("page_id", F.col("page_id") + 10**6)  # made up: every page fetched twice
    crawl_to_staging(pages.union(again), f"{root}/one", f"{root}/one-quarantine")
    crawl_to_staging(pages, f"{root}/two", f"{root}/two-quarantine")
    crawl_to_staging(again, f"{root}/two", f"{root}/two-quarantine")
    one, two = (read_crawled_rows(spark, f"{root}/{n}").drop("id") for n in ("one", "two"))
    assert_frames_equal(one, two)


def test_stream_restart_neither_loses_nor_repeats_pages(spark, sf_small):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing = f"{root}/landing"
    pages = read_pages(spark, sf_small)
    pages.where("page_id < 30").write.parquet(f"{landing}/a")
    paths = dict(staging_path=f"{root}/staging", quarantine_path=f"{root}/quarantine",
                 checkpoint_location=f"{root}/checkpoint")
    start_page_ingest(spark, f"{landing}/*", first_id=10**6, **paths).awaitTermination()
    first = read_crawled_rows(spark, paths["staging_path"]).count()
    # A restart over the same files reads nothing new; a later file is picked up.
    start_page_ingest(spark, f"{landing}/*", first_id=10**6, **paths).awaitTermination()
    assert read_crawled_rows(spark, paths["staging_path"]).count() == first
    pages.where("page_id >= 30").write.parquet(f"{landing}/b")
    start_page_ingest(spark, f"{landing}/*", first_id=10**6, **paths).awaitTermination()
    rows = read_crawled_rows(spark, paths["staging_path"])
    assert rows.select("page_id", "row_pos").distinct().count() == rows.count()
    assert rows.select("id").distinct().count() == rows.count()
    assert rows.where("id < 1000000").count() == 0
    assert rows.count() > first
    assert glob.glob(os.path.join(paths["staging_path"], "loaddate=*"))
