"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.warehouse import Warehouse, conform
from starforge.schema import MARKET_WATCH, PAGES_SCHEMA, STAGING_SCHEMA, StarSchema, table_schema
from starforge.session import table_path


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``, cast to ``schema`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema) if schema is not None else df


def read_staging(spark: SparkSession, root: str, name: str = "scrapcomp") -> DataFrame:
    return read_table(spark, root, name, STAGING_SCHEMA)


def read_pages(spark: SparkSession, root: str, name: str = "listing_pages") -> DataFrame:
    return read_table(spark, root, name, PAGES_SCHEMA)


def read_warehouse(spark: SparkSession, root: str, star: StarSchema = MARKET_WATCH) -> Warehouse:
    """The six warehouse tables stored under ``root``."""
    return Warehouse({t: read_table(spark, root, t, table_schema(t, star)) for t in star.tables})
