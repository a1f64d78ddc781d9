"""Turns raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import toxicity
from starforge.llm.common import read, stored
from starforge.llm.decontaminate import drop_contaminated
from starforge.llm.jobs import mix_documents
from starforge.llm.passages import drop_repeated_passages
from starforge.llm.simhash import drop_near_duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    model = toxicity.train(docs, read(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity("text", model)["score"] < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts that repeat as a whole go."""
    cut = drop_repeated_passages(docs)
    return cut.filter("text is null or text != '' or coalesce(n_chars, 0) = 0").withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose how often each document is read, so that sources reach their target weights."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
