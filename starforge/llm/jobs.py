"""Ready-to-run jobs over a folder of stored tables, one for each training-data operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import read
from starforge.llm.decontaminate import find_benchmark_leaks
from starforge.llm import language, toxicity
from starforge.llm.mixing import mix_sources
from starforge.llm.passages import repeated_passages
from starforge.llm.phrases import collocations
from starforge.llm.simhash import near_duplicates
from starforge.llm.token_counts import count_tokens, load_vocabulary
from starforge.llm.url_rules import judge_urls
from starforge.llm.vector_copies import near_duplicate_vectors
from starforge.llm.vector_graph import nearest_neighbours
from starforge.llm.whitening import whiten

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Sources that were crawled at large; all others are curated.
CRAWLED = ["src0"]
#: Shares of the training mix among the children of a node, by its path from the top.
MIX = {
    ("crawled",): 2, ("curated",): 5,
    ("crawled", "en"): 3, ("crawled", "de"): 1, ("crawled", "fr"): 1, ("crawled", "es"): 1,
    ("curated", "en"): 3, ("curated", "de"): 1, ("curated", "fr"): 1, ("curated", "es"): 1,
}


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    leaks = find_benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "containment")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))


def _fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a model that learns from two thirds of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(_fold(3) != 1))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"), "toxic_spans"
    )


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, with the words that each passage spans."""
    return repeated_passages(read(spark, data_dir, "documents")).select("doc_id", "spans")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents of the training mix over domains, languages and sources.

    Adds ``domain`` and ``epochs``; columns of ``docs`` with these names are replaced.
    """
    domain = F.when(F.col("source").isin(CRAWLED), "crawled").otherwise("curated")
    return mix_sources(docs.withColumn("domain", domain), ["domain", "lang", "source"], MIX)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mix and the number of epochs that read each."""
    docs = read(spark, data_dir, "documents")
    return mix_documents(docs).select("doc_id", "domain", "lang", "source", "epochs")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with dictionaries from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language.train(docs.filter(_fold(5) != 0))
    return language.identify(docs, dictionaries).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "certain")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, with a vocabulary from the folder that TOKENIZER_DIR names."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "tokens")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates with its label, and the group they form."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's 32 leading components, without correlation and with variance one."""
    return whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most."""
    return collocations(read(spark, data_dir, "documents"))
