"""Find benchmark items inside training documents by MinHash containment search.

Items are partitioned by size.  Each size class keeps a MinHash signature (the smallest
shingle hashes of an item) that is just long enough: an item contained in a document
to the asked degree can miss fewer of its shingles than the signature has, so the two
always share a signature hash and no match is lost.  Documents that share one are then
verified by exact containment of the word shingles themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import broadcast_if_small, stored, text_hash

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: White space and punctuation, ASCII and general.
_BREAKS = r"[\s\p{Punct}\u00A0-\u00BF\u2000-\u206F\u3000-\u303F]+"
#: Shingles in the largest item of each size class.
_CLASSES = [2**n for n in range(31)]


def words(text: str) -> Column:
    """The text's lower-cased words, without punctuation."""
    return F.array_remove(F.split(F.lower(F.col(text)), _BREAKS), "")


def _tokens_from(tokens: str, start: Column, size: int) -> list[Column]:
    return [F.get(F.col(tokens), start + k) for k in range(size)]


def _starts(tokens: str, size: int) -> Column:
    """The positions at which a run of ``size`` tokens starts; null for fewer tokens."""
    return F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size))


def _shingles(tokens: str, size: int) -> Column:
    """Every distinct run of ``size`` tokens."""
    return F.array_distinct(F.transform(_starts(tokens, size), lambda i: F.concat_ws(" ", *_tokens_from(tokens, i, size))))


def _signature_length(size: Column, containment: float) -> Column:
    """One more than the shingles that the largest item of the size class may miss."""
    length = F.lit(None).cast("int")
    for top in reversed(_CLASSES):
        length = F.when(size <= top, top - math.ceil(containment * top - 1e-9) + 1).otherwise(length)
    return length


def find_benchmark_leaks(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Pairs of documents and the items they contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``text_hash`` (xxhash64 of the document's
    text), ``item_id`` and ``containment``: the share of the item's distinct shingles
    that the document holds, ``containment`` or more.

    Null texts, and items of fewer than ``shingle_words`` words, match nothing.  Rows
    repeated in either table give one result; null ids are kept as they are.
    """
    sketches = stored(
        items.select("item_id", words("text").alias("tokens"))
        .select(
            "item_id", _shingles("tokens", shingle_words).alias("item_shingles"),
            F.array_sort(F.array_distinct(F.transform(
                _starts("tokens", shingle_words), lambda i: F.xxhash64(*_tokens_from("tokens", i, shingle_words))
            ))).alias("hashes"),
        )
        .filter(F.size("item_shingles") > 0).distinct()
        .withColumn("item", F.xxhash64("item_id", "item_shingles")),
        "benchmark-items",
    )
    signatures = stored(
        sketches.select(
            "item", F.explode(F.slice("hashes", F.lit(1), _signature_length(F.size("hashes"), containment))).alias("shingle")
        ),
        "benchmark-signatures",
    )
    candidates = stored(
        docs.select("doc_id", text_hash("text").alias("text_hash"), words("text").alias("tokens"))
        .select("doc_id", "text_hash", "tokens", F.explode(_starts("tokens", shingle_words)).alias("start"))
        .select("doc_id", "text_hash", F.xxhash64(*_tokens_from("tokens", F.col("start"), shingle_words)).alias("shingle"))
        .join(broadcast_if_small(signatures), "shingle")
        .select("doc_id", "text_hash", "item").distinct(),
        "leak-candidates",
    )
    held = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    there = docs.select(F.col("doc_id").alias("id"), text_hash("text").alias("hash"), "text").alias("d")
    return (
        there.join(broadcast_if_small(candidates), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
        .select("doc_id", "text_hash", "item", words("text").alias("tokens"))
        .select("doc_id", "text_hash", "item", _shingles("tokens", shingle_words).alias("shingles"))
        .join(sketches, "item")
        .select("doc_id", "text_hash", "item_id", held.alias("containment"))
        .filter(F.col("containment") >= containment - 1e-9)
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with their columns.

    Options and special cases are those of :func:`find_benchmark_leaks`.
    """
    leaks = stored(find_benchmark_leaks(docs, items, **options).select("doc_id", "text_hash").distinct(), "leaks")
    leaks = leaks.withColumnsRenamed({"doc_id": "leak_id", "text_hash": "leak_hash"})
    same = docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (text_hash("text") == leaks["leak_hash"])
    return docs.join(broadcast_if_small(leaks), same, "left_anti")
