"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors of length one that form a small angle are close to each other.  Projected on a random
direction and cut into steps of equal width, close vectors mostly fall into the same step.  A
bucket is the combination of several such steps; several tables of buckets, each with its own
directions, bring nearly all close pairs together at least once.  Within buckets the exact
cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.common import broadcast_if_small, join_classes, stored
from starforge.llm.components import connected_components, join_roots
from starforge.llm.vector_graph import usable_vector

MIN_COSINE = 0.93
#: Share of the pairs exactly at ``MIN_COSINE`` that meet in a bucket; closer pairs meet more often.
RECALL = 0.99
#: Width of a step, in distances of vectors at the smallest cosine.
STEP = 4.0
#: Unrelated vectors that a vector may meet in one table, about, were all labels equal.
STRANGERS = 500
#: Vectors compared at a time; larger buckets are compared part by part.
PART = 1_024


def _same_step(distance: float, width: float) -> float:
    """Chance that two vectors at this distance fall into the same step."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def hash_plan(vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int, float]:
    """Tables, steps combined in a bucket, and step width, for a number of vectors.

    More vectors need finer buckets to keep unrelated ones apart, and finer buckets more tables.
    """
    near = math.sqrt(2 - 2 * min_cosine)
    width = STEP * near
    steps = max(1, math.ceil(math.log(max(1.0, vectors / STRANGERS)) / -math.log(_same_step(math.sqrt(2), width))))
    tables = math.ceil(math.log(1 - recall) / math.log(1 - _same_step(near, width) ** steps))
    return tables, steps, width


def _buckets(x: np.ndarray, tables: int, steps: int, width: float) -> np.ndarray:
    """The bucket of each vector in each table, as 32-bit numbers."""
    random = np.random.default_rng(x.shape[1])
    directions = random.normal(size=(x.shape[1], tables * steps))
    shifts, mix = random.uniform(size=tables * steps), random.integers(1, 2**62, size=(tables, steps)) * 2 + 1
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cells = np.floor(unit @ directions / width + shifts).astype(np.int64).reshape(len(x), tables, steps)
    return ((cells * mix).sum(axis=2) >> 32).astype(np.int32)


def _links(x: np.ndarray, other: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which rows of ``x`` and ``other`` form a cosine of ``min_cosine`` or more."""
    dots = x @ other.T
    return dots >= min_cosine * np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(other, axis=1)


def _compare(rows: pd.DataFrame, kind: str, min_cosine: float) -> pd.DataFrame | None:
    """Links of each vector within one bucket, or between two parts of it, that no earlier table holds."""
    x = np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows), -1).astype(np.float64)
    part, table = rows["part"].to_numpy(), int(rows["table"].iloc[0])
    left, right = np.nonzero(np.triu(_links(x, x, min_cosine), 1))
    apart = part[0] != part[-1]
    if apart:
        left, right = left[part[left] != part[right]], right[part[left] != part[right]]
    if table and len(left):
        met = np.frombuffer(b"".join(rows["buckets"]), np.int32).reshape(len(rows), -1)[:, :table]
        new = np.ones(len(left), bool)
        for at in range(0, len(left), 100_000):
            new[at : at + 100_000] = (met[left[at : at + 100_000]] != met[right[at : at + 100_000]]).all(axis=1)
        left, right = left[new], right[new]
    if not len(left):
        return None
    copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
    count = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
    root = join_roots(np.arange(len(rows)), left, right)
    return pd.DataFrame({"node": nodes, "root": nodes[root], "links": count.astype(np.int64)})[count > 0]


def _vector_links(classes: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """For ``classes`` of equal vectors: ``node``, its ``links`` in a bucket and a ``root`` they connect it with."""
    tables, steps, width = hash_plan(classes.count(), min_cosine, recall)
    kind = "<f4" if classes.schema["vector"].dataType.elementType == T.FloatType() else "<f8"

    @F.pandas_udf("vector binary, buckets binary, bucket array<int>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"vector": None, "buckets": None, "bucket": None}, index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            x = np.stack(same.to_numpy())
            found = _buckets(x.astype(np.float64), tables, steps, width)
            out.loc[same.index, "vector"] = [row.tobytes() for row in x.astype(kind)]
            out.loc[same.index, "buckets"] = [row.tobytes() for row in found]
            out.loc[same.index, "bucket"] = pd.Series(list(found), index=same.index)
        return out

    hashed = classes.select("label", F.size("vector").alias("width"), "node", "copies", place("vector").alias("placed"))
    hashed = stored(hashed.select("label", "width", "node", "copies", "placed.*"), "hashed-vectors")
    bucket = ["label", "width", "table", "bucket"]
    sizes = hashed.select("label", "width", F.posexplode("bucket").alias("table", "bucket")).groupBy(*bucket).count()
    shared = stored(sizes.filter("count > 1").withColumn("parts", F.ceil(F.col("count") / PART).cast("int")), "shared-buckets")
    placed = hashed.select("label", "width", "node", "copies", "vector", "buckets", F.posexplode("bucket").alias("table", "bucket"))
    placed = placed.join(broadcast_if_small(shared.drop("count")), bucket).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    group = [*bucket, "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            new = np.zeros(len(rows), bool)
            for name in group:
                values = rows[name].to_numpy()
                new[1:] |= values[1:] != values[:-1]
            edges = [0, *np.flatnonzero(new).tolist()]
            found = [_compare(rows.iloc[a:b], kind, min_cosine) for a, b in zip(edges, edges[1:]) if b - a > 1]
            held = rows.iloc[edges[-1] :]  # its group may go on in the next batch
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)
        if held is not None and len(held) > 1 and (last := _compare(held, kind, min_cosine)) is not None:
            yield last

    return (
        placed.select(*group, "part", "node", "copies", "vector", "buckets")
        .repartition(*group).sortWithinPartitions(*group, "part")
        .mapInPandas(compare, "node long, root long, links long")
    )


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL,
    id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Every vector with its number of near-duplicates and the group they form.

    Vectors link when their labels are equal and their cosine is ``min_cosine`` or more, in
    double precision.  Of pairs at that cosine about ``recall`` are found, of closer ones more.
    Returns one row per row of ``vectors``: ``id``, ``n_links``, ``component_id`` (the smallest
    ``id`` reachable over links, itself included) and ``kept`` (whether that is its own).

    Equal vectors are compared once and link with each other.  Rows that repeat an id are
    vectors of their own.  Vectors that are null, empty or zero or hold a null or a non-finite
    number, and rows with a null label or id, link with nothing and are kept.
    Vectors of different lengths don't link.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & usable_vector("vector"), F.lit(False))
    taking_part = rows.filter(fit)
    classes = taking_part.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "equal-vectors")
    links = stored(_vector_links(classes, min_cosine, recall), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
    counted = counted.select("label", "vector", "first_id", "copies", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    counted = stored(counted, "linked-vectors")
    components = counted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    counted = counted.join(components, "root").select("label", "vector", "copies", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    found = join_classes(taking_part, counted, ["label", "vector"], "copies").select("id", "n_links", "component_id")
    alone = rows.filter(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(id), "n_links", "component_id", F.equal_null("id", "component_id").alias("kept"))
