"""Mix sources to target weights by hierarchical token budgets.

Documents are the leaves of a tree such as domain, language, source.  A token budget goes
down the tree by the weights of each node's children.  A child that cannot fill its share,
even by repeating its documents for the allowed epochs, leaves the shortage to its siblings;
only what they all cannot fill goes back to the level above, since no node is given more
than the leaves below it hold.  Every leaf then reads its documents in a seeded order, a new
one each epoch, and keeps the prefix that fits its budget.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import broadcast_if_small, stored, text_hash, unused_names

MAX_EPOCHS = 4
#: Documents of a leaf that one task puts in order, about.
_TASK_DOCUMENTS = 100_000


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"\s+"), "")), F.lit(0)).cast("long")


def _path(levels: Sequence[str]) -> Column:
    return F.to_json(F.array(*(F.col(level).cast("string") for level in levels)))


def _fill(nodes: DataFrame, siblings: Window) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, up to their ``capacity``.

    Children are filled in the order in which they run short.  What a child of the rest
    gets per weight is then the largest quotient of budget left and weight left.
    """
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    left = F.col("budget") - F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("capacity")
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return nodes.withColumn("rate", left / weight).withColumn(
        "budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.max("rate").over(siblings)))
    )


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float | None, max_epochs: int
) -> DataFrame:
    """The token budget of every leaf: ``path``, ``tokens``, ``budget``.

    ``supply`` has a column for each level and ``tokens``.  ``weights`` gives nodes, named by
    their path from the top, a weight among their siblings; the others have weight 1, and
    weight 0 leaves a node out.  ``budget`` defaults to all tokens there are.
    """
    spark = supply.sparkSession
    paths = [f"path_{n}" for n in range(len(levels) + 1)]
    below = [_path(levels[:n]).alias(paths[n]) for n in range(1, len(paths))]
    supply = stored(supply.select("tokens", F.lit("[]").alias(paths[0]), *below), "leaf-tokens")
    named = [(json.dumps(list(k), ensure_ascii=False, separators=(",", ":")), float(v)) for k, v in weights.items()]
    for n, path in enumerate(paths[1:], 1):  # nodes left out must not add to what their parent can hold
        supply = supply.filter(~F.col(path).isin([name for name, weight in named if weight <= 0 and len(json.loads(name)) == n]))
    named = F.broadcast(spark.createDataFrame(named, "path string, weight double"))
    total = F.sum("tokens").cast("double")
    wanted = total if budget is None else F.least(total * max_epochs, F.lit(float(budget)))
    above = supply.groupBy(F.col(paths[0]).alias("parent")).agg(wanted.alias("budget"))
    for parent, path in zip(paths, paths[1:]):
        nodes = (
            supply.groupBy(F.col(parent).alias("parent"), F.col(path).alias("path"))
            .agg((total * max_epochs).alias("capacity"), F.sum("tokens").alias("tokens"))
            .join(named, "path", "left").fillna(1.0, ["weight"])
            .join(above, "parent")
        )
        filled = _fill(nodes, Window.partitionBy("parent"))
        above = filled.select(F.col("path").alias("parent"), "budget")
    return filled.select("path", "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple, float],
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The documents of the mix, each with the number of ``epochs`` that read it.

    ``docs`` has ``doc_id``, ``text`` and the columns of ``levels``; all columns are returned.
    ``tokens`` counts a document's tokens (words by default).  See :func:`leaf_budgets` for
    ``weights`` and ``budget``.  No leaf exceeds its budget.

    Null is a value like any other in the levels.  Documents without tokens follow the
    order like any other, but a leaf without any tokens gives none.  Rows that repeat both
    ``doc_id`` and text are kept or left out together.  A column named ``epochs`` is replaced.
    """
    key = docs.select("doc_id", text_hash("text").alias("text_hash"), _path(levels).alias("path"), *levels,
                      (word_count() if tokens is None else tokens).alias("tokens"))
    sizes = stored(key, "document-tokens")
    supply = sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    leaves = leaf_budgets(supply, levels, weights, budget, max_epochs).filter("tokens > 0")
    full = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = stored(leaves.select("path", full.cast("int").alias("full"), (F.col("budget") - full * F.col("tokens")).alias("rest")), "leaf-budgets")

    def order(hashed: str | Column, full: str = "full") -> Column:
        return F.xxhash64(F.lit(seed), full, "doc_id", hashed)

    # Leading bits of the order are summed first, to find where a prefix ends.
    bucket = F.shiftright("order", 64 - max(12, (sizes.count() // _TASK_DOCUMENTS).bit_length()))
    ordered = sizes.join(broadcast_if_small(leaves), "path").select("path", "rest", "tokens", order("text_hash").alias("order")).withColumn("bucket", bucket)
    running = Window.partitionBy("path").orderBy("bucket")
    last = (
        ordered.groupBy("path", "rest", "bucket").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
        .filter("before <= rest and before + tokens > rest").select("path", "bucket", "before")
    )
    cutoffs = (
        ordered.join(broadcast_if_small(stored(last, "prefix-ends")), ["path", "bucket"])
        .withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy("path").orderBy("order")))
        .filter("upto > rest").groupBy("path").agg(F.min("order").alias("cutoff"))
    )
    leaf, full, cutoff = unused_names(docs, "leaf", "full", "cutoff")
    plan = stored(leaves.join(cutoffs, "path", "left").select(F.col("path").alias(leaf), F.col("full").alias(full), F.col("cutoff").alias(cutoff)), "mix")
    epochs = F.col(full) + F.coalesce((order(text_hash("text"), full) < F.col(cutoff)).cast("int"), F.lit(0))
    columns = [c for c in docs.columns if c != "epochs"]
    return (
        docs.select(columns).join(broadcast_if_small(plan), _path(levels) == F.col(leaf))
        .select(*columns, epochs.alias("epochs")).filter("epochs > 0")
    )
