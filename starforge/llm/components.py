"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the non-null columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``root``, one row per node of a link between two different nodes.

    Alternating large-star and small-star steps: every node hands its neighbours to the
    smallest one it knows, so paths and stars shrink in a logarithmic number of steps.
    The links of each step are written to the shared scratch folder; no step gathers a
    node's neighbours in one task.
    """
    links = stored(_pointing_down(links.select("a", "b")), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        large = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(_pointing_down(large), "large-star")
        small = large.join(_smallest(large), "a")
        links = stored(_pointing_down(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))), "small-star")
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(links.select("b", "b").distinct())


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))


def _pointing_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def join_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of ``root`` that the links left-right connect; roots are the smallest positions."""
    while (apart := root[left] != root[right]).any():
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(root[left], root[right]), np.minimum(root[left], root[right]))
        while not np.array_equal(up := root[root], root):
            root = up
    return root
