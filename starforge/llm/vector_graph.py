"""Approximate nearest neighbours on robust-pruned graphs.

Vectors are dealt to shards of bounded size.  Each shard links its vectors in a directed
graph: a greedy search for a new vector proposes neighbours, and pruning keeps a proposal
only if no kept neighbour is clearly closer to it, which leaves short and long edges.  Every
query walks the graph of every shard with a beam, and the best of all shards are its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import stored

SHARD_VECTORS = 4_096
DEGREE = 32
#: Vectors that a search keeps in view while the graph grows, and for a query.
BEAM, QUERY_BEAM = 64, 128
#: How much closer a kept neighbour must be to a proposal than the new vector, to prune it.
RELAX = 1.2
_BATCH = 256


class NeighbourGraph:
    """A graph over the rows of ``vectors``, which are different from each other."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX):
        self.centre = vectors.mean(axis=0)
        self.x = (vectors - self.centre).astype(np.float32)
        self.norms = np.einsum("nd,nd->n", self.x, self.x)
        self.edges = np.full((len(vectors), degree), -1, np.int32)
        self.beam, self.relax = beam, relax
        order = np.random.default_rng(7).permutation(len(vectors))
        middle = int(self.norms.argmin())
        order = np.r_[middle, order[order != middle]]
        self.start, done = middle, 1
        while done < len(order):
            new = order[done : done + min(done, _BATCH)]
            near, far, passed = self.search(self.x[new])
            proposed = np.concatenate([near, passed], axis=1)
            self.edges[new] = self._prune(new, proposed)
            self._link_back(new)
            done += len(new)
        self.beam = QUERY_BEAM

    def _distances(self, queries: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own row of nodes; infinite for -1."""
        dots = np.matmul(self.x[to], queries[:, :, None])[:, :, 0]
        found = self.norms[to] - 2 * dots + np.einsum("qd,qd->q", queries, queries)[:, None]
        return np.where(to >= 0, found, np.inf)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nodes in each query's final beam, nearest first, their distances, and the nodes passed."""
        rows = np.arange(len(queries))
        near = np.full((len(queries), self.beam), -1, np.int32)
        near[:, 0] = self.start
        far = self._distances(queries, near)
        opened = np.zeros(near.shape, bool)
        seen = np.zeros((len(queries), len(self.x) + 1), bool)  # the last column takes -1
        seen[:, [self.start, -1]] = True
        passed = []
        while (waiting := ~opened & (near >= 0)).any():
            pick = np.where(waiting, far, np.inf).argmin(axis=1)
            active = waiting[rows, pick]
            opened[rows, pick] = True
            node = np.where(active, near[rows, pick], -1)
            passed.append(node)
            beyond = np.where(active[:, None], self.edges[node], -1)
            beyond = np.where(seen[rows[:, None], beyond], -1, beyond)
            seen[rows[:, None], beyond] = True
            all_near, all_far = np.concatenate([near, beyond], axis=1), np.concatenate([far, self._distances(queries, beyond)], axis=1)
            best = np.argsort(all_far, axis=1, kind="stable")[:, : self.beam]
            opened = np.take_along_axis(np.pad(opened, ((0, 0), (0, beyond.shape[1]))), best, axis=1)
            near, far = np.take_along_axis(all_near, best, axis=1), np.take_along_axis(all_far, best, axis=1)
            near = np.where(np.isinf(far), -1, near)
        return near, far, np.stack(passed, axis=1)

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Diverse neighbours for each node out of its row of proposals."""
        proposed = np.sort(np.where(proposed == nodes[:, None], -1, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        far = self._distances(self.x[nodes], proposed)
        order = np.argsort(far, axis=1, kind="stable")[:, : 3 * self.edges.shape[1]]
        proposed, far = np.take_along_axis(proposed, order, axis=1), np.take_along_axis(far, order, axis=1)
        points = self.x[proposed]
        between = self.norms[proposed][:, :, None] + self.norms[proposed][:, None] - 2 * points @ points.transpose(0, 2, 1)
        alive, rows = np.isfinite(far), np.arange(len(nodes))
        kept = np.full((len(nodes), self.edges.shape[1]), -1, np.int32)
        for n in range(kept.shape[1]):
            pick, some = alive.argmax(axis=1), alive.any(axis=1)
            if not some.any():
                break
            kept[:, n] = np.where(some, proposed[rows, pick], -1)
            alive &= self.relax**2 * between[rows, pick] > far
            alive[rows, pick] = False
        return kept

    def _link_back(self, new: np.ndarray) -> None:
        """Give the neighbours of new nodes an edge back, pruning where there are too many."""
        degree = self.edges.shape[1]
        to, back = self.edges[new].reshape(-1), np.repeat(new, degree)
        to, back = to[to >= 0], back[to >= 0]
        while len(to):
            order = np.argsort(to, kind="stable")
            to, back = to[order], back[order]
            nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
            nth = np.arange(len(to)) - np.repeat(first, counts)
            now = nth < degree  # the rest waits for the next round
            joined = np.full((len(nodes), 2 * degree), -1, np.int32)
            joined[:, :degree] = self.edges[nodes]
            joined[np.repeat(np.arange(len(nodes)), counts)[now], degree + nth[now]] = back[now]
            full = (joined >= 0).sum(axis=1) > degree
            self.edges[nodes[~full]] = -np.sort(-joined[~full], axis=1)[:, :degree]
            if full.any():
                self.edges[nodes[full]] = self._prune(nodes[full], joined[full])
            to, back = to[~now], back[~now]


def usable_vector(vector: str) -> Column:
    """Whether a vector has a direction: numbers throughout, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return finite & F.exists(vector, lambda x: x != 0)


def _answer(graph: NeighbourGraph, vectors: np.ndarray, copies: list[np.ndarray], queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest other rows of a shard for each query, by exact distance."""
    found = []
    points = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    near, _, _ = graph.search((points - graph.centre).astype(np.float32))
    for query, point, nodes in zip(queries["id"], points, near):
        nodes = nodes[nodes >= 0]
        far = np.sqrt(((vectors[nodes] - point) ** 2).sum(axis=1))
        ids = np.concatenate([copies[n] for n in nodes])
        far = np.repeat(far, [len(copies[n]) for n in nodes])
        ids, far = ids[ids != query], far[ids != query]
        best = np.lexsort((ids, far))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": far[best]}))
    return pd.concat(found)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding", shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries``, by Euclidean distance.

    Both have the columns ``id`` and ``vector``; a query is not its own neighbour.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller id.

    Vectors that are null, empty or zero, or that hold a null or a non-finite number, take no
    part, nor do rows without an id.  Vectors are compared with those of their own length.
    Of equal vectors the k + 1 smallest ids are indexed: no result can hold more of them.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable_vector("vector")).distinct()

    ranked = usable(vectors).withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    points = stored(ranked.filter(F.col("nth") <= k + 1).select("id", "vector"), "vectors")
    shards = -(-points.count() // shard_vectors) or 1
    points = points.select("id", "vector", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("query"))
    asked = usable(queries).select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("query"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, index = None, [], None
        for rows in batches:
            for (*now, query), part in rows.groupby(["length", "shard", "query"], sort=False):
                if now != shard:
                    shard, held, index = now, [], None
                if not query:
                    held.append(part)
                elif held:
                    if index is None:
                        index = _index(pd.concat(held))
                    for at in range(0, len(part), _BATCH):
                        yield _answer(*index, part.iloc[at : at + _BATCH], k)

    keys = ["length", "shard"]
    found = (
        points.union(asked).withColumn("length", F.size("vector"))
        .repartition(max(shards, 2), *keys).sortWithinPartitions(*keys, "query", "id")
        .mapInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _index(rows: pd.DataFrame) -> tuple[NeighbourGraph, np.ndarray, list[np.ndarray]]:
    """The graph of a shard's different vectors, those vectors, and the ids that share each."""
    vectors, which = np.unique(np.stack(rows["vector"].to_numpy()), axis=0, return_inverse=True)
    which = which.reshape(-1)
    order = np.argsort(which, kind="stable")
    copies = np.split(rows["id"].to_numpy()[order], np.cumsum(np.bincount(which))[:-1])
    return NeighbourGraph(vectors), vectors, copies
