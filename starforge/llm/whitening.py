"""Whitening of embeddings, with eigenvectors found by slicing the spectrum.

Whitened vectors have no correlation between their components and variance one in each.
The components are the eigenvectors of the covariance.  How many eigenvalues exceed a
number can be read off the signs of an LDL' factorisation of the covariance shifted by it;
halving intervals by such counts isolates each eigenvalue from the largest down.  Rayleigh
quotient iteration then closes in on it, and two more counts prove which one was found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import stored

COMPONENTS = 32
#: Eigenvalues below this share of the largest are rounding errors of zero.
ZERO = 1e-12
#: Entries are kept as whole numbers of this many steps to one, counted from ``OFFSET``.
STEPS, OFFSET = 64, 1_000_000
#: Largest entry, in steps, for which whole numbers and their mean are exact in a double.
_LARGEST = 2.0**52


def exceeding(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    Factorises the shifted matrix as LDL' with complete pivoting.  Blocks of D of size one
    count by their sign; those of size two have one eigenvalue of either sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        one = int(diagonal.argmax())
        apart = np.abs(rest - np.diag(np.diagonal(rest)))
        p, q = divmod(int(apart.argmax()), len(rest))
        if diagonal[one] == 0 and apart[p, q] == 0:
            break
        pivots = [one] if diagonal[one] >= 0.64 * apart[p, q] else [p, q]
        positive += 1 if len(pivots) == 2 else int(rest[one, one] > 0)
        block = rest[np.ix_(pivots, pivots)]
        below = np.delete(rest[:, pivots], pivots, axis=0)
        rest = np.delete(np.delete(rest, pivots, axis=0), pivots, axis=1) - below @ np.linalg.solve(block, below.T)
        rest = (rest + rest.T) / 2
    return positive


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer.  Equal
    eigenvalues get eigenvectors at right angles to each other.
    """
    size = float(np.abs(covariance).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    values, vectors = [], np.empty((0, len(covariance)))
    if size == 0:
        return np.array(values), vectors
    tiny = 1e-14 * size
    counts = {0.0: exceeding(covariance, ZERO * size), 2 * size: 0}
    for number in range(1, min(count, counts[0.0]) + 1):
        low = max(shift for shift, above in counts.items() if above >= number)
        high = min(shift for shift, above in counts.items() if above < number)
        while high - low > tiny and counts[low] - counts[high] > 1:
            middle = (low + high) / 2
            counts[middle] = exceeding(covariance, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        value, vector = _close_in(covariance, low, high, vectors, number, tiny)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[order]


def _close_in(
    matrix: np.ndarray, low: float, high: float, found: np.ndarray, number: int, tiny: float
) -> tuple[float, np.ndarray]:
    """The eigenvalue ``number`` between two shifts, and its eigenvector.

    When the iteration leaves the interval, or counts deny the number, the interval is
    halved and the iteration starts again from its middle.
    """
    start = np.random.default_rng(number).normal(size=len(matrix))
    while True:
        vector, shift = start, (low + high) / 2
        for step in range(60):
            vector = _apart(_solve(matrix, shift, vector), found)
            value = float(vector @ matrix @ vector)
            error = float(np.linalg.norm(matrix @ vector - value * vector))
            if error <= tiny * 4:
                break
            if step >= 2 and low <= value <= high:
                shift = value
        near = max(8 * tiny, 2 * error)
        if high - low <= tiny:  # equal eigenvalues: any direction left in their space will do
            return value, vector
        if low - near <= value <= high + near and exceeding(matrix, value + near) < number <= exceeding(matrix, value - near):
            return value, vector
        middle = (low + high) / 2
        low, high = (middle, high) if exceeding(matrix, middle) >= number else (low, middle)


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        return np.linalg.solve(shifted, vector)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        return np.linalg.solve(shifted + np.spacing(np.abs(matrix).max()) * np.eye(len(matrix)), vector)


def _apart(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The unit vector that is left at right angles to those found."""
    vector = vector / np.linalg.norm(vector)
    for _ in range(2):
        vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector


def _whole_numbers(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(c * STEPS) + OFFSET)


def _summed(rows: DataFrame, width: int, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``products`` of all rows' ``x``, a square matrix for each batch, added up on the executors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                total += products(np.stack(batch["x"].to_numpy()))
        yield pd.DataFrame({"cell": np.arange(width * width), "total": total.reshape(-1)})

    cells = rows.select("x").mapInPandas(partial, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(width * width)
    for cell, total in cells.collect():
        out[cell] = total
    return out.reshape(width, width)


def whiten(vectors: DataFrame, components: int = COMPONENTS, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's leading whitened ``components``, one row for each.

    Entries are first rounded down to 64ths and stored as whole numbers, so that counts and
    sums are exact.  Returns ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors
    used), ``deviation`` (the vector's squared distance from the mean, times n squared; exact),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of all whitened vectors is from the identity, at worst).

    Vectors that are null or empty, or hold a null, a non-finite number or one beyond 2^46,
    take no part and have no rows.  Nor have vectors of another length than the most frequent
    one (the smallest of equally frequent).  Repeated rows all count and are all returned.
    Components without variance can't be whitened and are left out: none is left for equal vectors.
    Only sums over all vectors reach Spark's driver, at most the square of a vector's length.
    """
    usable = vectors.select(F.col(id), F.col(vector).cast("array<double>").alias("_vector")).filter(F.size("_vector") > 0)
    usable = usable.filter(F.forall("_vector", lambda c: c.isNotNull() & (F.abs(c) <= _LARGEST / STEPS)))  # NaN is the largest number
    usable = stored(usable.select(F.col(id), _whole_numbers("_vector").alias("x")), "whole-vectors")
    width, n = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first() or (0, 0)
    usable = usable.filter(F.size("x") == width)
    sums = usable.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum(F.col("c").cast("decimal(20,0)")))
    sums = [int(total) for _, total in sorted(sums.collect())]
    whole = np.array([total // n for total in sums], np.int64)  # the mean is whole + left / n
    left = np.array([total % n for total in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - left / n

    values, axes = np.empty(0), np.empty((0, width))
    error, explained = 0.0, np.empty(0)
    if n:
        covariance = _summed(usable, width, lambda x: centred(x).T @ centred(x)) / n
        values, axes = leading_components((covariance + covariance.T) / 2, components)
    project = (axes / np.sqrt(values)[:, None]).T
    if len(values):
        spread = _summed(usable, len(values), lambda x: (centred(x) @ project).T @ (centred(x) @ project)) / n
        error, explained = float(np.abs(spread - np.eye(len(values))).max()), values / np.trace(covariance)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def place(rows: pd.Series) -> pd.DataFrame:
        x = np.stack(rows.to_numpy()) if len(rows) else np.empty((0, width), np.int64)
        off = x - whole
        far = int(np.abs(off).max(initial=0))
        if far * max(far, n) * width >= 2**62:  # too large for 64 bits: go on with Python's whole numbers
            off = off.astype(object)
        squares, mixed, rest = (off * off).sum(axis=1), (off * left).sum(axis=1), sum(int(c) ** 2 for c in left)
        exact = [Decimal(n * n * int(s) - 2 * n * int(m) + rest) for s, m in zip(squares, mixed)]
        return pd.DataFrame({"deviation": exact, "whitened": list(centred(x) @ project)})

    shares = F.lit([float(share) for share in explained]).cast("array<double>")
    placed = usable.withColumn("_placed", place("x")).select(F.col(id), "_placed.deviation", F.posexplode("_placed.whitened").alias("at", "whitened"))
    return placed.select(
        F.col(id), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
