"""Near-duplicate documents by SimHash, linked with a binary trie self-join.

A document's fingerprint has a bit set where over half of its shingle hashes have it.
Two fingerprints link when they differ in a few bits at most.  If they do, at least one
of (bits + 1) blocks of them is equal, so fingerprints meet once per block with those
that share it.  Within such a bucket they form a binary trie by their remaining bits.
Pairs of trie nodes are walked down together, counting the bits in which they differ,
and given up as soon as the count exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import broadcast_if_small, stored
from starforge.llm.components import connected_components, join_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Rows that one task joins; buckets with more are first split by further trie levels.
TASK_ROWS = 200_000
#: Trie levels (bits) by which a large bucket is split.
SPLIT_BITS = 6
#: A pair of trie nodes with no more pairs of leaves than this is compared leaf by leaf.
_LEAF_PAIRS = 64
#: Node pairs walked at a time, which bounds a task's memory.
_STEP = 100_000


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 without words."""
    tokens = text.encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    runs = zip(*(tokens[k:] for k in range(shingle_words))) if len(tokens) >= shingle_words else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _STEP):
        bits = np.unpackbits(hashes[at : at + _STEP].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed 64-bit number; 0 for null."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        codes = (fingerprint_of(text or "", shingle_words) for text in texts)
        return pd.Series(np.fromiter(codes, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each block."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(start, end - start) for start, end in zip(edges, edges[1:])]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has the distinct, non-null column ``fingerprint``.  Every task
    returns a spanning forest of the links it finds, not the links themselves: the
    components are the same, and a group of n close fingerprints gives under n rows a task.
    """
    code = F.col("fingerprint")
    placed = fingerprints.select(F.explode(F.array(*(
        F.struct(
            F.lit(start).alias("start"),  # the block turned to the front, so that it leads the trie
            F.shiftleft(code, start).bitwiseOR(F.shiftrightunsigned(code, (64 - start) % 64)).alias("code"),
            F.shiftrightunsigned(code, 64 - start - width).bitwiseAND(F.lit((1 << width) - 1)).alias("bucket"),
            F.shiftrightunsigned(code, (64 - start - width - SPLIT_BITS) % 64).bitwiseAND(F.lit((1 << SPLIT_BITS) - 1)).alias("node"),
        )
        for start, width in _blocks(max_bits)
    ))).alias("placed")).select("placed.*")
    large = (
        placed.groupBy("start", "bucket").count().filter(F.col("count") > TASK_ROWS)
        .select("start", "bucket", F.lit(True).alias("large"))
    )
    near = F.array(*(F.lit(mask) for mask in range(1 << SPLIT_BITS) if mask.bit_count() <= max_bits))
    placed = (
        placed.join(large, ["start", "bucket"], "left")
        .select("*", F.explode(F.when(F.col("large"), near).otherwise(F.array(F.lit(-1)))).alias("mask"))
        .withColumn("low", F.when(F.col("mask") >= 0, F.least("node", F.col("node").bitwiseXOR(F.col("mask")))).otherwise(-1))
    )
    tasks = max(placed.sparkSession.sparkContext.defaultParallelism, -(-fingerprints.count() * (max_bits + 1) // TASK_ROWS))

    columns = ["start", "code", "bucket", "node", "mask", "low"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({name: [] for name in columns}, dtype="int64")])
        rows = rows.sort_values(["start", "bucket", "mask", "low"], kind="stable")
        if len(rows):
            yield _spanning_forest(rows, max_bits)

    return (
        placed.repartition(tasks, "start", "bucket", "mask", "low")
        .select(*columns)
        .mapInPandas(join, "a long, b long")
    )


def _spanning_forest(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within the groups of rows that share all columns but the code."""
    keys = rows[["start", "bucket", "mask", "low"]].to_numpy()
    new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    order = np.lexsort((codes, np.cumsum(new)))
    codes = codes[order]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(codes)]
    # Two different nodes of a split bucket are joined with each other, all else with itself.
    node = rows["node"].to_numpy()[order]
    across = keys[first, 2] > 0
    middle = np.where(across, last - np.add.reduceat((node != np.repeat(node[first], last - first)).astype(np.int64), first), last)
    root = np.arange(len(codes))
    pairs = trie_pairs(codes, first, middle, np.where(across, middle, first), last, max_bits, 64 // (max_bits + 1))
    for left, right in pairs:
        root = join_roots(root, left, right)
    start = rows["start"].to_numpy().astype(np.uint64)
    plain = ((codes >> start) | (codes << ((np.uint64(64) - start) % np.uint64(64)))).view(np.int64)
    linked = root != np.arange(len(codes))
    return pd.DataFrame({"a": plain[linked], "b": plain[root[linked]]}).drop_duplicates()


def trie_pairs(
    codes: np.ndarray, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray, max_bits: int, depth: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs within ``max_bits`` between each range [a, a_end) and its [b, b_end).

    The ranges of a pair are the same or apart.  ``codes`` are sorted within every range
    and equal in their first ``depth`` bits, so a trie node is a range of positions.
    """
    todo = [(depth, a, a_end, b, b_end, np.zeros(len(a), np.int64))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        depth, a, a_end, b, b_end, used = todo.pop()
        small = ((a_end - a) * (b_end - b) <= _LEAF_PAIRS) | (depth == 64)
        for at in range(0, int(small.sum()), _STEP):
            yield from _leaves(codes, *(x[small][at : at + _STEP] for x in (a, a_end, b, b_end)), max_bits)
        a, a_end, b, b_end, used = (x[~small] for x in (a, a_end, b, b_end, used))
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.r_[0, np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)]
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        other = a != b
        below = [
            (a, a_mid, b, b_mid, used), (a_mid, a_end, b_mid, b_end, used), (a, a_mid, b_mid, b_end, used + 1),
            tuple(x[other] for x in (a_mid, a_end, b, b_mid, used + 1)),
        ]
        pairs = [np.concatenate(x) for x in zip(*below)]
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)
        pairs = [x[alive] for x in pairs]
        todo += [(depth + 1, *(x[at : at + _STEP] for x in pairs)) for at in range(0, len(pairs[0]), _STEP)]


def _leaves(codes, a, a_end, b, b_end, max_bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare every leaf below one node with every leaf below the other."""
    wide = b_end - b
    count = (a_end - a) * wide
    pair = np.repeat(np.arange(len(a)), count)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    left, right = a[pair] + nth // wide[pair], b[pair] + nth % wide[pair]
    near = (left != right) & (np.bitwise_count(codes[left] ^ codes[right]) <= max_bits)
    yield left[near], right[near]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's SimHash ``fingerprint`` and the near-duplicate component it is in.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the
    smallest ``doc_id`` reachable over links of ``max_bits`` differing bits or fewer.

    Null and empty texts have fingerprint zero and link like any other.  Repeated rows
    are all returned.  Rows without a ``doc_id`` get their component's id, which is null
    when no document of the component has an id.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    nodes = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    linked = classes.join(nodes, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    linked = stored(linked.select("fingerprint", "root", "first_id"), "fingerprint-components")
    components = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(components.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest ``doc_id``.

    Options and special cases are those of :func:`near_duplicates`.  Of rows that repeat
    a ``doc_id`` one stays.  Rows without a ``doc_id`` can't be told apart and all stay.
    """
    groups = stored(near_duplicates(docs, **options).select("doc_id", "component_id"), "near-duplicates")
    later = stored(groups.filter("doc_id != component_id").select("doc_id").distinct(), "later-duplicates")
    kept = docs.join(broadcast_if_small(later), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.dropna().groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
