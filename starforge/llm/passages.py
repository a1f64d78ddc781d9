"""Passages that repeat across documents, found with a sparse suffix array.

Only some suffixes are kept: of every ``SPREAD`` neighbouring word positions the one whose
following words have the smallest digest.  The choice depends on the words alone, so two
copies of a passage keep the same suffixes.  The kept suffixes of all documents are sorted,
and those that begin like a neighbour mark where a passage may repeat.  From there the match
is extended left and right: the windows of ``min_words`` words around each mark are sorted
and compared in turn, and a window that an earlier document (or an earlier place in the same
one) holds as well is a repeat.  Repeated windows that touch form one passage.

Windows are compared by two independent codes of 96 bits in total: among 10^11 different
windows, two would be taken for equal with a chance below one in a million.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import BROADCAST_ROWS, broadcast_if_small, stored, text_hash, unused_names

MIN_WORDS = 50
#: Word positions of which one suffix is kept at least.
SPREAD = 25
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PRIME, _CHECK_PRIME = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Stands for a missing doc_id, so that such rows come last.
_NO_ID = 2**63 - 1
#: Places that a task hands on at a time, about.
_FRAME_PLACES = 100_000
_WORDS = ["digest", "check"]
_PLACE = [*_WORDS, "doc", "text_hash", "at"]
_PLACE_SCHEMA = "digest long, check int, doc long, text_hash long, at int"


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for each word between white space."""
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_codes(codes: np.ndarray, size: int, prime: int = _PRIME) -> np.ndarray:
    """A code for each run of ``size`` words; each odd ``prime`` gives other ones."""
    if len(codes) < size:
        return codes[:0]
    runs, length = codes, 1
    for bit in f"{size:b}"[1:]:
        runs = runs[:-length] * np.uint64(pow(prime, length, 2**64)) + runs[length:]
        length *= 2
        if bit == "1":
            runs = runs[:-1] * np.uint64(prime) + codes[length:]
            length += 1
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return runs ^ (runs >> np.uint64(29))


def kept_suffixes(codes: np.ndarray, min_words: int, spread: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the kept suffixes, the codes of the words they begin with, and zeros.

    A run of ``min_words`` words holds at least one of them whole, wherever it stands.
    These codes only tell where to look, so they need no second one to check them.
    """
    runs = run_codes(codes, min_words - spread + 1)
    if len(runs) < spread:
        return np.array([], int), runs[:0], np.array([], np.int32)
    at = np.unique(sliding_window_view(runs, spread).argmin(axis=1) + np.arange(len(runs) - spread + 1))
    return at, runs[at], np.zeros(len(at), np.int32)


def windows_around(codes: np.ndarray, marks: np.ndarray, min_words: int, spread: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the windows that may hold a marked suffix, and the two codes of each."""
    windows = run_codes(codes, min_words)
    near = (np.asarray(marks)[:, None] - np.arange(spread)).reshape(-1)
    at = np.unique(near[(near >= 0) & (near < len(windows))])
    return at, windows[at], run_codes(codes, min_words, _CHECK_PRIME)[at].astype(np.uint32).view(np.int32)


def _frames(found: Iterable[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Tables of places, from each document's id, text hash, positions and their codes."""
    held, size = [], 0
    for document in found:
        if len(document[2]):
            held.append(document)
            size += len(document[2])
        if size >= _FRAME_PLACES:
            yield _frame(held)
            held, size = [], 0
    if held:
        yield _frame(held)


def _frame(held: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    docs, hashes, at, digests, checks = zip(*held)
    counts = [len(places) for places in at]
    return pd.DataFrame({
        "digest": np.concatenate(digests).view(np.int64), "check": np.concatenate(checks), "doc": np.repeat(np.array(docs, np.int64), counts),
        "text_hash": np.repeat(np.array(hashes, np.int64), counts), "at": np.concatenate(at).astype(np.int32),
    })


def _in_order(places: DataFrame) -> DataFrame:
    """All rows sorted over all partitions; a digest with many rows spans several."""
    return places.repartitionByRange(*_PLACE).sortWithinPartitions(*_PLACE)


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows with the digest of a neighbour, and those at a batch's edge, whose neighbour isn't at hand."""
    for rows in batches:
        same = rows["digest"].to_numpy()[1:] == rows["digest"].to_numpy()[:-1]
        yield rows[np.r_[True, same][: len(rows)] | np.r_[same, True][: len(rows)]]


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose words stand at an earlier place too; those with ``edge`` 0 are sure.

    The place at which a partition opens may have an earlier one in the partition before.
    Its rows are returned with ``edge`` 1, and the first place of the partition's last
    words with ``edge`` 2, so that the two can be compared.  Only these keep their codes.
    """
    opening = head = None
    for rows in batches:
        if not len(rows):
            continue
        places = rows[_PLACE].to_numpy()
        opening = places[0] if opening is None else opening
        head = places[0] if head is None or (head[:2] != places[0, :2]).any() else head
        # The first place with each row's words: the one carried over, or a row of this batch.
        new = np.r_[False, (places[1:, :2] != places[:-1, :2]).any(axis=1)]
        heads = np.vstack([head, places])[np.maximum.accumulate(np.where(new, np.arange(1, len(places) + 1), 0))]
        head = heads[-1]
        opens = (places == opening).all(axis=1)
        codes = {name: rows[name].where(opens, 0) for name in _WORDS}
        yield rows.assign(**codes, edge=opens.astype(np.int32))[opens | (places != heads).any(axis=1)]
    if head is not None:
        yield pd.DataFrame([[*head, 2]], columns=[*_PLACE, "edge"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, spread: int = SPREAD) -> DataFrame:
    """The passages of ``min_words`` words or more that each document repeats.

    Words are what stands between white space, compared exactly.  The first document to
    hold a passage, by ``doc_id``, keeps it; later documents, and later places in the same
    one, repeat it.  Returns ``doc_id``, ``text_hash`` (xxhash64 of the text) and
    ``spans``, an array of the first word and the word after the last one of each passage.

    Documents that repeat nothing, null texts and texts of fewer words have no row.
    Rows that share both ``doc_id`` and text are one document.  Rows without a ``doc_id``
    come last.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), text_hash("text").alias("text_hash"), "text").filter("text is not null")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield from _frames(
                (doc, hashed, *kept_suffixes(word_codes(text), min_words, spread))
                for doc, hashed, text in zip(rows["doc"], rows["text_hash"], rows["text"])
            )

    suffixes = stored(docs.mapInPandas(keep, _PLACE_SCHEMA), "suffixes")
    marks = stored(_in_order(suffixes).mapInPandas(_shared, _PLACE_SCHEMA).select("doc", "text_hash", "at"), "shared-suffixes")
    marked = marks.groupBy("doc", "text_hash").agg(F.collect_set("at").alias("marks"))  # no more than the text has words
    if marks.count() <= BROADCAST_ROWS:
        marked = F.broadcast(marked)

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield from _frames(
                (doc, hashed, *windows_around(word_codes(text), marks, min_words, spread))
                for doc, hashed, text, marks in zip(rows["doc"], rows["text_hash"], rows["text"], rows["marks"])
            )

    windows = docs.join(marked, ["doc", "text_hash"]).select("doc", "text_hash", "text", "marks")
    windows = stored(windows.mapInPandas(extend, _PLACE_SCHEMA), "windows")
    repeats = stored(_in_order(windows).mapInPandas(_repeats, _PLACE_SCHEMA + ", edge int"), "repeated-windows")
    place = F.struct("doc", "text_hash", "at")
    firsts = repeats.filter("edge = 2").groupBy(*_WORDS).agg(F.min(place).alias("first"))  # one a partition at most
    opening = repeats.filter("edge = 1").distinct().join(firsts, _WORDS).filter(F.col("first") < place)
    starts = repeats.filter("edge = 0").select("doc", "text_hash", "at").union(opening.select("doc", "text_hash", "at"))

    @F.pandas_udf("array<array<int>>")
    def joined(lists: pd.Series) -> pd.Series:
        return lists.map(lambda at: passages(np.unique(at), min_words))

    return (
        starts.groupBy("doc", "text_hash").agg(F.collect_set("at").alias("starts"))
        .select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "text_hash", joined("starts").alias("spans"))
    )


def passages(starts: np.ndarray, min_words: int) -> list[list[int]]:
    """Join windows that overlap or touch, given by their sorted first words."""
    new = np.flatnonzero(np.diff(starts) > min_words) + 1
    return [[int(part[0]), int(part[-1]) + min_words] for part in np.split(starts, new)]


def cut(text: str, spans: list[list[int]]) -> str:
    """The text without the words of the spans and the white space after them."""
    data = text.encode("utf-8", "replace")
    begins = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for first, after in spans:
        kept.append(data[at : begins[first]])
        at = begins[after]
    return b"".join([*kept, data[at:]]).decode("utf-8")


def drop_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``; all other columns stay.

    Options and special cases are those of :func:`repeated_passages`.  A text that was
    repeated as a whole is left empty.
    """
    of_id, of_text, cuts = unused_names(docs, "of_id", "of_text", "cuts")
    spans = stored(repeated_passages(docs, **options).toDF(of_id, of_text, cuts), "repeated-passages")
    same = docs["doc_id"].eqNullSafe(spans[of_id]) & (text_hash("text") == spans[of_text])

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None else cut(text, found) for text, found in zip(texts, spans)], dtype=object)

    # Only texts with something to cut are sent to Python.
    text = F.coalesce(without(F.when(F.col(cuts).isNotNull(), F.col("text")), cuts), "text")
    spans = broadcast_if_small(spans, varying=16 * F.size(cuts))
    return docs.join(spans, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
