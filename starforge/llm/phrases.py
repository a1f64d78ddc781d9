"""Phrases whose words go together more often than chance, by set-oriented mining.

The corpus becomes a relation of occurrences: one row per text, position and phrase.  Two
phrases that overlap in all but their outer words make the next longer phrase, and only
phrases whose two parts are frequent can be frequent themselves.  So the relation is counted
length by length, each time over what the counts of the length before leave of it.

Texts are kept as arrays of word codes.  Both parts of an occurrence stand in the row of its
text, so occurrences are made anew from it for each length and never stored or joined; only
their counts are shuffled.  A length is counted twice: first by a short hash, which may take
different phrases for one and so keeps some too many but never too few, then what is left by
its words.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import BATCH_BYTES, settings, stored

# Executors get this module's code with each task and need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2_000
#: Share of a phrase's occurrences, in per cent, that a longer phrase must cover to replace it.
COVERED = 100
UNKNOWN = "und"
#: Characters that end a piece; no phrase reaches across them.
PIECE_END = b".,;:!?\n\v\f\r"
#: Stands for the end of a piece among the words, where no word can hold it, and has code 0.
_END = b"."
_PLAIN = bytes.maketrans(PIECE_END + b"\t", _END * len(PIECE_END) + b" ")
#: Frequent hashes are marked in 2 ** SLOT_BITS numbers of 64 bits, however many there are.
SLOT_BITS = 20
#: Codes repeat, so files hold each once, in a dictionary of up to so many bytes, and short numbers for the rest.
CODE_FILES = {"parquet.dictionary.page.size": "16000000", "compression": "zstd"}
_FACTOR = 0x9E3779B97F4A7C15


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Each 64-bit number turned into another one whose bits all depend on all of its bits."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(31))


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _coded(batch: pa.RecordBatch, seed: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """A batch's texts as one, A-Z in lower case, and where each word or end starts, its code and its row.

    Every text closes with an end.  A code depends on the word, its language and ``seed``.
    """
    texts = [(text or "").encode() + _END for text in batch["text"].to_pylist()]
    joined = b"".join(texts).lower().translate(_PLAIN)
    letters = np.frombuffer(joined, np.uint8)
    ends = letters == _END[0]
    in_word = ~ends & (letters != ord(" "))
    starts = np.flatnonzero(ends | (in_word & ~np.r_[False, in_word[:-1]]))
    values = _mixed(np.arange(256, dtype=np.uint64) + np.uint64(256 * seed + 1))
    values[ord(" ")] = 0
    # Each word's letters times rising powers; dividing by the first makes it the same everywhere.
    sums = np.add.reduceat(values[letters] * _powers(_FACTOR, len(letters)), starts)
    sums *= _powers(pow(_FACTOR, -1, 2**64), len(letters))[starts]
    rows = np.searchsorted(np.cumsum([len(text) for text in texts]), starts, side="right")
    langs = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in batch["lang"].to_pylist()]
    codes = _mixed(sums + np.array(langs, np.uint64)[rows]) | np.uint64(1)
    codes[ends[starts]] = 0
    return joined, starts, codes, rows


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[starts, len(values)].astype(np.int32)), pa.array(values.view(np.int64)))


def _texts(docs: DataFrame, seed: int) -> DataFrame:
    """Every text as its ``lang`` and the ``codes`` of its words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, _, codes, rows = _coded(batch, seed)
                texts = _lists(codes, np.searchsorted(rows, np.arange(batch.num_rows)))
                yield pa.RecordBatch.from_arrays([batch["lang"], texts], ["lang", "codes"])

    return docs.mapInArrow(encode, "lang string, codes array<long>")


def _is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = marks[hashes >> np.uint64(64 - SLOT_BITS)] >> (hashes >> np.uint64(58 - SLOT_BITS) & np.uint64(63))
    return (bits & np.uint64(1)).astype(bool)


def _vocabulary(docs: DataFrame, seed: int, marks: np.ndarray) -> DataFrame:
    """Every word whose code is marked, with its ``lang`` and ``code``, once or more."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                joined, starts, codes, rows = _coded(batch, seed)
                others = _coded(batch, seed + 1)[2]  # tell apart words that share a code
                places = np.flatnonzero(_is_marked(marks, codes) & (codes != 0))
                places = places[np.unique(others[places], return_index=True)[1]]
                # A word is followed by a space or an end, and so by the next start at the latest.
                words = [joined[starts[at] : starts[at + 1]].rstrip(b" ").decode() for at in places]
                langs = batch["lang"].take(pa.array(rows[places]))
                yield pa.RecordBatch.from_arrays([pa.array(codes[places].view(np.int64)), langs, pa.array(words, pa.string())], ["code", "lang", "phrase"])

    return docs.mapInArrow(collect, "code long, lang string, phrase string")


def _windows(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of so many words in the texts of a batch, one a row, and their hashes, 0 for runs across an end."""
    codes = batch["codes"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    if len(codes) < words:
        return np.empty((0, words), np.uint64), np.empty(0, np.uint64)
    runs = np.lib.stride_tricks.sliding_window_view(codes, words)
    hashes, whole = runs[:, 0].copy(), runs[:, 0] != 0
    for place in range(1, words):
        hashes = hashes * np.uint64(_FACTOR) + runs[:, place]
        whole &= runs[:, place] != 0
    return runs, np.where(whole, hashes, np.uint64(0))


def _likely(texts: DataFrame, words: int, parts: np.ndarray) -> DataFrame:
    """The ``hash`` of each occurrence of a phrase of so many words whose two parts are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, shorter = _windows(batch, words)[1], _windows(batch, words - 1)[1]
            frequent = _is_marked(parts, shorter)
            hashes = hashes[(hashes != 0) & frequent[:-1][: len(hashes)] & frequent[1:]]
            yield pa.RecordBatch.from_arrays([pa.array((hashes >> np.uint64(32)).astype(np.int64))], ["hash"])

    return texts.select("codes").mapInArrow(run, "hash long")


def _occurrences(texts: DataFrame, words: int, marks: np.ndarray) -> DataFrame:
    """The ``codes`` of each occurrence of a phrase of so many words that is marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, hashes = _windows(batch, words)
            found = runs[(hashes != 0) & _is_marked(marks, hashes)]
            yield pa.RecordBatch.from_arrays([_lists(found.ravel(), np.arange(len(found)) * words)], ["codes"])

    return texts.select("codes").mapInArrow(run, "codes array<long>")


def _marks(hashes: DataFrame) -> np.ndarray:
    """The values of ``hash``, of 32 bits, as a table of bits whose size doesn't depend on their number."""
    slot = F.shiftright("hash", 32 - SLOT_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("hash", 26 - SLOT_BITS).bitwiseAND(63).cast("int"))
    with settings(hashes.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
        found = hashes.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << SLOT_BITS, np.uint64)
    marks[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _numbered(phrases: DataFrame, label: str) -> DataFrame:
    return stored(phrases.withColumn("id", F.monotonically_increasing_id()), label)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, seed: int = 0) -> list[DataFrame]:
    """The phrases of each length from 1 to ``max_words`` that occur ``min_count`` times in their language.

    Each table has ``id``, ``lang``, ``phrase``, its ``codes``, ``n`` (all words of the language),
    ``heads`` and ``tails``: how often the phrase's first and last 1, 2, ... words occur, itself
    included.  Tables after the first also have ``first`` and ``last``, the ids of the phrases
    without the last and without the first word.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    texts = stored(_texts(docs, seed), "word-codes", CODE_FILES)
    totals = texts.groupBy("lang").agg(F.sum(F.size(F.array_remove("codes", 0))).alias("n"))
    words = texts.select(F.explode("codes").alias("code")).filter("code != 0").groupBy("code").agg(F.count("*").alias("a"))
    words = stored(words.filter(F.col("a") >= min_count), "frequent-codes")
    marks = _marks(words.select(F.shiftrightunsigned("code", 32).alias("hash")))
    named = _vocabulary(docs, seed, marks).distinct().join(words, "code").join(F.broadcast(totals), "lang")
    levels = [_numbered(named.select("lang", "phrase", F.array("code").alias("codes"), "n", F.array("a").alias("heads"), F.array("a").alias("tails")), "frequent-words")]
    if levels[0].count() > words.count():  # different words share a code
        return frequent_phrases(docs, min_count, max_words, seed + 1)

    for size in range(2, max_words + 1):
        marks = _marks(_likely(texts, size, marks).groupBy("hash").count().filter(F.col("count") >= min_count))
        counts = _occurrences(texts, size, marks).groupBy("codes").agg(F.count("*").alias("a")).filter(F.col("a") >= min_count)
        counts = counts.select("codes", "a", F.slice("codes", 1, size - 1).alias("head"), F.slice("codes", 2, size - 1).alias("tail"))
        parts = levels[-1]
        heads = parts.select(F.col("codes").alias("head"), F.col("id").alias("first"), "lang", "n", "heads", F.col("phrase").alias("start"))
        tails = parts.select(F.col("codes").alias("tail"), F.col("id").alias("last"), "tails", F.substring_index("phrase", " ", -1).alias("word"))
        found = counts.join(heads, "head").join(tails, "tail").select(
            "first", "last", "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "codes", "n",
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"),
        )
        levels.append(_numbered(found, "frequent-phrases"))
    return levels


def _weakest_cut(words: int) -> Column:
    """The cut of a phrase at which its parts go together least: ``score``, ``k``, ``l`` and ``r``.

    The score is a thousand times the phrase's count over the count expected if its parts
    were independent, rounded down.  Decimals of 38 digits keep the products exact.
    """
    cuts = []
    for k in range(1, words):
        left, right = f"heads[{k - 1}]", f"tails[{words - k - 1}]"
        product = f"(cast({left} as decimal(19,0)) * cast({right} as decimal(19,0)))"
        score = F.expr(f"(cast(1000 * heads[{words - 1}] as decimal(19,0)) * cast(n as decimal(19,0))) div {product}")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.expr(left).alias("l"), F.expr(right).alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, covered: int = COVERED
) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language by how strongly they hold together.

    ``docs`` has ``text`` and ``lang``; a null ``lang`` counts as ``und`` and a null text as
    empty.  Words are separated by spaces and tabs, A-Z is lower-cased, and phrases lie within
    pieces between punctuation marks or line ends.  Phrases must occur ``min_count`` times.  A
    phrase is left out when a longer one covers ``covered`` per cent of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of its parts at the weakest cut), ``n`` (all words of the language) and ``score``.
    Ties go to the more frequent phrase, then to the first by its bytes.  Repeated rows count
    as often as they occur; other columns are ignored.  Without frequent phrases there are no rows.
    """
    levels = frequent_phrases(docs.select("text", "lang"), min_count, max_words)
    scored = []
    for words, phrases in enumerate(levels[1:], 2):
        phrases = phrases.withColumn("a", F.element_at("heads", -1)).withColumn("cut", _weakest_cut(words))
        if words < max_words:  # whatever covers a phrase has a part one word longer that covers it too
            above = levels[words].select(F.explode(F.array("first", "last")).alias("id"), F.element_at("heads", -1).alias("above"))
            phrases = phrases.join(above.groupBy("id").agg(F.max("above").alias("above")), "id", "left")
            phrases = phrases.filter(F.expr(f"above is null or 100 * above < {int(covered)} * a"))
        scored.append(phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    if not scored:
        raise ValueError("phrases need max_words of 2 or more")
    found = scored[0]
    for more in scored[1:]:
        found = found.union(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
