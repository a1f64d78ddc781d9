"""Language identification by compression.

Each language has a dictionary of sample text.  A text compresses best with the dictionary
of its own language, so the smallest result names it.  Texts that compress about as well
with another dictionary are marked as uncertain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Documents of each language to learn from, about; their whole texts make its dictionary.
SAMPLE_DOCS = 150
#: A text is compressed in blocks of this size, so that the dictionary matters throughout.
BLOCK_BYTES = 2_048
LEVEL = 9
#: Share of its size that a text must save against the second-best language.
MARGIN = 0.01
_LETTER = regex.compile(r"\p{L}")
#: Keeps letters, ASCII or not, and turns all else into spaces.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _letters(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """A dictionary for every value of ``lang``, from a sample of ``docs``.

    The sample is drawn by a hash of ``doc_id`` and holds about ``sample_docs`` documents of
    each language; only it reaches Spark's driver.  Rows with a null ``lang``, ``text`` or
    ``doc_id`` are left out.
    """
    docs = docs.select("doc_id", "lang", "text").dropna()
    counts = docs.groupBy("lang").count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1e6 * sample_docs) / F.col("count")
    sample = docs.join(F.broadcast(counts), "lang").filter(drawn).select("lang", "text")
    sample = sample.distinct().toPandas().sort_values(["lang", "text"])
    parts = {lang: texts.sample(frac=1, random_state=7) for lang, texts in sample.groupby("lang")["text"]}
    return {lang: b" ".join(map(_letters, texts)) for lang, texts in parts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``certain`` to every row of ``docs``.

    ``text`` is read whole.  ``score`` weighs the chosen language against the others by the
    bytes they need; ``certain`` is false when the second-best needs less than ``margin``
    more.  Ties go to the first language by name.  Null texts and texts without a letter
    are ``und`` with score 0, and so is every text when there are no dictionaries.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "certain")

    @F.pandas_udf("lang_pred string, score double, certain boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, data in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)

        def one(text: str | None) -> tuple[str, float, bool]:
            if text is None or not compressors or not _LETTER.search(text):
                return UNKNOWN, 0.0, False
            data = _letters(text)
            blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
            sizes = {lang: sum(len(c.compress(block)) for block in blocks) for lang, c in compressors.items()}
            best = min(sizes, key=sizes.get)
            second = min((size for lang, size in sizes.items() if lang != best), default=2 * sizes[best])
            weights = sum(math.exp(-min(700.0, 100 * (size / sizes[best] - 1))) for size in sizes.values())
            return best, 1 / weights, second - sizes[best] >= margin * second

        for texts in batches:
            yield pd.DataFrame([one(text) for text in texts], columns=["lang_pred", "score", "certain"])

    return docs.withColumn("_judged", judge("text")).select(*docs.columns, "_judged.*")
