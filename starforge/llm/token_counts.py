"""Count the tokens that a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character.  Dynamic
programming then keeps, for each character, the best score of a split up to there and its
number of pieces.  Of equal scores the split with the longest last piece wins, and unknown
characters cost ten less than the worst piece, as the tokenizer itself decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE = "▁"
_UNKNOWN_COST = 10.0
#: Words whose counts a task remembers, and the longest of them.
_REMEMBERED, _REMEMBERED_LENGTH = 400_000, 40


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores.  With ``byte_fallback`` an unknown character makes a token per
    byte; otherwise a run of unknown characters makes one token.  ``model`` holds the model file,
    by whose rules texts are normalised first; without it only spaces are marked."""

    pieces: dict[str, float]
    byte_fallback: bool = True
    model: bytes | None = None

    def normaliser(self) -> Callable[[str], str]:
        """Turns a text into what is split into pieces, spaces marked."""
        if self.model is None:
            return lambda text: SPACE + text.replace(" ", SPACE) if text else ""
        return sentencepiece.SentencePieceProcessor(model_proto=self.model).normalize


def load_vocabulary(path: str) -> UnigramVocabulary:
    """The scored pieces and the normalisation of a sentencepiece model file.

    The scores of a unigram model are logarithms of probabilities.  Those of a BPE model only
    rank its pieces, so a piece's probability is taken to fall with its rank, as words' do.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [n for n in ids if not (model.is_unknown(n) or model.is_control(n) or model.is_byte(n) or model.is_unused(n))]
    scores = {model.id_to_piece(n): model.get_score(n) for n in plain}
    proto = ModelProto.FromString(model.serialized_model_proto())
    if proto.trainer_spec.model_type == TrainerSpec.BPE:
        scores = {piece: -math.log(rank) for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 2)}
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)), proto.SerializeToString())


def counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    """A function that counts a text's tokens.

    Texts are normalised, which turns spaces into a visible mark.  When no piece goes on with
    a mark after another character, no token crosses the start of a word, so each word is
    counted by itself and remembered.
    """
    pieces, fallback, normal = vocabulary.pieces, vocabulary.byte_fallback, vocabulary.normaliser()
    automaton = ahocorasick.Automaton()
    for piece, score in pieces.items():
        automaton.add_word(piece, (len(piece), score))
    if pieces:
        automaton.make_automaton()
    unknown = min(pieces.values(), default=0.0) - _UNKNOWN_COST

    characters = {piece for piece in pieces if len(piece) == 1}

    def split(text: str) -> int:
        # Up to each character: best score, number of tokens, whether the last one is unknown.
        scores, counts, open_run = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1), [False] * (len(text) + 1)
        strange = iter(() if characters.issuperset(text) else [n for n, char in enumerate(text) if char not in characters])
        at = next(strange, math.inf)

        def pass_unknown() -> None:
            if scores[at] + unknown > scores[at + 1]:
                scores[at + 1], open_run[at + 1] = scores[at] + unknown, True
                counts[at + 1] = counts[at] + (len(text[at].encode("utf-8", "replace")) if fallback else not open_run[at])

        for end, (length, score) in automaton.iter(text) if pieces else ():  # by end, longest first
            while at < end:
                pass_unknown()
                at = next(strange, math.inf)
            total = scores[end + 1 - length] + score
            if total > scores[end + 1]:
                scores[end + 1], counts[end + 1] = total, counts[end + 1 - length] + 1
        while at < len(text):
            pass_unknown()
            at = next(strange, math.inf)
        return counts[-1]

    if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or not fallback:
        return lambda text: split(normal(text))

    words, known = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), {}

    def count(text: str) -> int:
        total = 0
        for word in words.findall(normal(text)):
            n = known.get(word)
            if n is None:
                n = split(word)
                if len(known) < _REMEMBERED and len(word) <= _REMEMBERED_LENGTH:
                    known[word] = n
            total += n
        return total

    return count


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, text: str = "text") -> DataFrame:
    """Add ``tokens``, the number of tokens of the whole text, to every row of ``docs``.

    Null and empty texts have 0 tokens.  A column named ``tokens`` is replaced.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(vocabulary)
        for texts in batches:
            yield pd.Series([count(text or "") for text in texts], dtype="int64")

    return docs.withColumn("tokens", tokens(text))
