"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so the words of a labelled sample are labelled first: in a
toxic document the words that go with toxic documents most are toxic, all others are not.
A field with two states (toxic, neutral) learns from these labelled words.  Forward and
backward passes over a document give the probability that each word is toxic; a small
logistic regression turns their sum into the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import broadcast_if_small, stored

#: Labelled documents of each class to learn from, about.
SAMPLE_DOCS = 2_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
WORD = re.compile(r"\w+")
_STEMS = (4, 5)
#: Words whose weights a task remembers.
_REMEMBERED = 50_000
#: Words in a window that the field learns from, and windows looked at in a gradient step.
_WINDOW, _STEP_WINDOWS = 24, 3_000


def _features(word: str) -> list[str]:
    """A lower-cased word and its stems."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)]


@dataclass
class SpanModel:
    """Weights of the field, and of the regression from toxic words to the document."""

    weights: dict[str, float]
    bias: float  # of the toxic state, for every word
    steps: np.ndarray  # scores of the steps [from, to] between neutral (0) and toxic (1)
    document: np.ndarray = field(default_factory=lambda: np.array([-6.0, 6.0]))  # intercept, weight of log(1 + toxic words)

    def word_weight(self, word: str) -> float:
        word, weight = word.lower(), self.weights.get
        return weight(word, 0.0) + sum(weight(word[:n] + "*", 0.0) for n in _STEMS if len(word) > n)

    def marginals(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words with weights, and their probabilities of being toxic.

        Runs of words without weights all take the same step, so a power of its matrix
        crosses each run at once and the result is that of a pass over every word.
        """
        at = np.flatnonzero(values)
        plain = np.exp(self.steps) * np.array([1.0, math.exp(self.bias)])
        gaps = np.diff(np.r_[-1, at, len(values)])
        bridges = {g: _power(plain, g - 1) for g in set(gaps.tolist())}
        own = [np.array([1.0, math.exp(min(50.0, self.bias + v))]) for v in values[at]]
        forward = [np.array([1.0, math.exp(self.bias)])] if gaps[0] > 1 else []
        state, ahead = (forward[0] @ _power(plain, gaps[0] - 2) if forward else None), []
        for k, word in enumerate(own):
            if k:
                state = state @ bridges[gaps[k]]
            state = word if state is None else (state @ np.exp(self.steps)) * word
            state = state / state.sum()
            ahead.append(state)
        behind = bridges[gaps[-1]] @ np.ones(2)
        toxic = np.empty(len(at))
        for k in range(len(own) - 1, -1, -1):
            both = ahead[k] * behind
            toxic[k] = both[1] / both.sum()
            if k:
                behind = bridges[gaps[k]] @ (np.exp(self.steps) @ (own[k] * behind))
                behind = behind / behind.sum()
        return at, toxic

    def score(self, toxic_words: float) -> float:
        z = float(self.document @ np.array([1.0, math.log1p(toxic_words)]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _power(matrix: np.ndarray, n: int) -> np.ndarray:
    """A power of the matrix, scaled so that it stays within range."""
    out, square = np.eye(2), matrix / matrix.sum()
    while n > 0:
        if n & 1:
            out = out @ square
            out = out / out.sum()
        square = square @ square
        square, n = square / square.sum(), n >> 1
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> SpanModel:
    """Learn from about ``sample_docs`` documents of each class (label 1 and 0).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``.  The
    sample is drawn by a hash of ``doc_id``, and only it reaches Spark's driver.  Null
    labels, ids and texts are left out; a document with both labels is toxic.  Without examples of both classes every document
    gets a low score.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, sample_docs / max(1, counts.get(1, 0))).otherwise(sample_docs / max(1, counts.get(0, 0)))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    drawn = broadcast_if_small(stored(drawn, "labelled-sample"))
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").dropna().select("text", "label").toPandas().drop_duplicates("text")
    sample = sample.sort_values(["label", "text"])
    if sample["label"].nunique() < 2:
        return SpanModel({}, -5.0, np.zeros((2, 2)))
    vocabulary: dict[str, int] = {}
    texts = [
        np.array([vocabulary.setdefault(word.lower(), len(vocabulary)) for word in WORD.findall(text)], int)
        for text in sample["text"]
    ]
    toxic = sample["label"].to_numpy() == 1
    model = _fit_field([*vocabulary], texts, toxic)
    weights = np.array([model.word_weight(word) for word in vocabulary])
    sums = np.array([_toxic_words(model, weights[text])[0] for text in texts])
    balance = np.where(toxic, counts[1] / toxic.sum(), counts[0] / (~toxic).sum())
    model.document = _fit_regression(np.log1p(sums), toxic, balance / balance.mean())
    return model


def _pulls(words: list[str], texts: list[np.ndarray], toxic: np.ndarray) -> dict[str, float]:
    """The features that go with toxic documents, and how strongly."""
    there = {True: Counter(), False: Counter()}
    for text, bad in zip(texts, toxic):
        there[bool(bad)].update({f for n in set(text.tolist()) for f in _features(words[n])})
    ratio = toxic.sum() / (~toxic).sum()
    pulls = {f: math.log((n + 0.5) / (there[False][f] * ratio + 0.5)) for f, n in there[True].items() if n > 1}
    return {f: x for f, x in pulls.items() if x > 1}


def _fit_field(words: list[str], texts: list[np.ndarray], toxic: np.ndarray) -> SpanModel:
    """Fit the field by gradient steps on windows of labelled words; texts hold positions in ``words``."""
    pulls = _pulls(words, texts, toxic)
    ids = {f: n for n, f in enumerate(pulls, 1)}
    own = np.array([([ids.get(f, 0) for f in _features(word)] + [0, 0])[:3] for word in words])
    pull = np.r_[0.0, [*pulls.values()]][own].max(axis=1)
    own, pull = np.vstack([own, [-1, 0, 0]]), np.r_[pull, 0.0]  # the last one fills windows up
    windows, marks = [], []
    for text, bad in zip(texts, toxic):
        filled = np.pad(text, (0, -len(text) % _WINDOW), constant_values=-1).reshape(-1, _WINDOW)
        marked = (pull[filled] >= max(1.5, pull[text].max(initial=0) - 1.5)) & bad
        use = pull[filled].any(axis=1)
        use[:1] = True
        windows.append(filled[use])
        marks.append(marked[use])
    windows, marks = np.concatenate(windows), np.concatenate(marks)
    mixed = np.random.default_rng(7).permutation(len(windows))
    theta = np.r_[np.zeros(len(ids) + 1), -3.0, np.zeros(4)]  # weights (0: no feature), bias, steps
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    steps = max(120, 2 * -(-len(mixed) // _STEP_WINDOWS))  # every window is seen twice or more
    for step in range(1, steps + 1):
        pick = mixed[:_STEP_WINDOWS]
        mixed = np.roll(mixed, -_STEP_WINDOWS)
        x = own[windows[pick]]
        gradient = _gradient(theta, np.maximum(x, 0), marks[pick].astype(float), (x[:, :, 0] >= 0).astype(float)) + 1e-3 * theta
        gradient[0] = 0
        first, second = 0.9 * first + 0.1 * gradient, 0.98 * second + 0.02 * gradient**2
        theta -= 0.15 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.98**step)) + 1e-6)
    weights = {f: float(theta[n]) for f, n in ids.items() if abs(theta[n]) > 0.05}
    return SpanModel(weights, float(theta[-5]), theta[-4:].reshape(2, 2))


def _gradient(theta: np.ndarray, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Of the negative log-likelihood, by forward and backward passes over all windows at once."""
    scores = (theta[:-5][x].sum(axis=2) + theta[-5]).clip(-30, 30)
    emit = np.stack([np.ones_like(scores), np.exp(scores)], axis=2) * real[:, :, None] + (1 - real[:, :, None]) * np.array([1.0, 0.0])
    steps = np.exp(theta[-4:].reshape(2, 2))
    width = x.shape[1]
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        now = (ahead[:, t - 1] @ steps) * emit[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        now = (emit[:, t + 1] * behind[:, t + 1]) @ steps.T
        behind[:, t] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    error = (both[:, :, 1] / both.sum(axis=2) - y) * real
    gradient = np.zeros_like(theta)
    gradient[:-5] = np.bincount(x.reshape(-1), np.repeat(error.reshape(-1), x.shape[2]), len(theta) - 5)
    gradient[-5] = error.sum()
    pairs = ahead[:, :-1, :, None] * steps * (emit[:, 1:] * behind[:, 1:])[:, :, None, :]
    pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True)
    seen = np.stack([1 - y, y], axis=2)
    inside = real[:, 1:, None, None]
    gradient[-4:] = ((pairs - seen[:, :-1, :, None] * seen[:, 1:, None, :]) * inside).sum(axis=(0, 1)).reshape(-1)
    return gradient / len(x)


def _fit_regression(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression on one value, by Newton steps with a small penalty."""
    x, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ beta).clip(-30, 30)))
        gradient = x.T @ (weight * (p - toxic)) + 0.1 * beta
        beta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return beta


def _toxic_words(model: SpanModel, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The expected number of toxic words, and the positions of those that are likely toxic."""
    if not weights.any():
        return 0.0, np.array([], int)
    at, toxic = model.marginals(weights)
    return float(toxic.sum()), at[toxic >= 0.5]


def toxicity(text: str, model: SpanModel) -> Column:
    """The ``score`` (0 to 1) and ``toxic_spans`` of a text column, as a struct.

    ``toxic_spans`` lists the start and end offsets, in characters, of the likely toxic
    words.  Every text is read whole.  Null and empty texts have no toxic words and get
    the lowest score.
    """

    @F.pandas_udf("score double, toxic_spans array<array<int>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            if (value := known.get(word)) is None:
                value = model.word_weight(word)
                if len(known) < _REMEMBERED:
                    known[word] = value
            return value

        for texts in batches:
            scores, spans = [], []
            for text in texts:
                words = WORD.findall(text or "")
                toxic, at = _toxic_words(model, np.fromiter(map(weight, words), float, len(words)))
                scores.append(model.score(toxic))
                found = [m.span() for m in WORD.finditer(text)] if len(at) else []
                spans.append([list(found[k]) for k in at])
            yield pd.DataFrame({"score": scores, "toxic_spans": spans})

    return judge(text)


def score_documents(docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, ``toxic`` (score of ``threshold`` or more) and ``toxic_spans`` to ``docs``.

    See :func:`toxicity`.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "toxic", "toxic_spans")
    judged = docs.withColumn("_judged", toxicity("text", model))
    return judged.select(
        *docs.columns, "_judged.score", (F.col("_judged.score") >= threshold).alias("toxic"), "_judged.toxic_spans"
    )
