"""Phrase mining, whitening and near-duplicate vectors against brute force, on rows made up here."""

import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import phrases
from starforge.llm.phrases import collocations
from starforge.llm.vector_copies import near_duplicate_vectors
from starforge.llm.whitening import exceeding, leading_components, whiten


def _phrases_by_hand(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", tuple(words[at : at + size])) for at in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    found = {}
    for (lang, words), a in frequent.items():
        inside = lambda longer: any(longer[at : at + len(words)] == words for at in range(len(longer) - len(words) + 1))
        if any(other == lang and len(longer) > len(words) and more >= a and inside(longer) for (other, longer), more in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, phrases in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1)
    }


def test_phrases_equal_brute_force(spark):
    random = np.random.default_rng(3)
    words = ["New", "new", "york", "CITY", "the", "ÄRA", "of", "a b", "x.y", "end", "\t", "\n", "-"]
    rows = [(lang, " ".join(random.choice(words, size))) for lang in ("en", "de", None, "und") for size in random.integers(0, 60, 40)]
    rows += [("en", None), ("en", ""), ("fr", "..."), ("fr", "once only"), ("en", "in new york city today, in new york city")] + [("de", "of the end")] * 9
    rows += [("en", "again and again " * 3_000)]  # one long text
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, phrase int, id int").repartition(5)
    found = {tuple(row) for row in collocations(frame, min_count=7, max_words=4, top=40).collect()}
    expected = _phrases_by_hand(rows, 7, 4, 40)
    assert found == expected and len(expected) > 60


def test_no_frequent_phrases_give_no_rows(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([("en", "a b c")], schema)).count() == 0


def test_phrase_counting_stores_no_row_for_each_word(spark, monkeypatch):
    written, store = [], phrases.stored

    def counting(*args):
        written.append(store(*args))
        return written[-1]

    monkeypatch.setattr(phrases, "stored", counting)
    texts = spark.createDataFrame([("en", "one two three four five six " * 200)] * 4, "lang string, text string")
    assert collocations(texts).count() > 0
    assert max(table.count() for table in written) < 50


def test_words_that_share_a_code_are_told_apart(spark, monkeypatch):
    code = phrases._coded

    def clashing(batch, seed):
        joined, starts, codes, rows = code(batch, seed)
        return joined, starts, np.minimum(codes, 1 if seed == 0 else 2**64 - 1).astype(np.uint64), rows

    monkeypatch.setattr(phrases, "_coded", clashing)
    texts = spark.createDataFrame([("en", "new york, old town")] * 5, "lang string, text string")
    assert {row.phrase for row in collocations(texts, min_count=5).collect()} == {"new york", "old town"}


@pytest.mark.parametrize("values", [[5, 5, 3, 3, 3, 1, 0.5], [1] * 6, [9, 4, 1e-3, 0, 0], [2], list(np.linspace(1, 1.001, 30))])
def test_sliced_spectrum_equals_the_full_one(values):
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_components(matrix, 20)
    positive = sorted((v for v in values if v > 0), reverse=True)[:20]
    assert np.allclose(found, positive, rtol=1e-10, atol=1e-13)
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12) and np.allclose(matrix @ axes.T, axes.T * found, atol=1e-10)
    for shift in (-1, 0.7, 2.5, 100):
        assert exceeding(matrix, shift) == sum(v > shift for v in values)


def test_whitened_vectors_have_unit_covariance_and_exact_deviations(spark):
    x = np.random.default_rng(2).normal(size=(300, 6)) @ np.random.default_rng(4).normal(size=(6, 6)) * 3
    x[7] = x[8]
    rows = [(n, v.tolist()) for n, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (905, [1.0])]
    frame = spark.createDataFrame([(*row, 0) for row in rows + odd + rows[:1]], "vec_id long, embedding array<double>, n int")
    found = whiten(frame, components=4).toPandas()
    whole = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in [*x, x[0]]], object)
    n, sums = len(whole), whole.sum(axis=0)
    assert len(found) == n * 4 and set(found["n"]) == {n} and set(found["vec_id"]) == set(range(300))
    deviations = {k: int(((n * row - sums) ** 2).sum()) for k, row in enumerate(whole[:300])}
    assert {k: int(d) for k, d in zip(found["vec_id"], found["deviation"])} == deviations
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    values, axes = np.linalg.eigh(np.cov(whole.astype(float).T, bias=True))
    expected = (whole[:300].astype(float) - (sums / n).astype(float)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-6)
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values[::-1][:4] / values.sum())


def test_equal_or_missing_vectors_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark):
    random = np.random.default_rng(6)
    x = random.normal(size=(1500, 24))
    for start in range(0, 1400, 200):  # groups of close vectors, some of them equal or of another length
        x[start : start + 60] = x[start] + 0.2 * random.normal(size=(60, 24))
        x[start + 60 : start + 65] = x[start]
        x[start + 65 : start + 68] = 3 * x[start]
    labels = [int(k) for k in random.integers(0, 2, len(x))]
    rows = [(n, v.tolist(), label) for n, (v, label) in enumerate(zip(x, labels))]
    odd = [(5000, None, 0), (5001, [0.0] * 24, 0), (5002, [float("nan")] * 24, 0), (5003, [1.0, None], 0), (5004, x[0].tolist(), None), (5005, [], 1)]
    frame = spark.createDataFrame([(*row, "") for row in rows + odd], "vec_id long, embedding array<double>, label int, node string")
    found = near_duplicate_vectors(frame, recall=0.99999).toPandas().set_index("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    group = np.arange(len(x))
    while (lower := np.where(linked, group, len(x)).min(axis=1)).tolist() != group.tolist():
        group = lower
    assert len(found) == len(rows) + len(odd)
    assert found.loc[range(len(x)), "n_links"].tolist() == (linked.sum(axis=1) - 1).tolist()
    assert found.loc[range(len(x)), "component_id"].tolist() == group.tolist()
    assert (found["kept"] == (found.index == found["component_id"])).all()
    assert (found.loc[[row[0] for row in odd], "n_links"] == 0).all() and found.loc[[row[0] for row in odd], "kept"].all()
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_a_bucket_larger_than_one_part_loses_no_link(spark):
    x = 1 + 0.05 * np.random.default_rng(8).normal(size=(2500, 8))
    frame = spark.createDataFrame([(n, v.tolist(), "a") for n, v in enumerate(x)], "vec_id long, embedding array<float>, label string")
    found = near_duplicate_vectors(frame).toPandas()
    assert set(found["n_links"]) == {2499} and set(found["component_id"]) == {0} and found["kept"].sum() == 1
