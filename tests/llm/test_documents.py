"""Operators on whole documents, against brute force on small made-up rows."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.llm import language, toxicity
from starforge.llm.decontaminate import drop_contaminated, find_benchmark_leaks
from starforge.llm.mixing import mix_sources
from starforge.llm.passages import _repeats, drop_repeated_passages, repeated_passages, windows_around, word_codes
from starforge.llm.simhash import drop_near_duplicates, fingerprint_of, near_duplicates

DOCS = "doc_id long, text string, item string"


def _text(seed, size, words=200):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(size))


def test_leaks_equal_exact_containment(spark):
    items = [(n, _text(n, 12 + n)) for n in range(8)] + [(8, "too short"), (9, None), (None, _text(3, 15))]
    docs = []
    for n in range(40):
        words = items[n % 8][1].split()
        for k in range(n % 4):  # every changed word breaks up to five shingles
            words[(5 * k) % len(words)] = "other"
        docs.append((n, f"{_text(100 + n, 50)} {' '.join(words).upper()}, {_text(200 + n, 30)}", "x"))
    docs += [(40, None, "x"), (41, "", "x"), (None, docs[0][1], "x"), (0, docs[0][1], "x")]

    def shingles(text):
        words = (text or "").lower().replace(",", "").split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    want = {
        (d, i) for d, text, _ in docs for i, item in items
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    frame, bench = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    leaks = find_benchmark_leaks(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == want and len(leaks) == len(want)
    leaking = {d for d, _ in want}
    assert sorted(r.doc_id for r in drop_contaminated(frame, bench).collect()) == sorted(d for d, *_ in docs if d not in leaking)


def test_near_duplicates_equal_all_pairs(spark):
    docs = [(n, _text(n // 3, 300) + (f" more {n}" if n % 3 else ""), "x") for n in range(30)]
    docs += [(30, None, "x"), (31, " \n", "x"), (32, "One", "x"), (33, "one", "x"), (33, "one", "x"), (None, "no id at all", "x")]
    codes = {d: fingerprint_of(text or "") for d, text, _ in docs if d is not None}
    root = {d: d for d in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(docs, DOCS)
    rows = near_duplicates(frame).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows if r.doc_id is not None} == {d: (f"{codes[d]:016x}", root[d]) for d in codes}
    kept = [r.doc_id for r in drop_near_duplicates(frame).collect()]
    assert sorted(kept, key=str) == sorted([*set(root.values()), None], key=str)
    assert drop_near_duplicates(frame.limit(0)).count() == 0


def test_repeated_passages_equal_all_windows(spark):
    rng, docs = random.Random(3), []
    pool = [_text(n, rng.choice([12, 20, 35, 60]), 40).split() for n in range(8)]
    for n in range(40):
        parts = [rng.choice(pool) if rng.random() < 0.6 else _text(900 + 7 * n + k, 15, 40).split() for k in range(rng.randrange(6))]
        docs.append((n, " ".join(sum(parts, [])), "x"))
    docs += [(40, None, "x"), (41, "", "x"), (None, docs[7][1], "x"), (42, docs[9][1].replace(" ", " \n"), "x")]
    seen, want = set(), {}
    for doc, text, _ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        words, hit = (text or "").split(), set()
        for k in range(len(words) - 9):
            window = tuple(words[k : k + 10])
            hit |= set(range(k, k + 10)) if window in seen else set()
            seen.add(window)
        if hit:
            want[doc] = hit
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    got = {r.doc_id: {k for a, b in r.spans for k in range(a, b)} for r in repeated_passages(frame, 10, 5).collect()}
    assert got == want
    left = {r.doc_id: r.text for r in drop_repeated_passages(frame, min_words=10, spread=5).collect()}
    for doc, text, _ in docs:
        words = [w for k, w in enumerate((text or "").split()) if k not in want.get(doc, ())]
        assert (left[doc] or "").split() == words


def test_windows_with_one_equal_code_are_no_repeats():
    def rows(*places):
        return pd.DataFrame(places, columns=["digest", "check", "doc", "text_hash", "at"])

    found = pd.concat(_repeats(iter([rows((5, 1, 1, 0, 0), (5, 2, 2, 0, 0)), rows((5, 2, 3, 0, 4), (5, 3, 4, 0, 0), (6, 3, 5, 0, 0))])))
    assert found[found["edge"] == 0]["doc"].tolist() == [3]
    assert found[found["edge"] > 0][["digest", "check", "doc", "edge"]].values.tolist() == [[5, 1, 1, 1], [6, 3, 5, 2]]
    codes = word_codes(" ".join(map(str, range(40))))
    at, digests, checks = windows_around(codes, np.array([0, 12, 39]), 10, 5)
    assert at.tolist() == [0, 8, 9, 10, 11, 12] and len(set(digests.tolist())) == len(set(checks.tolist())) == 6


def test_mix_fills_shortages_from_siblings_first(spark):
    rows = [(f"{d}{s}{n}", " w" * 10, d, s) for d, s, size in (("a", "x", 2), ("a", "y", 100), ("b", "z", 100)) for n in range(size)]
    docs = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "doc_id long, text string, domain string, source string")
    mix = mix_sources(docs, ["domain", "source"], {("a",): 1, ("b",): 1}, budget=1000, max_epochs=2).collect()
    tokens = {}
    for r in mix:
        tokens[r.source] = tokens.get(r.source, 0) + 10 * r.epochs
    assert tokens == {"x": 40, "y": 460, "z": 500}
    assert mix_sources(docs.limit(0), ["domain", "source"], {("a",): 1}).count() == 0


def _shares(node, tree, weights, budget, epochs):
    """Budgets of the leaves below a node, filling children up to what they hold."""
    if node not in tree:
        return {node: budget}

    def holds(n):
        return 0 if weights.get(n, 1) == 0 else tree["sizes"][n] * epochs if n not in tree else sum(map(holds, tree[n]))

    open_children, given = [n for n in tree[node] if holds(n)], {}
    while open_children:
        rate = (budget - sum(given.values())) / sum(weights.get(n, 1) for n in open_children)
        short = [n for n in open_children if holds(n) <= rate * weights.get(n, 1)]
        given |= {n: holds(n) for n in short} if short else {n: rate * weights.get(n, 1) for n in open_children}
        open_children = [n for n in open_children if short and n not in short]
    return {leaf: b for n, share in given.items() for leaf, b in _shares(n, tree, weights, share, epochs).items()}


def test_mix_equals_brute_force_and_weight_zero_loses_no_budget(spark):
    rng = random.Random(9)
    rows = [(n, " w" * rng.randrange(12), rng.choice("ab"), rng.choice("xyz")) for n in range(600)]
    names = "doc_id long, text string, domain string, source string"
    frame = spark.createDataFrame([(*r, "full", "leaf", 7) for r in rows], names + ", full string, leaf string, cutoff int")
    weights, budget = {("a",): 3, ("b",): 1, ("a", "x"): 0, ("a", "y"): 2}, 3_000
    found = mix_sources(frame, ["domain", "source"], weights, budget=budget, max_epochs=3, seed=4)
    assert found.columns == [*frame.columns, "epochs"] and found.filter("full != 'full' or leaf != 'leaf' or cutoff != 7").isEmpty()
    tree = {(): [("a",), ("b",)], ("a",): [("a", c) for c in "xyz"], ("b",): [("b", c) for c in "xyz"], "sizes": {}}
    for _, text, *path in rows:
        tree["sizes"][tuple(path)] = tree["sizes"].get(tuple(path), 0) + text.count("w")
    want = {}
    for leaf, share in _shares((), tree, weights, budget, 3).items():
        full, rest = divmod(share + 1e-6, tree["sizes"][leaf])
        own = frame.filter((F.col("domain") == leaf[0]) & (F.col("source") == leaf[1]))
        order = F.xxhash64(F.lit(4), F.lit(int(full)), "doc_id", F.xxhash64("text"))
        fits = True
        for doc, text in own.select("doc_id", "text").orderBy(order).collect():
            rest -= text.count("w")
            fits = fits and rest >= 0
            want[doc] = int(full) + fits
    assert {r.doc_id: r.epochs for r in found.collect()} == {doc: epochs for doc, epochs in want.items() if epochs}
    used = found.selectExpr("sum(epochs * (length(text) div 2)) as tokens").first().tokens
    assert budget - 60 < used <= budget


def test_near_fingerprints_link_as_in_brute_force(spark, monkeypatch):
    import numpy as np

    from starforge.llm import simhash
    from starforge.llm.components import connected_components

    rng = random.Random(11)
    codes = {rng.getrandbits(64) for _ in range(300)} | {rng.getrandbits(20) for _ in range(500)}
    codes |= {code ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for code in list(codes)}
    codes = np.array(sorted(code & (2**64 - 1) for code in codes), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    group = np.arange(len(codes))
    while (lower := np.where(near, group, len(codes)).min(axis=1)).tolist() != group.tolist():
        group = lower
    want = {frozenset(codes[group == root].view(np.int64).tolist()) for root in set(group.tolist())}
    frame = spark.createDataFrame([(code,) for code in codes.view(np.int64).tolist()], "fingerprint long")
    for task_rows in (simhash.TASK_ROWS, 100):  # the second splits large buckets
        monkeypatch.setattr(simhash, "TASK_ROWS", task_rows)
        groups = {}
        for node, root in connected_components(simhash.fingerprint_links(frame)).collect():
            groups.setdefault(root, {root}).add(node)
        assert set(map(frozenset, groups.values())) == {group for group in want if len(group) > 1}


def test_toxicity_and_language_on_held_out_documents(spark):
    # The toxic words are made up for this test.
    docs = [(n, _text(n, 60) + (" vile grobnik, and vile zmarg!" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    frame = spark.createDataFrame(docs + [(400, None, None), (401, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame, frame.filter("doc_id < 300"))
    scored = {r.doc_id: r for r in toxicity.score_documents(frame, model).collect()}
    assert all(scored[n].toxic == bool(label) for n, _, label in docs)
    assert not scored[400].toxic and not scored[401].toxic
    first, last = scored[304].toxic_spans[0], scored[304].toxic_spans[-1]
    assert docs[304][1][first[0] : last[1]] == "vile grobnik, and vile zmarg"

    spoken = {"aa": "lorum ipsa dolor wen kata", "bb": "thing ought weather phrase knight"}
    rng = random.Random(5)
    texts = [(n, lang, " ".join(rng.choices(spoken[lang].split(), k=20))) for n, lang in enumerate(["aa", "bb"] * 50)]
    frame = spark.createDataFrame(texts + [(100, None, None), (101, "aa", "12 !"), (102, "bb", "½ ²")], "doc_id long, lang string, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(frame, language.train(frame.filter("doc_id < 60"))).collect()}
    assert found == {n: lang for n, lang, _ in texts} | {100: "und", 101: "und", 102: "und"}


@pytest.mark.parametrize("text", ["", "a b", "a b c d", "A\u00a0B c\x0bD\n" * 9])
def test_fingerprint_follows_its_definition(text):
    import xxhash

    words = "".join(c.lower() if c < "\x80" else c for c in text).encode().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text) == want
