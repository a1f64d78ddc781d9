"""The corpus pipeline, stage by stage, on documents made up here."""

import random

import pytest

import corpus_pipeline
from starforge.session import scratch_path

NAMES = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Clean, toxic, copied and leaking documents; the toxic words are made up for this test."""
    rng = random.Random(2)
    words = [f"w{n}" for n in range(900)]
    write = lambda size: " ".join(rng.choices(words, k=size))
    passage, item = write(70), write(12)
    texts = {n: write(80) for n in range(200)}
    texts |= {n: write(60) + " vile grobnik and vile zmarg" for n in range(200, 260)}
    texts |= {300: texts[0], 301: texts[1].upper(), 310: write(30) + " " + passage, 311: write(40) + " " + passage + " " + write(9)}
    texts |= {320: write(40) + " " + item + " " + write(40), 330: None, 331: "", 332: write(30_000)}
    rows = [(n, text, "en", f"src{n % 2}", None if text is None else len(text), 0.5, "kept") for n, text in texts.items()]
    folder = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, NAMES).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int(200 <= n < 260)) for n in range(260) if n % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_every_stage_does_its_part_and_keeps_clean_documents(spark, corpus):
    folder, texts, passage = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        kept[name] = {row.doc_id: row for row in docs.collect()}
        if name != "source mix":
            assert docs.columns == before.columns
    gone = set(range(200, 260))
    assert set(kept["toxicity"]) == set(texts) - gone
    gone |= {300, 301, 331}  # copies, and one of the two texts without words
    assert set(kept["near duplicates"]) == set(texts) - gone
    assert set(kept["repeated passages"]) == set(texts) - gone
    assert passage in kept["repeated passages"][310].text and passage not in kept["repeated passages"][311].text
    gone |= {320}
    assert set(kept["benchmark leaks"]) == set(texts) - gone
    assert set(kept["source mix"]) <= set(texts) - gone and len(kept["source mix"]) > 100
    assert all(row.score == 0.5 and row.spans == "kept" for row in kept["source mix"].values())


def test_an_empty_corpus_passes_through(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus[0])
        assert docs.count() == 0
