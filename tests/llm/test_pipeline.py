"""The whole pipeline on small documents with one of everything it should catch."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

ITEM = "Which river flows through the old town before it turns north and meets the sea near the lighthouse?"


def prose(seed, words=80):
    """Made-up prose, different for every seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "and", "to"]) if k % 3 == 0 else f"w{pick.randrange(10 ** 6)}" for k in range(words))


@pytest.fixture()
def corpus(spark, scratch_dir):
    """A folder with documents, labels and benchmark; some columns are named like those that operators add."""
    texts = {i: prose(i) for i in range(40)}
    texts[40] = texts[0]
    texts[41] = texts[1] + " end"
    texts[42] = f"{prose(42)} {' '.join(texts[2].split()[20:50])} {prose(43)}"
    texts[44] = f"{prose(44)} {ITEM} {prose(45)}"
    texts |= {i: prose(i).upper().replace(" ", "!! ") for i in range(50, 62)}
    texts |= {70: None, 71: "", 72: "word"}
    rows = [(i, t, "en", None if i % 2 else "web", None if t is None else len(t), f"own{i}", i) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, poor long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 50), 0) for i in [*range(0, 30), *range(50, 58)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_catches_its_documents_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, gone = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = docs.checkpoint()
        before = {r["doc_id"]: r for r in docs.collect()}
        docs = stage(spark, docs, corpus)
        after = {r["doc_id"]: r for r in docs.collect()}
        assert docs.dtypes == columns and all(r["kept"] == f"own{i}" and r["poor"] == i for i, r in after.items())
        gone.append((set(before) - set(after), {i for i, r in after.items() if r["text"] != before[i]["text"]}))
    assert gone == [(set(range(50, 62)), set()), ({40, 41}, set()), (set(), {42}), ({44}, set())]


def test_run_packs_what_is_left(spark, corpus):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, corpus).collect()}
    assert packed == {*range(40), 42, 70, 71, 72}
