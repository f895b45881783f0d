"""The quality scorer, the language model and vector search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ltvcurves.llm.language_model import score_documents
from ltvcurves.llm.quality import keep_good
from ltvcurves.llm.vector_search import top_neighbours


def test_scorer_tells_held_out_documents_apart(spark):
    # Made-up prose, noise and abuse; a third of the documents has labels.
    pick, rows, labels = random.Random(1), [], []
    for i in range(600):
        words = [pick.choice(["the", "of", "and", "to"]) if k % 3 == 0 else f"word{pick.randrange(2000)}" for k in range(60)]
        kind = i % 6
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words[10:50] = ["again"] * 40
        elif kind == 2:
            words[pick.randrange(60)] = pick.choice(["nasty", "vile"])
        rows.append((i, " ".join(words), "?"))
        if i % 18 < 6:
            labels.append((i, int(kind > 1), int(kind == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, poor string")
    kept = {r["doc_id"] for r in keep_good(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    held_out = [i for i in range(600) if i % 18 >= 6]
    assert np.mean([(i in kept) == (i % 6 > 2) for i in held_out]) > 0.95


def test_scorer_with_odd_documents(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = keep_good(odd_documents, none)
    assert set(kept.columns) == set(odd_documents.columns) and {0, 1, 2} <= {r["doc_id"] for r in kept.collect()}
    assert keep_good(no_documents, none).collect() == []
    some = spark.createDataFrame([(3, None, 1), (4, 1, None), (4, 1, 0), (99, 0, 0)], none.schema)
    assert keep_good(odd_documents, some).count() <= odd_documents.count()


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_plain_counts(spark, odd_documents, no_documents, order):
    rows = {r["doc_id"]: [w.lower() if w.isascii() else w for w in (r["text"] or "").split()] for r in odd_documents.collect()}
    rows[5] = ["Été", "à", "noËl\xa0là"]  # only A-Z change, and only ASCII white space splits
    start, found = ("<s>",) * (order - 1), Counter()
    for text in filter(None, rows.values()):
        found.update(start[:n] for n in range(1, order))
        found.update((*start, *text)[i - n:i] for i in range(order, order + len(text)) for n in range(1, order + 1))
    total = sum(map(len, rows.values()))

    def share(words):
        if len(words) == 1:
            return found[words] / total
        return found[words] / found[words[:-1]] if found[words] > 1 else 0.4 * share(words[1:])

    got = {r["doc_id"]: r for r in score_documents(odd_documents, order).collect()}
    assert got.keys() == rows.keys()
    for i, text in rows.items():
        score = sum(math.log(share((*start, *text)[k:k + order])) for k in range(len(text)))
        assert got[i]["n_words"] == len(text)
        assert got[i]["log_score"] == (pytest.approx(score, rel=1e-9) if text else None)
    assert score_documents(no_documents, order).collect() == []


def test_language_model_looks_back_two_words(spark):
    docs = spark.createDataFrame([(-2 ** 62, "a b c"), (-1, "a b c"), (3, "x b d"), (2 ** 62, "x b d")], "doc_id long, text string")
    assert [r["perplexity"] for r in score_documents(docs).collect()] == pytest.approx([2 ** (1 / 3)] * 4)


def test_language_model_keeps_many_words_apart(spark):
    n = 30_000
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(n)))], "doc_id long, text string")
    assert score_documents(docs).first()["log_score"] == pytest.approx(n * math.log(0.4 ** 2 / n), rel=1e-9)


@pytest.mark.parametrize("same", [0.0, 0.4])
def test_neighbours_equal_all_products(spark, same):
    pick = np.random.default_rng(2)
    vectors = pick.normal(0, 0.2, (300, 8)) + 0.5 * pick.integers(0, 3, (300, 1))
    vectors[pick.random(300) < same] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (310, [None] * 8), (320, [float("nan")] * 8), (330, [math.inf] * 8)]
    data = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    whole = np.floor(256 * vectors)
    expected = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(r) for r in top_neighbours(data, F.col("vec_id") % 10 == 0, 5).collect()) == expected
    assert len(top_neighbours(data.where("vec_id in (0, 1, 2, 300)"), F.col("vec_id") == 0, 5).collect()) == 2
    assert top_neighbours(data.where("false"), F.col("vec_id") == 0, 5).collect() == []
